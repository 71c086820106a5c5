from playlens.session import scratch_path
from playlens.streaming import ingest_stream


def test_stream_ingest_validates_each_batch(spark):
    base = scratch_path(spark, "stream-test")
    source = f"{base}/incoming"
    schema = "user_id string, track_id string, count long"
    # Made-up deliveries: two files, one with a removed track, a null count and a repeat.
    spark.createDataFrame([("u1", "T1", 3), ("u2", "T2", 1)], schema).write.parquet(f"{source}/f1")
    spark.createDataFrame([("u1", "T1", 3), ("u3", "GONE", 2), ("u4", "T2", None)], schema).write.parquet(
        f"{source}/f2")
    catalogue = spark.createDataFrame([("T1",), ("T2",), ("T2",)], "track_id string")
    query = ingest_stream(spark, f"{source}/*", "train", catalogue, f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination(120)
    plays = spark.read.parquet(f"{base}/out/plays")
    assert sorted((r["user_id"], r["track_id"], r["count"]) for r in plays.collect()) == [
        ("u1", "T1", 3), ("u1", "T1", 3), ("u2", "T2", 1)]
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{base}/out/quarantine").collect())
    assert reasons == ["null count", "unknown track_id"]
