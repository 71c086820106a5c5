import pytest

from playlens.session import scratch_path
from playlens.sources.sinks import publish


def test_publish_modes(spark):
    location = scratch_path(spark, "publish-test")
    df = spark.range(5)
    assert publish(spark, df, location)
    with pytest.raises(FileExistsError):
        publish(spark, df, location)
    assert not publish(spark, spark.range(9), location, mode="ignore")
    assert spark.read.parquet(location).count() == 5
    assert publish(spark, spark.range(9), location, mode="overwrite")
    assert spark.read.parquet(location).count() == 9
    with pytest.raises(ValueError):
        publish(spark, df, location, mode="append-ish")


def test_failed_write_leaves_nothing(spark):
    location = scratch_path(spark, "publish-fail")
    bad = spark.range(3).selectExpr("raise_error('boom') AS x")
    with pytest.raises(Exception):
        publish(spark, bad, location)
    from playlens.sources.sinks import path_exists

    assert not path_exists(spark, location)


def test_overwrite_keeps_a_table_this_run_did_not_write(spark):
    from playlens.sources.sinks import list_folders

    base = scratch_path(spark, "keep-old")
    spark.range(2).write.parquet(f"{base}/table")
    publish(spark, spark.range(4), f"{base}/table", mode="overwrite")
    assert spark.read.parquet(f"{base}/table").count() == 4
    assert any(name.startswith("table.__replaced-") for name in list_folders(spark, base))
    publish(spark, spark.range(6), f"{base}/table", mode="overwrite")
    assert sum(name.startswith("table.__replaced-") for name in list_folders(spark, base)) == 1


def test_outcomes_are_written_in_one_pass(spark):
    from pyspark.sql import functions as F

    from playlens.sources.sinks import publish_outcomes

    base = scratch_path(spark, "outcomes")
    rows = [("a", 1, None, "x"), ("b", 2, "bad", "x"), ("c", 3, None, "y")]
    df = spark.createDataFrame(rows, "k string, v long, reason string, part string").withColumn(
        "_status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
    publish_outcomes(spark, df, "_status", {"valid": f"{base}/good", "quarantined": f"{base}/bad"},
                     {"valid": ["k", "v"], "quarantined": ["k", "reason"]}, partition_by=["part"])
    good = spark.read.parquet(f"{base}/good")
    assert sorted((r["k"], r["v"], r["part"]) for r in good.collect()) == [("a", 1, "x"), ("c", 3, "y")]
    assert [r["reason"] for r in good.collect()] == [None, None]
    bad = spark.read.parquet(f"{base}/bad").collect()
    assert [(r["k"], r["reason"], r["v"]) for r in bad] == [("b", "bad", None)]
    with pytest.raises(FileExistsError):
        publish_outcomes(spark, df, "_status", {"valid": f"{base}/good", "quarantined": f"{base}/bad"},
                         {"valid": ["k", "v"], "quarantined": ["k", "reason"]})
    clean = df.where(F.col("reason").isNull())
    publish_outcomes(spark, clean, "_status", {"valid": f"{base}/good2", "quarantined": f"{base}/bad2"},
                     {"valid": ["k", "v"], "quarantined": ["k", "reason"]})
    empty = spark.read.parquet(f"{base}/bad2")
    assert empty.count() == 0 and "reason" in empty.columns
