import hashlib
import math

from pyspark.sql import functions as F
from playlens.operators.prepare import (
    bernoulli_sample,
    flag_known_tracks,
    quarantine_reason,
    split_by_pair_hash,
    subset_portion,
)


def _bucket(text, modulo):
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) % modulo


def test_pair_hash_split_matches_md5(spark):
    rows = [("u1", "T1", 1), ("u1", "T1", 5), ("ü", "Tä", 2), ("u2", None, 3), ("U1", "T1", 1)]
    df = split_by_pair_hash(spark.createDataFrame(rows, "user_id string, track_id string, count long"))
    got = {(r["user_id"], r["track_id"], r["count"]): r["split"] for r in df.collect()}
    assert len(got) == 4
    for (u, t, _), split in got.items():
        b = _bucket(f"{u}:{t}", 10)
        assert split == ("train" if b < 8 else "validation" if b == 8 else "test")


def test_subset_keeps_held_out_and_hashed_users(spark):
    users = [f"user{i}" for i in range(300)]
    train = spark.createDataFrame([(u, "t", 1) for u in users] + [(users[0], "t2", 2)],
                                  "user_id string, track_id string, count long")
    held = spark.createDataFrame([("user7",), ("user8",)], "user_id string")
    out = {(r["user_id"], r["track_id"]): r["portion"] for r in subset_portion(train, held, 0.1).collect()}
    for (u, _), portion in out.items():
        expect = u in ("user7", "user8") or _bucket(u, 100) < 10
        assert portion == ("subset" if expect else "extra")
    assert out[(users[0], "t")] == out[(users[0], "t2")]


def test_quarantine_reasons(spark):
    # Made-up dirty rows: null keys, unknown and padded track ids, bad counts.
    rows = [("u", "T1", 2), (None, "T1", 1), ("u", None, 1), ("u", " T1", 1), ("u", "T1", None), ("u", "T1", 0),
            ("u", "T1", -1)]
    plays = spark.createDataFrame(rows, "user_id string, track_id string, count long")
    catalogue = spark.createDataFrame([("T1",), ("T1",)], "track_id string")
    flagged = flag_known_tracks(plays, catalogue)
    reasons = [r["reason"] for r in flagged.select(quarantine_reason(F.col("_known_track")).alias("reason")).collect()]
    assert sorted(reasons, key=str) == sorted(
        [None, "null user_id", "null track_id", "unknown track_id", "null count", "count below 1", "count below 1"],
        key=str,
    )
    assert flagged.count() == len(rows)


def test_bernoulli_sample_bounds_and_skew(spark):
    n = 200_000
    df = spark.range(n).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("u"))
    f = 0.01
    sample = bernoulli_sample(df, f, seed=5)
    got = sample.count()
    assert abs(got - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    hot_n = n // 3 + 1
    hot = sample.where(F.col("u") == "hot").count()
    assert abs(hot - f * hot_n) <= 4 * math.sqrt(hot_n * f * (1 - f)) + 1
    assert bernoulli_sample(df, f, seed=5).count() == got


def test_play_files_with_other_columns_fail_before_any_job(spark):
    import pytest

    from playlens.session import scratch_path
    from playlens.sources.tables import SchemaMismatch, read_plays

    root = scratch_path(spark, "bad-schema")
    # Made-up delivery whose count column arrives as text.
    spark.createDataFrame([("u", "T1", "3")], "user_id string, track_id string, count string").write.parquet(
        f"{root}/plays_train.parquet")
    with pytest.raises(SchemaMismatch, match="plays_train"):
        read_plays(spark, root, "train")


def test_samples_repeat_however_files_are_split(spark, tmp_path):
    spark.range(200_000).selectExpr("concat('u', id) user_id", "'t' track_id", "id count").coalesce(2).write.option(
        "parquet.block.size", 1 << 16).parquet(str(tmp_path / "plays"))
    samples = []
    for size in ("128m", "1m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            plays = spark.read.parquet(str(tmp_path / "plays"))
            samples.append({r.user_id for r in bernoulli_sample(plays.select("user_id", "count"), 0.01, seed=7).collect()})
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] == samples[2]
    assert 1800 < len(samples[0]) < 2200
    assert {r.user_id for r in bernoulli_sample(plays, 0.01, seed=8).collect()} != samples[0]
    assert bernoulli_sample(plays, 1.0).count() == 200_000 and bernoulli_sample(plays, 0.0).count() == 0
