"""Ingest, profiling and preparation jobs over the raw play-count splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.lookup import estimated_bytes, gathered, skew_join
from playlens.operators.metrics import truth_sets as relevant_sets
from playlens.operators.prepare import (
    bernoulli_sample,
    flag_known_tracks,
    quarantine_reason,
    split_by_pair_hash,
)
from playlens.session import scratch_path
from playlens.sources.sinks import publish, publish_outcomes
from playlens.sources.tables import PLAY_SPLITS, read_catalogue, read_plays

# Reference SQL: valid rows of the three splits.
INGEST_PLAYS_SQL = """
WITH p AS (
  SELECT 'train' AS split, * FROM plays_train UNION ALL
  SELECT 'validation', * FROM plays_validation UNION ALL
  SELECT 'test', * FROM plays_test
)
SELECT split, user_id, track_id, count FROM p
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL AND count >= 1
  AND track_id IN (SELECT track_id FROM tracks)
"""

# Reference SQL: training plays re-split by the pair hash.
SPLIT_PLAYS_SQL = """
SELECT CASE WHEN b < 8 THEN 'train' WHEN b = 8 THEN 'validation' ELSE 'test' END AS split,
       user_id, track_id, count
FROM (SELECT *, ('0x' || substr(md5(user_id || ':' || track_id), 1, 8))::BIGINT % 10 AS b
      FROM plays_train WHERE track_id IS NOT NULL)
"""

# Reference SQL: held-out listeners with their training row counts.
HELD_OUT_USERS_SQL = """
WITH h AS (
  SELECT user_id, bool_or(s = 'v') AS in_validation, bool_or(s = 't') AS in_test FROM (
    SELECT user_id, 'v' AS s FROM plays_validation UNION ALL SELECT user_id, 't' FROM plays_test
  ) WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT h.user_id, h.in_validation, h.in_test,
       (SELECT count(*) FROM plays_train p WHERE p.user_id = h.user_id) AS n_train_rows
FROM h
"""

# Reference SQL: per split, row counts, distinct keys and dirty rows.
PLAY_COUNT_PROFILE_SQL = """
WITH p AS (
  SELECT 'train' AS split, * FROM plays_train UNION ALL
  SELECT 'validation', * FROM plays_validation UNION ALL
  SELECT 'test', * FROM plays_test
), cat AS (SELECT DISTINCT track_id FROM tracks)
SELECT split, count(*) AS n_rows,
       count(DISTINCT (user_id, track_id)) FILTER (WHERE track_id IS NOT NULL) AS n_pairs,
       count(DISTINCT user_id) AS n_users, count(DISTINCT track_id) AS n_tracks,
       count(*) FILTER (WHERE track_id IS NULL) AS n_null_track,
       count(*) FILTER (WHERE count IS NULL) AS n_null_count,
       count(*) FILTER (WHERE count < 1) AS n_bad_count,
       count(*) FILTER (WHERE count = 1) AS n_count_one,
       max(count) AS max_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p q WHERE q.split = p.split)) AS n_repeated_rows,
       count(*) FILTER (WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM cat)) AS n_unknown_track
FROM p GROUP BY split
"""

# Reference SQL: pairs that occur in training and in a held-out split.
SPLIT_OVERLAP_CHECK_SQL = """
WITH tr AS (SELECT user_id, track_id, count(*) AS n FROM plays_train WHERE track_id IS NOT NULL GROUP BY ALL),
h AS (
  SELECT 'validation' AS split, user_id, track_id, count(*) AS n FROM plays_validation
  WHERE track_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'test', user_id, track_id, count(*) FROM plays_test WHERE track_id IS NOT NULL GROUP BY ALL
)
SELECT h.split, h.user_id, h.track_id, tr.n AS n_train_rows, h.n AS n_held_rows
FROM h JOIN tr USING (user_id, track_id)
"""

# Reference SQL: each validation listener's relevant set.
TRUTH_SETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT track_id) FILTER (WHERE track_id IS NOT NULL)) AS relevant,
       count(DISTINCT track_id)::INT AS n_relevant
FROM plays_validation GROUP BY user_id
"""

# Reference SQL: validation listeners and their row counts.
EVALUATION_USERS_SQL = """
SELECT user_id, count(*) AS n_rows FROM plays_validation GROUP BY user_id
"""


def all_plays(spark: SparkSession, root: str) -> DataFrame:
    """The three splits stacked with a ``split`` column."""
    frames = [read_plays(spark, root, s).withColumn("split", F.lit(s)) for s in PLAY_SPLITS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest(spark: SparkSession, root: str, out_dir: str, mode: str = "error") -> DataFrame:
    """Validate every delivered row and publish clean and quarantined tables.

    A row is valid when listener and track are present, the track is a catalogue key
    (exact match) and the count is at least 1. One pass over the input writes
    ``<out_dir>/plays`` (valid rows, partitioned by split) and ``<out_dir>/quarantine``
    (invalid rows with split and reason); ``<out_dir>/report`` then holds valid and
    quarantined row counts per split, read from the written tables.
    """
    plays = flag_known_tracks(all_plays(spark, root), read_catalogue(spark, root))
    classified = (
        plays.withColumn("reason", quarantine_reason(F.col("_known_track"))).drop("_known_track")
        .withColumn("_status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
    )
    publish_outcomes(
        spark, classified, "_status",
        {"valid": f"{out_dir}/plays", "quarantined": f"{out_dir}/quarantine"},
        {"valid": ["user_id", "track_id", "count"], "quarantined": ["user_id", "track_id", "count", "reason"]},
        mode=mode, partition_by=["split"],
    )
    valid = spark.read.parquet(f"{out_dir}/plays").groupBy("split").agg(F.count(F.lit(1)).alias("n_valid"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").groupBy("split").agg(F.count(F.lit(1)).alias("n_quarantined"))
    report = valid.join(bad, "split", "full").select(
        "split", F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        F.coalesce("n_quarantined", F.lit(0)).alias("n_quarantined"),
    )
    publish(spark, report.coalesce(1), f"{out_dir}/report", mode=mode)
    return spark.read.parquet(f"{out_dir}/plays").select("split", "user_id", "track_id", "count")


def ingest_plays(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the three raw splits with a declared schema; return the valid rows."""
    return ingest(spark, root, out_dir or scratch_path(spark, "ingest"))


def sample_plays(spark: SparkSession, root: str, fraction: float = 0.001, seed: int | None = 42) -> DataFrame:
    """Bernoulli sample of training rows: each kept independently with ``fraction``."""
    return bernoulli_sample(read_plays(spark, root, "train"), fraction, seed)


def split_plays(spark: SparkSession, root: str) -> DataFrame:
    """Training rows re-split 80/10/10 by a stable hash of the listener-track pair."""
    return split_by_pair_hash(read_plays(spark, root, "train")).select("split", "user_id", "track_id", "count")


def held_out_users(spark: SparkSession, root: str) -> DataFrame:
    """Listeners of validation or test, where they occur, and their training rows.

    Training rows are counted per listener before the join, so a hot listener is one row
    per task from the start.
    """
    held = (
        read_plays(spark, root, "validation").select("user_id", F.lit(True).alias("v"), F.lit(False).alias("t"))
        .unionByName(read_plays(spark, root, "test").select("user_id", F.lit(False).alias("v"), F.lit(True).alias("t")))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.max("v").alias("in_validation"), F.max("t").alias("in_test"))
    )
    train_counts = read_plays(spark, root, "train").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train_rows"))
    return held.join(train_counts, "user_id", "left").select(
        "user_id", "in_validation", "in_test", F.coalesce("n_train_rows", F.lit(0)).cast("bigint").alias("n_train_rows")
    )


def play_count_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per split: rows, distinct pairs, listeners and tracks, count distribution and
    dirty rows (null tracks or counts, counts below 1, repeats, unknown tracks).

    Plays are dealt out by listener once, to count equal rows and then pairs. What concerns
    tracks follows from the rows per track.
    """
    plays = all_plays(spark, root)
    some = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    pair = ["split", "user_id", "_salt", "track_id"]
    rows = gathered(plays, "user_id", "track_id", plays.count()).groupBy(*pair, "count").agg(F.count(F.lit(1)).alias("n"))
    pairs = rows.groupBy(*pair).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_different"), F.max("count").alias("max_count"),
        some(F.col("count").isNull()).alias("n_null_count"), some(F.col("count") < 1).alias("n_bad_count"),
        some(F.col("count") == 1).alias("n_count_one"),
    )
    counts = pairs.groupBy("split").agg(
        F.sum("n_rows").alias("n_rows"), F.count("track_id").alias("n_pairs"),
        *[F.sum(c).alias(c) for c in ("n_null_count", "n_bad_count", "n_count_one")],
        F.max("max_count").alias("max_count"), (F.sum("n_rows") - F.sum("n_different")).alias("n_repeated_rows"),
    )
    users = plays.select("split", "user_id").distinct().groupBy("split").agg(F.count("user_id").alias("n_users"))
    by_track = plays.groupBy("split", "track_id").agg(F.count(F.lit(1)).alias("n"))
    tracks = flag_known_tracks(by_track, read_catalogue(spark, root)).groupBy("split").agg(
        F.count("track_id").alias("n_tracks"), some(F.col("track_id").isNull()).alias("n_null_track"),
        some(F.col("track_id").isNotNull() & ~F.col("_known_track")).alias("n_unknown_track"),
    )
    return counts.join(users, "split").join(tracks, "split").select(
        "split", "n_rows", "n_pairs", "n_users", "n_tracks", "n_null_track", "n_null_count", "n_bad_count", "n_count_one",
        "max_count", "n_repeated_rows", "n_unknown_track",
    )


def split_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Listener-track pairs found in training and in a held-out split, with row counts
    on both sides: answers leaked into training.

    Training plays are first reduced to held-out listeners, a short list next to their pairs.
    """
    held = (
        read_plays(spark, root, "validation").withColumn("split", F.lit("validation"))
        .unionByName(read_plays(spark, root, "test").withColumn("split", F.lit("test")))
        .where(F.col("track_id").isNotNull())
        .groupBy("split", "user_id", "track_id").agg(F.count(F.lit(1)).alias("n_held_rows"))
    )
    held_pairs = held.select("user_id", "track_id").distinct()
    _, pairs_bytes = estimated_bytes(held_pairs, "user_id", "track_id")
    held_users = held_pairs.select("user_id").distinct()
    _, users_bytes = estimated_bytes(held_users, "user_id")
    plays = read_plays(spark, root, "train").where(F.col("track_id").isNotNull()).select("user_id", "track_id")
    train = skew_join(
        skew_join(plays, held_users, ["user_id"], "left_semi", hot_key="user_id", small_bytes=users_bytes),
        held_pairs, ["user_id", "track_id"], "left_semi", hot_key="user_id", small_bytes=pairs_bytes,
    ).groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n_train_rows"))
    return held.join(train, ["user_id", "track_id"]).select(
        "split", "user_id", "track_id", "n_train_rows", "n_held_rows"
    )


def truth_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each validation listener's relevant set: distinct tracks, sorted, any count."""
    return relevant_sets(read_plays(spark, root, "validation"))


def evaluation_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct validation listeners with their row counts."""
    return read_plays(spark, root, "validation").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
