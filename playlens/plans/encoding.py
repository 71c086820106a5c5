"""Encoding jobs: play counts to dense integer ids, quarantines, encoded tables.

Training plays are encoded with the listener dictionary fitted on them and the track
dictionary fitted on the catalogue. A training row is usable when its track is a
catalogue key and its count is at least 1; every other row goes to a quarantine table
with the reason. Held-out splits reuse the saved training dictionaries, so a listener
has the same index in every split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.dictionary import Dictionary, attach_index, decode, encode
from playlens.operators.prepare import log_counts as log_weights
from playlens.operators.prepare import drop_low_counts as keep_min_count
from playlens.operators.prepare import quarantine_reason, subset_portion
from playlens.plans.dictionaries import (
    load_training_dictionaries,
    save_training_dictionaries,
    training_dictionaries,
)
from playlens.session import broadcast_limit, scratch_path
from playlens.sources.sinks import publish, publish_outcomes
from playlens.sources.tables import read_plays

_USER_DICT = """SELECT key, (row_number() OVER (ORDER BY n_rows DESC, key) - 1)::INT AS idx
  FROM (SELECT user_id AS key, count(*) AS n_rows FROM plays_train WHERE user_id IS NOT NULL GROUP BY 1)"""
_TRACK_DICT = """SELECT key, (row_number() OVER (ORDER BY n_rows DESC, key) - 1)::INT AS idx
  FROM (SELECT track_id AS key, count(*) AS n_rows FROM tracks WHERE track_id IS NOT NULL GROUP BY 1)"""

# Reference SQL: encoded training plays (known track, count at least 1).
ENCODE_TRAINING_PLAYS_SQL = f"""
WITH ud AS ({_USER_DICT}), td AS ({_TRACK_DICT})
SELECT ud.idx AS u_id, td.idx AS t_id, p.count
FROM plays_train p JOIN ud ON ud.key = p.user_id JOIN td ON td.key = p.track_id
WHERE p.count IS NOT NULL AND p.count >= 1
"""

# Reference SQL: the encoded training table after a write and a read.
ENCODED_TABLE_ROUNDTRIP_SQL = ENCODE_TRAINING_PLAYS_SQL

# Reference SQL: encoded rows kept for the filtered-count model.
DROP_LOW_COUNTS_SQL = f"SELECT * FROM ({ENCODE_TRAINING_PLAYS_SQL}) WHERE count >= 2"

# Reference SQL: encoded rows with log-compressed weights.
LOG_COUNTS_SQL = f"SELECT u_id, t_id, ln(1 + count) AS log_count FROM ({ENCODE_TRAINING_PLAYS_SQL})"

# Reference SQL: encoded rows as rating triples.
RATING_TRIPLES_SQL = f"""
SELECT u_id AS "user", t_id AS item, count::FLOAT AS rating FROM ({ENCODE_TRAINING_PLAYS_SQL})
"""

# Reference SQL: validation plays encoded, unknown rows dropped.
ENCODE_PLAYS_SKIP_SQL = f"""
WITH ud AS ({_USER_DICT}), td AS ({_TRACK_DICT})
SELECT ud.idx AS u_id, td.idx AS t_id, p.count
FROM plays_validation p JOIN ud ON ud.key = p.user_id JOIN td ON td.key = p.track_id
"""

# Reference SQL: validation plays encoded, unknown keys mapped to the dictionary size.
ENCODE_PLAYS_KEEP_SQL = f"""
WITH ud AS ({_USER_DICT}), td AS ({_TRACK_DICT})
SELECT coalesce(ud.idx, (SELECT count(*) FROM ud))::INT AS u_id,
       coalesce(td.idx, (SELECT count(*) FROM td))::INT AS t_id, p.count
FROM plays_validation p LEFT JOIN ud ON ud.key = p.user_id LEFT JOIN td ON td.key = p.track_id
"""

# Reference SQL: validation and test plays encoded with the training dictionaries.
ENCODE_HELD_OUT_SPLITS_SQL = f"""
WITH ud AS ({_USER_DICT}), td AS ({_TRACK_DICT}),
p AS (SELECT 'validation' AS split, * FROM plays_validation UNION ALL SELECT 'test' AS split, * FROM plays_test)
SELECT p.split, ud.idx AS u_id, td.idx AS t_id, p.count
FROM p JOIN ud ON ud.key = p.user_id JOIN td ON td.key = p.track_id
"""

# Reference SQL: training plays decoded after encoding.
DECODE_INTERACTIONS_SQL = """
SELECT p.user_id, p.track_id, p.count FROM plays_train p
WHERE p.user_id IS NOT NULL AND p.track_id IN (SELECT track_id FROM tracks)
"""

# Reference SQL: training rows tagged subset or extra.
TRAINING_SUBSET_SQL = """
WITH held AS (SELECT user_id FROM plays_validation UNION SELECT user_id FROM plays_test)
SELECT CASE WHEN user_id IN (SELECT user_id FROM held)
              OR (('0x' || substr(md5(user_id), 1, 8))::BIGINT % 100) < 10
            THEN 'subset' ELSE 'extra' END AS portion,
       user_id, track_id, count
FROM plays_train
"""

# Reference SQL: the encoded training subset (held-out listeners plus a hashed tenth).
ENCODE_TRAINING_SUBSET_SQL = f"""
WITH ud AS ({_USER_DICT}), td AS ({_TRACK_DICT}),
held AS (SELECT user_id FROM plays_validation UNION SELECT user_id FROM plays_test),
sub AS (
  SELECT * FROM plays_train
  WHERE user_id IN (SELECT user_id FROM held)
     OR (('0x' || substr(md5(user_id), 1, 8))::BIGINT % 100) < 10
)
SELECT ud.idx AS u_id, td.idx AS t_id, sub.count
FROM sub JOIN ud ON ud.key = sub.user_id JOIN td ON td.key = sub.track_id
WHERE sub.count IS NOT NULL AND sub.count >= 1
"""


def classify_training(plays: DataFrame, users: Dictionary, tracks: Dictionary) -> DataFrame:
    """Training rows with ``u_id``, ``t_id`` and ``reason`` (null for a usable row)."""
    enc = attach_index(plays, "user_id", users, "u_id")
    enc = attach_index(enc, "track_id", tracks, "t_id")
    reason = quarantine_reason(known_track=F.col("t_id").isNotNull(), known_user=F.col("u_id").isNotNull())
    return enc.withColumn("reason", reason)


def write_classified(spark: SparkSession, classified: DataFrame, out_dir: str, mode: str = "error",
                     partition_by: list[str] | None = None) -> None:
    """One pass: usable rows to ``<out_dir>/encoded`` (``u_id, t_id, count``), the rest
    to ``<out_dir>/quarantine`` with their raw ids and reason."""
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    publish_outcomes(
        spark, classified.withColumn("_status", status), "_status",
        {"valid": f"{out_dir}/encoded", "quarantined": f"{out_dir}/quarantine"},
        {"valid": ["u_id", "t_id", "count"], "quarantined": ["user_id", "track_id", "count", "reason"]},
        mode=mode, partition_by=partition_by,
    )


def usable(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("u_id", "t_id", "count")


def stored_ratings(plays: DataFrame, users: Dictionary, tracks: Dictionary) -> DataFrame:
    """The usable rows of ``plays`` as ``u_id, t_id, count``, written once and read back.

    A fit reads its input several times. Tracks are looked up first where their dictionary is broadcast:
    rows then go to the listeners' dictionary with a number instead of a track id.
    """
    spark = plays.sparkSession
    lookups = [("user_id", users, "u_id"), ("track_id", tracks, "t_id")]
    if tracks.est_bytes <= broadcast_limit(spark):
        lookups.reverse()
    rows = plays.where(F.col("count") >= 1)
    for column, dictionary, out in lookups:
        rows = attach_index(rows, column, dictionary, out).where(F.col(out).isNotNull()).drop(column)
    table = scratch_path(spark, "ratings")
    rows.select("u_id", "t_id", "count").write.parquet(table)
    return spark.read.parquet(table)


def encoded_training(spark: SparkSession, root: str) -> DataFrame:
    """Encoded usable training rows ``u_id, t_id, count`` (dictionaries fitted here)."""
    users, tracks = training_dictionaries(spark, root)
    return usable(classify_training(read_plays(spark, root, "train"), users, tracks))


def write_encoded_training(spark: SparkSession, root: str, out_dir: str, mode: str = "error") -> DataFrame:
    """Fit and save the dictionaries, write the encoded table and the quarantine.

    Layout: ``dictionaries/{user,track}``, ``encoded``, ``quarantine``. Both tables
    come from one pass over the input.
    """
    save_training_dictionaries(spark, root, f"{out_dir}/dictionaries", mode=mode)
    users, tracks = load_training_dictionaries(spark, f"{out_dir}/dictionaries")
    classified = classify_training(read_plays(spark, root, "train"), users, tracks)
    write_classified(spark, classified, out_dir, mode=mode)
    return spark.read.parquet(f"{out_dir}/encoded").select("u_id", "t_id", "count")


def encode_training_plays(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Encode training plays to dense ids, save dictionaries, encoded table and
    quarantine, and return the encoded table as written."""
    return write_encoded_training(spark, root, out_dir or scratch_path(spark, "encoded_training"))


def encoded_table_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the encoded training table to a new folder and read it back."""
    location = out_dir or scratch_path(spark, "encoded_table")
    publish(spark, encoded_training(spark, root), location, mode="error")
    return spark.read.parquet(location)


def _encode_validation(spark: SparkSession, root: str, on_unknown: str) -> DataFrame:
    users, tracks = training_dictionaries(spark, root)
    plays = read_plays(spark, root, "validation")
    return encode(plays, [("user_id", users, "u_id"), ("track_id", tracks, "t_id")], on_unknown=on_unknown).select(
        "u_id", "t_id", "count"
    )


def encode_plays_strict(spark: SparkSession, root: str) -> DataFrame:
    """Validation plays encoded with the training dictionaries; any null or unknown key
    fails the job with an error naming the column."""
    return _encode_validation(spark, root, "error")


def encode_plays_skip(spark: SparkSession, root: str) -> DataFrame:
    """Validation plays encoded; rows with a null or unknown key are dropped."""
    return _encode_validation(spark, root, "skip")


def encode_plays_keep(spark: SparkSession, root: str) -> DataFrame:
    """Validation plays encoded; a null or unknown key maps to its dictionary's size."""
    return _encode_validation(spark, root, "keep")


def decode_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Encode training plays (dropping null or unknown keys) and decode them back."""
    users, tracks = training_dictionaries(spark, root)
    plays = read_plays(spark, root, "train")
    enc = encode(plays, [("user_id", users, "u_id"), ("track_id", tracks, "t_id")], on_unknown="skip").select(
        "u_id", "t_id", "count"
    )
    return decode(enc, [("u_id", users, "user_id"), ("t_id", tracks, "track_id")]).select(
        "user_id", "track_id", "count"
    )


def rating_triples(spark: SparkSession, root: str) -> DataFrame:
    """Encoded training rows as ``user int, item int, rating float``, the fitting input."""
    return encoded_training(spark, root).select(
        F.col("u_id").alias("user"), F.col("t_id").alias("item"), F.col("count").cast("float").alias("rating")
    )


def drop_low_counts(spark: SparkSession, root: str, min_count: int = 2) -> DataFrame:
    """Encoded training rows with a count of at least ``min_count``."""
    return keep_min_count(encoded_training(spark, root), min_count)


def log_counts(spark: SparkSession, root: str, offset: float = 1.0) -> DataFrame:
    """Encoded training rows with ``log_count = ln(offset + count)``."""
    return log_weights(encoded_training(spark, root), offset).select("u_id", "t_id", "log_count")


def encode_held_out(spark: SparkSession, root: str, dictionaries_dir: str, out_dir: str,
                    mode: str = "error") -> DataFrame:
    """Encode validation and test plays with the saved training dictionaries.

    Rows whose listener or track is unknown (cold listeners, case variants, removed
    tracks) go to ``<out_dir>/quarantine`` with a reason; counts are kept as delivered,
    nulls included, since any held-out row is relevant. Encoded rows are written to
    ``<out_dir>/encoded`` partitioned by split.
    """
    users, tracks = load_training_dictionaries(spark, dictionaries_dir)
    plays = read_plays(spark, root, "validation").withColumn("split", F.lit("validation")).unionByName(
        read_plays(spark, root, "test").withColumn("split", F.lit("test"))
    )
    enc = attach_index(attach_index(plays, "user_id", users, "u_id"), "track_id", tracks, "t_id")
    reason = quarantine_reason(known_track=F.col("t_id").isNotNull(), known_user=F.col("u_id").isNotNull(),
                               check_count=False)
    write_classified(spark, enc.withColumn("reason", reason), out_dir, mode=mode, partition_by=["split"])
    return spark.read.parquet(f"{out_dir}/encoded").select("split", "u_id", "t_id", "count")


def encode_held_out_splits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save the training dictionaries, then encode validation and test plays with the
    saved copies so that every split shares listener and track ids."""
    out_dir = out_dir or scratch_path(spark, "held_out")
    save_training_dictionaries(spark, root, f"{out_dir}/dictionaries")
    return encode_held_out(spark, root, f"{out_dir}/dictionaries", out_dir)


def held_out_listeners(spark: SparkSession, root: str) -> DataFrame:
    return read_plays(spark, root, "validation").select("user_id").unionByName(
        read_plays(spark, root, "test").select("user_id")
    ).distinct()


def training_subset(spark: SparkSession, root: str, fraction: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """Every training row with its ``portion``: ``subset`` (held-out listeners plus a
    hashed share of the others) or ``extra``. One pass writes the two portions as two
    tables, ``<out_dir>/subset`` and ``<out_dir>/extra``."""
    out_dir = out_dir or scratch_path(spark, "training_subset")
    portions = subset_portion(read_plays(spark, root, "train"), held_out_listeners(spark, root), fraction)
    columns = ["user_id", "track_id", "count"]
    publish_outcomes(spark, portions, "portion", {"subset": f"{out_dir}/subset", "extra": f"{out_dir}/extra"},
                     {"subset": columns, "extra": columns})
    subset = spark.read.parquet(f"{out_dir}/subset").select(F.lit("subset").alias("portion"), *columns)
    extra = spark.read.parquet(f"{out_dir}/extra").select(F.lit("extra").alias("portion"), *columns)
    return subset.unionByName(extra)


def encode_training_subset(spark: SparkSession, root: str, fraction: float = 0.1,
                           out_dir: str | None = None) -> DataFrame:
    """Encode the training subset with dictionaries fitted on the full data, so every
    listener and track keeps the id it has in the full encoded table.

    Writes ``raw/subset`` and ``raw/extra`` (the two portions), ``encoded`` and
    ``quarantine`` under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "training_subset_encoded")
    training_subset(spark, root, fraction, out_dir=f"{out_dir}/raw")
    users, tracks = training_dictionaries(spark, root)
    subset = spark.read.parquet(f"{out_dir}/raw/subset").select("user_id", "track_id", "count")
    write_classified(spark, classify_training(subset, users, tracks), out_dir)
    return spark.read.parquet(f"{out_dir}/encoded").select("u_id", "t_id", "count")

