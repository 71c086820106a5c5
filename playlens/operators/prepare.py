"""Preparation of play-count tables: validation, splits, subsets, samples, weights."""

from __future__ import annotations

import random

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import log_weight, md5_bucket
from playlens.operators.lookup import estimated_bytes, lookup_join
from playlens.session import broadcast_limit, scratch_path

#: Quarantine reasons, in the order rows are checked.
REASON_NULL_USER = "null user_id"
REASON_NULL_TRACK = "null track_id"
REASON_UNKNOWN_TRACK = "unknown track_id"
REASON_UNKNOWN_USER = "unknown user_id"
REASON_NULL_COUNT = "null count"
REASON_BAD_COUNT = "count below 1"


def catalogue_keys(catalogue: DataFrame, key: str = "track_id") -> DataFrame:
    """Distinct catalogue keys, so a track listed twice never doubles a joined row."""
    return catalogue.where(F.col(key).isNotNull()).select(F.col(key).alias("_cat_key")).distinct()


def unknown_tracks(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``_unknown``: the distinct track ids of ``plays`` that are no catalogue keys, written once.
    They are few, so plays can be looked up in them where the catalogue is too large to broadcast."""
    spark = plays.sparkSession
    ids = plays.where(F.col("track_id").isNotNull()).select(F.col("track_id").alias("_unknown")).distinct()
    table = scratch_path(spark, "unknown-tracks")
    ids.join(catalogue_keys(catalogue), F.col("_unknown") == F.col("_cat_key"), "left_anti").write.parquet(table)
    return spark.read.parquet(table)


def flag_known_tracks(plays: DataFrame, catalogue: DataFrame, out: str = "_known_track") -> DataFrame:
    """Add boolean ``out``: the row's track id is a catalogue key (exact match)."""
    keys = catalogue_keys(catalogue).withColumn(out, F.lit(True))
    _, est = estimated_bytes(keys, "_cat_key")
    if est > broadcast_limit(plays.sparkSession):
        unknown = unknown_tracks(plays, catalogue).withColumn(out, F.lit(False))
        flagged = lookup_join(plays, "track_id", unknown, "_unknown", [out], est_bytes=estimated_bytes(unknown, "_unknown")[1])
        return flagged.withColumn(out, F.coalesce(F.col(out), F.col("track_id").isNotNull()))
    flagged = lookup_join(plays, "track_id", keys, "_cat_key", [out], est_bytes=est)
    return flagged.withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def quarantine_reason(known_track: Column, known_user: Column | None = None, min_count: int = 1,
                      check_count: bool = True) -> Column:
    """The first rule a play row breaks, or null for a valid row."""
    reason = F.when(F.col("user_id").isNull(), F.lit(REASON_NULL_USER)).when(
        F.col("track_id").isNull(), F.lit(REASON_NULL_TRACK)
    )
    if known_user is not None:
        reason = reason.when(~known_user, F.lit(REASON_UNKNOWN_USER))
    reason = reason.when(~known_track, F.lit(REASON_UNKNOWN_TRACK))
    if check_count:
        reason = reason.when(F.col("count").isNull(), F.lit(REASON_NULL_COUNT)).when(
            F.col("count") < min_count, F.lit(REASON_BAD_COUNT)
        )
    return reason


def split_by_pair_hash(plays: DataFrame, train: int = 8, validation: int = 1, buckets: int = 10) -> DataFrame:
    """Add ``split``: bucket = first 8 hex digits of md5('user_id:track_id') mod ``buckets``;
    the first ``train`` buckets are train, the next ``validation`` validation, the rest
    test. All rows of a pair land in the same split. Rows without a track are dropped."""
    bucket = md5_bucket(F.concat(F.col("user_id"), F.lit(":"), F.col("track_id")), buckets)
    split = (
        F.when(bucket < train, F.lit("train"))
        .when(bucket < train + validation, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return plays.where(F.col("track_id").isNotNull()).withColumn("split", split)


def kept_by_user_hash(user_id: Column, fraction: float) -> Column:
    """A listener is kept when md5(user_id)'s first 8 hex digits mod 100 < 100 * fraction."""
    return md5_bucket(user_id, 100) < F.lit(int(round(100 * fraction)))


def subset_portion(train: DataFrame, held_out_users: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Add ``portion``: ``subset`` for rows of held-out listeners or of listeners kept by
    the user hash, else ``extra``. All rows of a listener share one portion.

    The held-out listener list is looked up with a size-checked broadcast join, or with
    the rows of hot listeners spread over several tasks.
    """
    held = held_out_users.select(F.col("user_id").alias("_held")).distinct().withColumn("_is_held", F.lit(True))
    _, est = estimated_bytes(held, "_held")
    flagged = lookup_join(train, "user_id", held, "_held", ["_is_held"], est_bytes=est)
    in_subset = F.coalesce(F.col("_is_held"), F.lit(False)) | kept_by_user_hash(F.col("user_id"), fraction)
    return flagged.withColumn(
        "portion", F.when(in_subset, F.lit("subset")).otherwise(F.lit("extra"))
    ).drop("_is_held")


def bernoulli_sample(plays: DataFrame, fraction: float, seed: int | None = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement).

    The draw is a hash of the seed and of where the row is stored, so hot listeners keep their
    share, nothing is shuffled, and a seed gives the same rows however files are split among
    tasks. ``seed=None`` draws anew each time. Rows that don't come straight from files have no
    such place; there Spark draws, and a seed repeats for the same partitions.
    """
    if seed is None:
        seed = random.getrandbits(62)
    try:
        plays.select("_metadata.row_index")
    except AnalysisException:
        return plays.sample(withReplacement=False, fraction=fraction, seed=seed)
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return plays.where(F.shiftrightunsigned(draw, 11) < F.lit(int(fraction * 2**53)))


def drop_low_counts(encoded: DataFrame, min_count: int = 2) -> DataFrame:
    """Rows whose count reaches ``min_count``; ids are not renumbered."""
    return encoded.where(F.col("count") >= min_count)


def log_counts(encoded: DataFrame, offset: float = 1.0) -> DataFrame:
    """Replace ``count`` by ``log_count = ln(offset + count)``."""
    return encoded.withColumn("log_count", log_weight(F.col("count"), offset)).drop("count")
