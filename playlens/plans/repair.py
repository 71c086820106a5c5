"""Repair delivered play tables: misspelt ids, repeated deliveries, pairs in several splits."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.lookup import estimated_bytes, gathered, lookup_join
from playlens.operators.prepare import catalogue_keys, quarantine_reason, unknown_tracks
from playlens.plans.preparation import all_plays
from playlens.session import scratch_path
from playlens.sources.sinks import publish, publish_outcomes
from playlens.sources.tables import PLAY_SPLITS, read_catalogue, table_path

#: White space that deliveries leave at either end of ids.
BLANKS = " \t\n\r"

# Reference SQL: mended pairs, each in the last split that has it, with its highest count.
REPAIR_PLAYS_SQL = r"""
WITH p AS (
  SELECT 0 AS s, * FROM plays_train UNION ALL
  SELECT 1, * FROM plays_validation UNION ALL
  SELECT 2, * FROM plays_test
), cat AS (SELECT DISTINCT track_id, translate(trim(track_id, E' \t\n\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form FROM tracks),
forms AS (SELECT form, min(track_id) AS only_id FROM cat GROUP BY form HAVING count(*) = 1),
mended AS (
  SELECT s, translate(trim(user_id, E' \t\n\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS user_id,
         coalesce(c.track_id, f.only_id) AS track_id, count
  FROM p LEFT JOIN cat c ON c.track_id = p.track_id
  LEFT JOIN forms f ON f.form = translate(trim(p.track_id, E' \t\n\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
), best AS (
  SELECT user_id, track_id, s, max(count) AS count, max(s) OVER (PARTITION BY user_id, track_id) AS last
  FROM mended WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1 GROUP BY user_id, track_id, s
)
SELECT ['train', 'validation', 'test'][s + 1] AS split, user_id, track_id, count FROM best WHERE s = last
"""


def folded(name: str) -> Column:
    """An id without blanks at its ends, with A to Z in lower case; other letters stay."""
    return F.translate(F.btrim(F.col(name), F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def mend_ids(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``plays`` with mended ids and ``known``, which tells whether the track was found.

    A track id that is no catalogue key becomes the only key that reads the same when folded.
    Where there is none, or several, the row keeps the id it came with.
    """
    keys = catalogue_keys(catalogue)
    forms = (keys.groupBy(folded("_cat_key").alias("_form"))
             .agg(F.min("_cat_key").alias("_only"), F.count(F.lit(1)).alias("_ids")).where("_ids = 1").drop("_ids"))
    # Few ids need mending, so plays are looked up in those and not in the whole catalogue.
    odd = unknown_tracks(plays, catalogue).withColumn("_form_here", folded("_unknown")).join(forms, F.col("_form_here") == F.col("_form"), "left")
    odd = odd.select("_unknown", "_only", F.lit(True).alias("_odd"))
    found = lookup_join(plays, "track_id", odd, "_unknown", ["_only", "_odd"], est_bytes=2 * estimated_bytes(odd, "_unknown")[1])
    mended = F.when(F.col("_odd"), F.col("_only")).otherwise(F.col("track_id"))
    return found.select("split", folded("user_id").alias("user_id"), F.coalesce(mended, F.col("track_id")).alias("track_id"), "count",
                        mended.isNotNull().alias("known"))


def repair(spark: SparkSession, root: str, out_dir: str, mode: str = "error") -> DataFrame:
    """Write clean ``plays_train``, ``plays_validation`` and ``plays_test`` tables to ``out_dir``
    under the names other jobs read, and unusable rows with split and reason to ``quarantine``.

    Of a pair's rows the latest split counts (train, validation, test), and there the highest
    count, since play counts only grow. Both come from one maximum. Rows are dealt out by
    listener, one with very many rows by track too.
    """
    plays = all_plays(spark, root)
    checked = mend_ids(plays, read_catalogue(spark, root)).withColumn("reason", quarantine_reason(F.col("known"))).drop("known")
    publish(spark, checked.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine", mode=mode)
    order = F.array(*[F.lit(split) for split in PLAY_SPLITS])
    latest = F.max(F.struct(F.array_position(order, F.col("split")).alias("place"), "count")).alias("last")
    clean = gathered(checked.where(F.col("reason").isNull()), "user_id", "track_id", plays.count())
    clean = clean.groupBy("user_id", "_salt", "track_id").agg(latest)
    clean = clean.select(F.element_at(order, F.col("last.place").cast("int")).alias("split"), "user_id", "track_id", F.col("last.count").alias("count"))
    columns = ["user_id", "track_id", "count"]
    publish_outcomes(spark, clean, "split", {split: table_path(out_dir, name) for split, name in PLAY_SPLITS.items()},
                     dict.fromkeys(PLAY_SPLITS, columns), mode=mode)
    written = [spark.read.parquet(table_path(out_dir, name)).select(F.lit(split).alias("split"), *columns) for split, name in PLAY_SPLITS.items()]
    return reduce(DataFrame.unionByName, written)


def repair_plays(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mended plays, every pair of listener and track once, in one split only."""
    return repair(spark, root, out_dir or scratch_path(spark, "repaired"))
