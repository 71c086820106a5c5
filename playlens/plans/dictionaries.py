"""Dictionary jobs: fit listener and track dictionaries, save and reload them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.dictionary import Dictionary, fit_dictionary, load_dictionary, save_dictionary
from playlens.session import scratch_path
from playlens.sources.tables import read_catalogue, read_plays, read_table

# Reference SQL: the listener dictionary fitted on training plays.
USER_DICTIONARY_SQL = """
SELECT key, (row_number() OVER (ORDER BY n_rows DESC, key) - 1)::INT AS idx, n_rows
FROM (SELECT user_id AS key, count(*) AS n_rows FROM plays_train WHERE user_id IS NOT NULL GROUP BY user_id)
"""

# Reference SQL: the track dictionary fitted on played track ids.
TRACK_DICTIONARY_FROM_PLAYS_SQL = """
SELECT key, (row_number() OVER (ORDER BY n_rows DESC, key) - 1)::INT AS idx, n_rows
FROM (SELECT track_id AS key, count(*) AS n_rows FROM plays_train WHERE track_id IS NOT NULL GROUP BY track_id)
"""

# Reference SQL: the track dictionary fitted on the catalogue.
TRACK_DICTIONARY_FROM_CATALOGUE_SQL = """
SELECT key, (row_number() OVER (ORDER BY n_rows DESC, key) - 1)::INT AS idx, n_rows
FROM (SELECT track_id AS key, count(*) AS n_rows FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id)
"""

# Reference SQL: catalogue rows per distinct track id.
CATALOGUE_TRACK_KEYS_SQL = """
SELECT track_id, count(*) AS n_rows FROM tracks GROUP BY track_id
"""

# Reference SQL: both training dictionaries, as stored.
DICTIONARY_ROUNDTRIP_SQL = f"""
SELECT 'user' AS dictionary, key, idx FROM ({USER_DICTIONARY_SQL})
UNION ALL
SELECT 'track' AS dictionary, key, idx FROM ({TRACK_DICTIONARY_FROM_CATALOGUE_SQL})
"""


def training_dictionaries(spark: SparkSession, root: str) -> tuple[Dictionary, Dictionary]:
    """Listener dictionary from training plays, track dictionary from the catalogue (so
    unplayed tracks get ids too)."""
    users = fit_dictionary(read_plays(spark, root, "train"), "user_id")
    tracks = fit_dictionary(read_catalogue(spark, root), "track_id")
    return users, tracks


def user_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dense index per distinct training listener, most frequent first, ties by id."""
    return fit_dictionary(read_plays(spark, root, "train"), "user_id").table


def track_dictionary_from_plays(spark: SparkSession, root: str) -> DataFrame:
    """Dense index per distinct played track id (removed and variant ids included)."""
    return fit_dictionary(read_plays(spark, root, "train"), "track_id").table


def track_dictionary_from_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Dense index per distinct catalogue track id, so unplayed tracks get ids too."""
    return fit_dictionary(read_catalogue(spark, root), "track_id").table


def catalogue_track_keys(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows per distinct track id, reading only the key column."""
    return read_catalogue(spark, root).select("track_id").groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def save_training_dictionaries(spark: SparkSession, root: str, location: str, mode: str = "error") -> None:
    users, tracks = training_dictionaries(spark, root)
    save_dictionary(users, f"{location}/user", mode=mode)
    save_dictionary(tracks, f"{location}/track", mode=mode)


def load_training_dictionaries(spark: SparkSession, location: str) -> tuple[Dictionary, Dictionary]:
    return load_dictionary(spark, f"{location}/user"), load_dictionary(spark, f"{location}/track")


def dictionary_roundtrip(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Save both training dictionaries, read them back from storage and list them."""
    location = location or scratch_path(spark, "dictionaries")
    save_training_dictionaries(spark, root, location)
    users, tracks = load_training_dictionaries(spark, location)
    return users.table.select(F.lit("user").alias("dictionary"), "key", "idx").unionByName(
        tracks.table.select(F.lit("track").alias("dictionary"), "key", "idx")
    )


# Reference SQL: every track as its last delivery states it.
CATALOGUE_LATEST_SQL = """
SELECT track_id, title, artist_id, artist_name, release, year, duration
FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY revision_id DESC) AS r FROM track_revisions) WHERE r = 1
"""


def catalogue_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per track as its latest delivery states it, nulls included.

    The latest row is kept by an aggregate, so a track delivered again and again is reduced
    to one row per task before the shuffle.
    """
    stated = F.struct("title", "artist_id", "artist_name", "release", "year", "duration")
    latest = read_table(spark, root, "track_revisions").groupBy("track_id").agg(F.max_by(stated, "revision_id").alias("latest"))
    return latest.select("track_id", "latest.*")
