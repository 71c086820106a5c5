"""Building blocks shared by the jobs: factor tables, evaluated listeners, seen tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions import dot
from playlens.operators.lookup import estimated_bytes, skew_join, vector_stats
from playlens.operators.topk import top_k
from playlens.sources.tables import read_plays, read_table

#: The model the single-model reports look at unless told otherwise.
DEFAULT_MODEL = "als_0_40_21"
#: List length of the evaluation sweeps.
DEFAULT_K = 500


def user_vectors(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """``model_name, user_id, features``; the model filter is pushed into the scan."""
    df = read_table(spark, root, "user_factors").select("model_name", "user_id", "features")
    return df.where(F.col("model_name") == model) if model else df


def track_vectors(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    df = read_table(spark, root, "track_factors").select("model_name", "track_id", "features")
    return df.where(F.col("model_name") == model) if model else df


def model_names(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model: the distinct model names of the user vectors."""
    return read_table(spark, root, "user_factors").select("model_name").distinct()


def distinct_listeners(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def listeners_with_vectors(users: DataFrame, plays: DataFrame) -> DataFrame:
    """User vectors of the listeners that occur in ``plays`` (exact id match)."""
    return users.join(distinct_listeners(plays), "user_id", "left_semi")


def seen_tracks(train: DataFrame, listeners: DataFrame) -> DataFrame:
    """``user_id, seen``: the distinct track ids each listener has in training plays.

    Training plays are first reduced to the requested listeners (a semi join) and to
    distinct pairs, which map-side aggregation collapses before any shuffle, so even a
    listener holding a third of all rows contributes at most one entry per track.
    """
    wanted = listeners.select("user_id").distinct()
    _, wanted_bytes = estimated_bytes(wanted, "user_id")
    pairs = skew_join(
        train.where(F.col("track_id").isNotNull()).select("user_id", "track_id"),
        wanted, ["user_id"], "left_semi", hot_key="user_id", small_bytes=wanted_bytes,
    ).distinct()
    return pairs.groupBy("user_id").agg(F.collect_list("track_id").alias("seen"))


def recommend(spark: SparkSession, root: str, *, model: str | None = None, split: str = "validation",
              k: int = DEFAULT_K, exclude_seen: bool = False, plan: str = "auto",
              vectors: tuple[DataFrame, DataFrame] | None = None, listeners: DataFrame | None = None) -> DataFrame:
    """Top-``k`` lists for the listeners of ``split`` that have a vector of the model.

    ``model=None`` scores every saved model in one pass. With ``exclude_seen``, tracks
    the listener has in any training row are left out before ranking, so lists stay
    full length whenever enough unseen tracks exist. ``vectors`` (user and track vector
    tables, for instance from a model store) replaces the factor tables under ``root``,
    and ``listeners`` (with a ``user_id`` column) those of ``split``.
    """
    plays = read_plays(spark, root, split) if listeners is None else listeners
    if vectors is None:
        all_users, all_tracks = user_vectors(spark, root, model), track_vectors(spark, root, model)
    else:
        all_users, all_tracks = vectors
        if model:
            all_users = all_users.where(F.col("model_name") == model)
            all_tracks = all_tracks.where(F.col("model_name") == model)
    users = listeners_with_vectors(all_users, plays)
    exclude = None
    if exclude_seen:
        seen = seen_tracks(read_plays(spark, root, "train"), users)
        users = users.join(seen, "user_id", "left").withColumn(
            "seen", F.coalesce(F.col("seen"), F.array().cast("array<string>"))
        )
        exclude = "seen"
    return top_k(users, all_tracks, k, exclude=exclude, plan=plan)


def score_rows(pairs: DataFrame, users: DataFrame, tracks: DataFrame, *, per_model: bool) -> DataFrame:
    """Attach ``prediction`` (dot product as doubles) to rows of ``pairs`` whose listener
    and track both have vectors; rows without either are dropped.

    Track vectors (bounded by the catalogue) are broadcast when within budget; listener
    vectors grow with the listeners, so that join shuffles, with hot listeners salted.
    """
    u = users.select("model_name", "user_id", F.col("features").alias("_uf"))
    t = tracks.select("model_name", "track_id", F.col("features").alias("_tf"))
    if not per_model:
        u = u.drop("model_name")
        t_on = ["track_id"]
        t = t.drop("model_name")
    else:
        t_on = ["model_name", "track_id"]
    u_bytes, u_len = vector_stats(u, "user_id", "_uf")
    t_bytes, t_len = vector_stats(t, "track_id", "_tf")
    joined = skew_join(pairs, u, ["user_id"], "inner", hot_key="user_id", small_bytes=u_bytes)
    joined = skew_join(joined, t, t_on, "inner", hot_key="track_id", small_bytes=t_bytes)
    return joined.withColumn("prediction", dot("_uf", "_tf", max(u_len, t_len))).drop("_uf", "_tf")
