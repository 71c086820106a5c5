"""Taking new plays into saved models without training them again."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions import parse_model_name
from playlens.operators.lookup import estimated_bytes, skew_join
from playlens.operators.topk import flatten, top_k
from playlens.plans.common import track_vectors
from playlens.sources.tables import read_plays


def item_squares(tracks: DataFrame) -> dict[str, np.ndarray]:
    """Per model, the sum of y yᵀ over its track vectors y."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch["model_name"].to_numpy(zero_copy_only=False)
            for name in np.unique(names):
                own = batch.filter(pa.array(names == name))["features"]
                matrix = own.flatten().to_numpy().astype(float).reshape(len(own), -1)
                sums[name] = sums.get(name, 0) + matrix.T @ matrix
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([m.ravel().tolist() for m in sums.values()], pa.list_(pa.float64()))],
                              ["model_name", "squares"])

    total: dict[str, np.ndarray] = {}
    for row in tracks.select("model_name", "features").mapInArrow(add, "model_name string, squares array<double>").collect():
        part = np.array(row["squares"])
        total[row["model_name"]] = total.get(row["model_name"], 0) + part.reshape(int(len(part) ** 0.5), -1)
    return total


def fold_in(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Vectors of listeners for the models of ``tracks``, as ``model_name, user_id, features``.

    ``history`` has a row per listener and track: ``n`` plays rows, the sum of their counts in
    ``plays`` and that of ln(1 + count) in ``log_plays``. A vector solves the same normal
    equations as in training, with the track vectors held fixed. A listener's rows are
    bounded by the catalogue, so one task can hold them.
    """
    squares = item_squares(tracks)
    settings = {name: parse_model_name(name) for name in squares}

    def solve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        name, user = key
        model = settings[name]
        vectors = np.stack(rows["features"].to_numpy()).astype(float)
        n = rows["n"].to_numpy(float)
        weights = model["alpha"] * rows["log_plays" if model["variant"] == "log" else "plays"].to_numpy(float)
        left = squares[name] + (vectors * weights[:, None]).T @ vectors + model["reg_param"] * n.sum() * np.eye(vectors.shape[1])
        right = (n + weights) @ vectors
        try:
            solved = np.linalg.solve(left, right)
        except np.linalg.LinAlgError:
            solved = np.linalg.lstsq(left, right)[0]
        return pd.DataFrame({"model_name": [name], "user_id": [user], "features": [solved.tolist()]})

    rows = history.join(tracks, "track_id")
    return rows.groupBy("model_name", "user_id").applyInPandas(solve, "model_name string, user_id string, features array<double>")


def fold_in_new_plays(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Recommend ``k`` new tracks to every held-out listener from all their plays.

    Each saved model gets new vectors for these listeners, cold ones included; tracks in any
    of a listener's rows are left out of the list.
    """
    held_out = read_plays(spark, root, "validation").unionByName(read_plays(spark, root, "test"))
    wanted = held_out.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    _, wanted_bytes = estimated_bytes(wanted, "user_id")
    # Other listeners' plays are left out before anything is counted or moved.
    past = skew_join(read_plays(spark, root, "train"), wanted, ["user_id"], "left_semi", hot_key="user_id", small_bytes=wanted_bytes)
    rows = (past.unionByName(held_out).where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
            .groupBy("user_id", "track_id").agg(
                F.count(F.when(F.col("count") >= 1, 1)).alias("n"),
                F.coalesce(F.sum(F.when(F.col("count") >= 1, F.col("count"))), F.lit(0)).alias("plays"),
                F.coalesce(F.sum(F.when(F.col("count") >= 1, F.log1p("count"))), F.lit(0.0)).alias("log_plays")))
    tracks = track_vectors(spark, root)
    heard = rows.groupBy("user_id").agg(F.collect_list("track_id").alias("heard"))
    listeners = fold_in(rows.where("n > 0"), tracks).join(heard, "user_id")
    return flatten(top_k(listeners, tracks, k, exclude="heard"))


def similar_tracks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every track of every saved model, the ``k`` other tracks whose vectors point most in
    the same direction. Vectors of zeros have no direction and are left out. Directions are
    rounded, so that tracks with the same one tie and come in order of their ids."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    tracks = track_vectors(spark, root).withColumn("length", length).where("length > 0").select(
        "model_name", "track_id", F.transform("features", lambda x: F.round(x.cast("double") / F.col("length"), 11)).alias("features"))
    others = tracks.select("model_name", "features", F.col("track_id").alias("own_id"), F.array("track_id").alias("itself"))
    found = flatten(top_k(others, tracks, k, user_col="own_id", exclude="itself"), user_col="own_id")
    return found.select("model_name", F.col("own_id").alias("track_id"), "rank", F.col("track_id").alias("similar_track_id"),
                        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("score"))).alias("similarity"))


# Reference SQL: the ten tracks closest in direction to each track, by model.
SIMILAR_TRACKS_SQL = """
WITH v AS (
  SELECT model_name, track_id, features::DOUBLE[] AS f FROM track_factors
  WHERE list_dot_product(features::DOUBLE[], features::DOUBLE[]) > 0
), s AS (
  SELECT a.model_name, a.track_id, b.track_id AS similar_track_id, list_cosine_similarity(a.f, b.f) AS similarity
  FROM v a JOIN v b ON b.model_name = a.model_name AND b.track_id <> a.track_id
)
SELECT model_name, track_id, rank::INT AS rank, similar_track_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, track_id ORDER BY round(similarity, 12) DESC, similar_track_id) AS rank FROM s
) WHERE rank <= 10
"""
