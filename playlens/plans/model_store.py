"""Checks and round trips of saved factor models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions import alpha_of, rank_of, reg_param_of, variant_of
from playlens.session import scratch_path
from playlens.sources.model_store import ModelStore
from playlens.sources.tables import read_table

# Reference SQL: per model and side, vector counts and defects.
VALIDATE_MODEL_STORE_SQL = """
WITH v AS (
  SELECT model_name, 'user' AS side, user_id AS id, features FROM user_factors
  UNION ALL
  SELECT model_name, 'track' AS side, track_id AS id, features FROM track_factors
)
SELECT model_name, side, regexp_extract(model_name, '_([0-9]+)$', 1)::INT AS rank,
       count(*) AS n_vectors, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE len(features) <> regexp_extract(model_name, '_([0-9]+)$', 1)::INT) AS n_wrong_length,
       count(*) FILTER (WHERE len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0) AS n_non_finite
FROM v GROUP BY model_name, side
"""

# Reference SQL: per model, its rank and the vectors a save and load must keep.
MODEL_STORE_ROUNDTRIP_SQL = """
SELECT u.model_name, regexp_extract(u.model_name, '_([0-9]+)$', 1)::INT AS rank,
       u.n AS n_user_vectors, coalesce(t.n, 0) AS n_track_vectors
FROM (SELECT model_name, count(*) AS n FROM user_factors GROUP BY model_name) u
LEFT JOIN (SELECT model_name, count(*) AS n FROM track_factors GROUP BY model_name) t USING (model_name)
"""


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    users = read_table(spark, root, "user_factors").select(
        "model_name", F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
    tracks = read_table(spark, root, "track_factors").select(
        "model_name", F.lit("track").alias("side"), F.col("track_id").alias("id"), "features")
    return users.unionByName(tracks)


def validate_model_store(spark: SparkSession, root: str) -> DataFrame:
    """Per model and side: rank from the name, vectors, distinct ids, vectors of the
    wrong length and vectors holding a NaN, infinite or null element. A model is usable
    when on both sides ``n_ids = n_vectors`` and both defect counts are 0."""
    vectors = _vectors(spark, root).withColumn("_rank", rank_of(F.col("model_name")))
    bad = F.exists("features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vectors.groupBy("model_name", "side").agg(
        F.first("_rank").alias("rank"),
        F.count(F.lit(1)).alias("n_vectors"),
        F.countDistinct("id").alias("n_ids"),
        F.count(F.when(F.size("features") != F.col("_rank"), 1)).alias("n_wrong_length"),
        F.count(F.when(bad, 1)).alias("n_non_finite"),
    )


def save_factor_tables(spark: SparkSession, root: str, store: ModelStore, mode: str = "error") -> list[str]:
    """Save every model of the given factor tables into ``store`` under its name, with
    parameters parsed from the name (``[variant_]als_<regParam>_<alpha>_<rank>``)."""
    users = read_table(spark, root, "user_factors")
    tracks = read_table(spark, root, "track_factors")
    names = [r["model_name"] for r in users.select("model_name").distinct().orderBy("model_name").collect()]
    params = (
        spark.createDataFrame([(n,) for n in names], "model_name string")
        .select("model_name", variant_of(F.col("model_name")).alias("variant"),
                reg_param_of(F.col("model_name")).alias("reg_param"),
                alpha_of(F.col("model_name")).alias("alpha"), rank_of(F.col("model_name")).alias("rank"))
        .collect()
    )
    for p in params:
        name = p["model_name"]
        store.save(
            {**p.asDict(), "max_iter": None, "seed": None, "num_user_blocks": None, "num_item_blocks": None},
            users.where(F.col("model_name") == name).select(F.col("user_id").alias("id"),
                                                            F.lit(None).alias("idx"), "features"),
            tracks.where(F.col("model_name") == name).select(F.col("track_id").alias("id"),
                                                             F.lit(None).alias("idx"), "features"),
            mode=mode,
        )
    return names


def model_store_roundtrip(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Save each model's vectors under its name, load every model back from storage and
    report the rank and the number of vectors loaded per side."""
    store = ModelStore(spark, store_dir or scratch_path(spark, "model_store"))
    names = save_factor_tables(spark, root, store)
    rows = []
    for name in names:
        model = store.load(name)
        rows.append((name, model.params["rank"], model.user_vectors.count(), model.track_vectors.count()))
    return spark.createDataFrame(rows, "model_name string, rank int, n_user_vectors bigint, n_track_vectors bigint")
