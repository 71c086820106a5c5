"""Recommendation jobs on saved factor models: top-k lists and their shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.lookup import estimated_bytes, lookup_join
from playlens.operators.metrics import truth_sets
from playlens.operators.topk import flatten, nest, top_k
from playlens.plans.common import (
    DEFAULT_K,
    DEFAULT_MODEL,
    distinct_listeners,
    model_names,
    recommend,
    seen_tracks,
    track_vectors,
    user_vectors,
)
from playlens.sources.tables import read_catalogue, read_plays

# Reference SQL: the top-k list of one model for each validation listener with a vector.
TOP_K_SQL = """
WITH u AS (
  SELECT user_id, features FROM user_factors
  WHERE model_name = 'als_0_40_21' AND user_id IN (SELECT user_id FROM plays_validation)
), t AS (
  SELECT track_id, features FROM track_factors WHERE model_name = 'als_0_40_21'
), s AS (
  SELECT u.user_id, t.track_id,
         list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS score
  FROM u CROSS JOIN t
)
SELECT user_id, rank::INT AS rank, track_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id ASC) AS rank FROM s
) WHERE rank <= 500
"""

# Reference SQL: the top-k lists nested as one ordered array per listener.
FACTOR_TOP_K_SQL = f"""
SELECT user_id, list({{'track_id': track_id, 'score': score}} ORDER BY rank) AS recommendations
FROM ({TOP_K_SQL}) GROUP BY user_id
"""

# Reference SQL: the same lists without tracks the listener has in training plays.
TOP_K_UNSEEN_SQL = """
WITH u AS (
  SELECT user_id, features FROM user_factors
  WHERE model_name = 'als_0_40_21' AND user_id IN (SELECT user_id FROM plays_validation)
), t AS (
  SELECT track_id, features FROM track_factors WHERE model_name = 'als_0_40_21'
), s AS (
  SELECT u.user_id, t.track_id,
         list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS score
  FROM u CROSS JOIN t
  WHERE NOT EXISTS (SELECT 1 FROM plays_train p WHERE p.user_id = u.user_id AND p.track_id = t.track_id)
)
SELECT user_id, rank::INT AS rank, track_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id ASC) AS rank FROM s
) WHERE rank <= 500
"""

# Reference SQL: each listener's ordered list beside their relevant set.
RANKED_LISTS_WITH_TRUTH_SQL = f"""
WITH flat AS ({TOP_K_SQL}),
lists AS (SELECT user_id, list(track_id ORDER BY rank) AS predicted FROM flat GROUP BY user_id),
truth AS (
  SELECT user_id, list_sort(list(DISTINCT track_id)) AS relevant
  FROM plays_validation WHERE track_id IS NOT NULL GROUP BY user_id
)
SELECT l.user_id, l.predicted, t.relevant FROM lists l JOIN truth t USING (user_id)
"""

# Reference SQL: each listener's unordered top-k set beside their relevant set.
PREDICTED_SETS_WITH_TRUTH_SQL = f"""
WITH flat AS ({TOP_K_SQL}),
sets AS (SELECT user_id, list_sort(list(track_id)) AS predicted_set FROM flat GROUP BY user_id),
truth AS (
  SELECT user_id, list_sort(list(DISTINCT track_id)) AS relevant
  FROM plays_validation WHERE track_id IS NOT NULL GROUP BY user_id
)
SELECT s.user_id, t.relevant, s.predicted_set FROM sets s JOIN truth t USING (user_id)
"""

# Reference SQL: per model, listeners scored, list entries and entries already heard.
SEEN_IN_RECOMMENDATIONS_SQL = """
WITH u AS (
  SELECT model_name, user_id, features FROM user_factors
  WHERE user_id IN (SELECT user_id FROM plays_validation)
), s AS (
  SELECT u.model_name, u.user_id, t.track_id,
         list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS score
  FROM u JOIN track_factors t ON t.model_name = u.model_name
), r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY score DESC, track_id) AS rank
    FROM s) WHERE rank <= 500
), heard AS (SELECT DISTINCT user_id, track_id FROM plays_train WHERE track_id IS NOT NULL)
SELECT m.model_name,
       (SELECT count(*) FROM u WHERE u.model_name = m.model_name) AS n_users,
       (SELECT count(*) FROM r WHERE r.model_name = m.model_name) AS n_recommended,
       (SELECT count(*) FROM r JOIN heard h USING (user_id, track_id) WHERE r.model_name = m.model_name) AS n_seen
FROM (SELECT DISTINCT model_name FROM user_factors) m
"""

# Reference SQL: per model, validation listeners and tracks without a vector.
COLD_START_COUNTS_SQL = """
WITH vu AS (SELECT DISTINCT user_id FROM plays_validation WHERE user_id IS NOT NULL),
vt AS (SELECT DISTINCT track_id FROM plays_validation WHERE track_id IS NOT NULL),
m AS (SELECT DISTINCT model_name FROM user_factors)
SELECT m.model_name,
       (SELECT count(*) FROM vu) AS n_users,
       (SELECT count(*) FROM vu WHERE user_id IN
          (SELECT user_id FROM user_factors f WHERE f.model_name = m.model_name)) AS n_evaluated,
       (SELECT count(*) FROM vu) - (SELECT count(*) FROM vu WHERE user_id IN
          (SELECT user_id FROM user_factors f WHERE f.model_name = m.model_name)) AS n_cold_users,
       (SELECT count(*) FROM vt) AS n_tracks,
       (SELECT count(*) FROM vt WHERE track_id NOT IN
          (SELECT track_id FROM track_factors f WHERE f.model_name = m.model_name)) AS n_cold_tracks
FROM m
"""


def factor_top_k(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, k: int = DEFAULT_K) -> DataFrame:
    """One row per validation listener with a vector: the model's ``k`` best tracks as
    ``array<struct<track_id, score>>``, best first (ties by track id)."""
    recs = recommend(spark, root, model=model, k=k)
    return nest(recs).select("user_id", "recommendations")


def flatten_recommendations(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                            k: int = DEFAULT_K) -> DataFrame:
    """The top-k lists as rows ``user_id, rank, track_id, score``; ranks count from 1."""
    return flatten(recommend(spark, root, model=model, k=k)).select("user_id", "rank", "track_id", "score")


def top_k_unseen(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, k: int = DEFAULT_K) -> DataFrame:
    """Top-k lists that leave out tracks the listener already has in training plays."""
    recs = recommend(spark, root, model=model, k=k, exclude_seen=True)
    return flatten(recs).select("user_id", "rank", "track_id", "score")


def ranked_lists_with_truth(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                            k: int = DEFAULT_K) -> DataFrame:
    """Each evaluated listener's ordered list beside their relevant validation set."""
    recs = recommend(spark, root, model=model, k=k)
    truth = truth_sets(read_plays(spark, root, "validation"))
    return recs.join(truth, "user_id").select("user_id", F.col("items").alias("predicted"), "relevant")


def predicted_sets_with_truth(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                              k: int = DEFAULT_K) -> DataFrame:
    """As :func:`ranked_lists_with_truth`, with the list regrouped into a sorted set."""
    recs = recommend(spark, root, model=model, k=k)
    truth = truth_sets(read_plays(spark, root, "validation"))
    return recs.join(truth, "user_id").select(
        "user_id", "relevant", F.array_sort("items").alias("predicted_set")
    )


def recommend_new_tracks(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, k: int = 10) -> DataFrame:
    """Ten unheard tracks per validation listener with title and artist for display.

    Catalogue rows are reduced to one per track (a restated track keeps one of its rows
    whole) and looked up with a size-checked broadcast.
    """
    flat = flatten(recommend(spark, root, model=model, k=k, exclude_seen=True))
    catalogue = (
        read_catalogue(spark, root)
        .groupBy("track_id")
        .agg(F.min(F.struct("title", "artist_name")).alias("_meta"))
    )
    _, est = estimated_bytes(catalogue.select("track_id", F.col("_meta.title").alias("t"),
                                              F.col("_meta.artist_name").alias("a")),
                             "track_id", "t", "a")
    out = lookup_join(flat, "track_id", catalogue, "track_id", ["_meta"], est_bytes=est)
    return out.select(
        "user_id", "rank", "track_id", "score",
        F.col("_meta.title").alias("title"), F.col("_meta.artist_name").alias("artist_name"),
    )


def seen_in_recommendations(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Per model: listeners scored, list entries, and entries the listener already heard."""
    recs = recommend(spark, root, k=k)
    seen = seen_tracks(read_plays(spark, root, "train"), distinct_listeners(read_plays(spark, root, "validation")))
    joined = recs.join(seen, "user_id", "left")
    per_user = joined.select(
        "model_name",
        F.size("items").alias("n"),
        F.size(F.array_intersect("items", F.coalesce(F.col("seen"), F.array().cast("array<string>")))).alias("s"),
    )
    counts = per_user.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n").cast("bigint").alias("n_recommended"),
        F.sum("s").cast("bigint").alias("n_seen"),
    )
    return (
        model_names(spark, root)
        .join(counts, "model_name", "left")
        .select(
            "model_name",
            F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
            F.coalesce("n_recommended", F.lit(0)).cast("bigint").alias("n_recommended"),
            F.coalesce("n_seen", F.lit(0)).cast("bigint").alias("n_seen"),
        )
    )


def cold_start_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per model: validation listeners and tracks with no vector, which evaluation drops."""
    plays = read_plays(spark, root, "validation")
    listeners = distinct_listeners(plays)
    tracks = plays.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    totals = plays.agg(
        F.countDistinct("user_id").alias("n_users"), F.countDistinct("track_id").alias("n_tracks")
    ).first()
    evaluated = (
        user_vectors(spark, root).join(listeners, "user_id", "left_semi")
        .groupBy("model_name").agg(F.count(F.lit(1)).alias("n_evaluated"))
    )
    warm_tracks = (
        track_vectors(spark, root).join(tracks, "track_id", "left_semi")
        .groupBy("model_name").agg(F.count(F.lit(1)).alias("n_warm_tracks"))
    )
    per_model = (
        model_names(spark, root)
        .join(evaluated, "model_name", "left")
        .join(warm_tracks, "model_name", "left")
    )
    n_users, n_tracks = F.lit(int(totals["n_users"])), F.lit(int(totals["n_tracks"]))
    n_eval = F.coalesce("n_evaluated", F.lit(0)).cast("bigint")
    return per_model.select(
        "model_name",
        n_users.cast("bigint").alias("n_users"),
        n_eval.alias("n_evaluated"),
        (n_users - n_eval).cast("bigint").alias("n_cold_users"),
        n_tracks.cast("bigint").alias("n_tracks"),
        (n_tracks - F.coalesce("n_warm_tracks", F.lit(0))).cast("bigint").alias("n_cold_tracks"),
    )


# Reference SQL: top-500 tracks of one model for every listener with a vector.
ALL_LISTENERS_TOP_K_SQL = """
WITH u AS (SELECT user_id, features FROM user_factors WHERE model_name = 'als_0_40_21'),
t AS (SELECT track_id, features FROM track_factors WHERE model_name = 'als_0_40_21'),
s AS (
  SELECT u.user_id, t.track_id, list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS score
  FROM u CROSS JOIN t
)
SELECT user_id, rank::INT AS rank, track_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id ASC) AS rank FROM s
) WHERE rank <= 500
"""


def all_listeners_top_k(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, k: int = DEFAULT_K) -> DataFrame:
    """Batch scoring for serving: the ``k`` best tracks of ``model`` for every listener
    that has a vector, as rows ``user_id, rank, track_id, score``."""
    users = user_vectors(spark, root, model)
    return flatten(top_k(users, track_vectors(spark, root, model), k)).select("user_id", "rank", "track_id", "score")
