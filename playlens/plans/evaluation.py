"""Model evaluation: ranking metrics on held-out listeners, sweeps, shortlist, report.

Each evaluated listener (a held-out listener with a vector of the model) gets the
model's top-k list; the relevant set is the listener's distinct held-out tracks,
whatever the count. Precision at k divides hits by k; average precision divides by the
size of the relevant set. The set-based ("v1") evaluation swaps the roles: the sorted
relevant list is ranked against the unordered top-k set; ``swapped=True`` selects it.

Sweeps persist every model's metrics as soon as that model is evaluated and re-render
the text report, so a stopped sweep loses nothing and a restart skips finished models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.functions import parse_model_name, shortest_decimal, variant_of
from playlens.operators.metrics import per_user_metrics, summarize, truth_sets
from playlens.plans.common import DEFAULT_K, DEFAULT_MODEL, model_names, recommend, track_vectors, user_vectors
from playlens.plans.runlog import pending_evaluation
from playlens.plans.training import train_sweep
from playlens.session import release_unused, scratch_path
from playlens.sources.model_store import ModelStore
from playlens.sources.run_log import RunLog
from playlens.sources.sinks import append, path_exists, publish
from playlens.operators.prepare import flag_known_tracks
from playlens.sources.tables import read_catalogue, read_plays


def _per_user_sql(model_filter: str, split_table: str, k: int, unseen: bool = False) -> str:
    unseen_clause = (
        "WHERE NOT EXISTS (SELECT 1 FROM plays_train p WHERE p.user_id = u.user_id AND p.track_id = t.track_id)"
        if unseen else ""
    )
    return f"""
WITH u AS (
  SELECT model_name, user_id, features FROM user_factors
  WHERE {model_filter} AND user_id IN (SELECT user_id FROM {split_table})
), t AS (
  SELECT model_name, track_id, features FROM track_factors WHERE {model_filter}
), s AS (
  SELECT u.model_name, u.user_id, t.track_id,
         list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS score
  FROM u JOIN t ON t.model_name = u.model_name {unseen_clause}
), r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY score DESC, track_id) AS rank
    FROM s) WHERE rank <= {k}
), rel AS (SELECT DISTINCT user_id, track_id FROM {split_table} WHERE track_id IS NOT NULL),
nrel AS (SELECT user_id, count(*) AS n_relevant FROM rel GROUP BY user_id),
h AS (
  SELECT r.model_name, r.user_id, r.rank, (rel.track_id IS NOT NULL)::INT AS hit
  FROM r LEFT JOIN rel ON rel.user_id = r.user_id AND rel.track_id = r.track_id
), c AS (
  SELECT *, sum(hit) OVER (PARTITION BY model_name, user_id ORDER BY rank) AS cum FROM h
), per AS (
  SELECT u.model_name, u.user_id, coalesce(any_value(nrel.n_relevant), 0) AS n_relevant,
         coalesce(sum(c.hit), 0) AS hits,
         coalesce(sum(CASE WHEN c.hit = 1 THEN c.cum / c.rank END), 0) AS ap_sum
  FROM u
  LEFT JOIN c ON c.model_name = u.model_name AND c.user_id = u.user_id
  LEFT JOIN nrel ON nrel.user_id = u.user_id
  GROUP BY u.model_name, u.user_id
)
SELECT model_name, user_id, n_relevant, hits, hits / {k} AS precision_at_k,
       CASE WHEN n_relevant > 0 THEN ap_sum / n_relevant ELSE 0 END AS average_precision
FROM per
"""


def _swapped_per_user_sql(model_filter: str, split_table: str, k: int) -> str:
    return f"""
WITH u AS (
  SELECT model_name, user_id, features FROM user_factors
  WHERE {model_filter} AND user_id IN (SELECT user_id FROM {split_table})
), t AS (
  SELECT model_name, track_id, features FROM track_factors WHERE {model_filter}
), s AS (
  SELECT u.model_name, u.user_id, t.track_id,
         list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS score
  FROM u JOIN t ON t.model_name = u.model_name
), r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY score DESC, track_id) AS rank
    FROM s) WHERE rank <= {k}
), np AS (SELECT model_name, user_id, count(*) AS n_p FROM r GROUP BY ALL),
rl AS (
  SELECT user_id, track_id, row_number() OVER (PARTITION BY user_id ORDER BY track_id) AS pos
  FROM (SELECT DISTINCT user_id, track_id FROM {split_table} WHERE track_id IS NOT NULL)
), h AS (
  SELECT u.model_name, u.user_id, rl.pos, (r.track_id IS NOT NULL)::INT AS hit
  FROM u JOIN rl ON rl.user_id = u.user_id
  LEFT JOIN r ON r.model_name = u.model_name AND r.user_id = u.user_id AND r.track_id = rl.track_id
), c AS (
  SELECT *, sum(hit) OVER (PARTITION BY model_name, user_id ORDER BY pos) AS cum FROM h
), per AS (
  SELECT u.model_name, u.user_id,
         coalesce(sum(CASE WHEN c.pos <= {k} THEN c.hit ELSE 0 END), 0) AS hits,
         coalesce(sum(CASE WHEN c.hit = 1 THEN c.cum / c.pos END), 0) AS ap_sum,
         coalesce(any_value(np.n_p), 0) AS n_p
  FROM u
  LEFT JOIN c ON c.model_name = u.model_name AND c.user_id = u.user_id
  LEFT JOIN np ON np.model_name = u.model_name AND np.user_id = u.user_id
  GROUP BY u.model_name, u.user_id
)
SELECT model_name, user_id, hits, hits / {k} AS precision_at_k,
       CASE WHEN n_p > 0 THEN ap_sum / n_p ELSE 0 END AS average_precision
FROM per
"""


_ONE_MODEL = f"model_name = '{DEFAULT_MODEL}'"

# Reference SQL: per-listener hits, precision at 500 and average precision of one model.
PER_USER_RANKING_METRICS_SQL = f"""
SELECT user_id, n_relevant::INT AS n_relevant, hits::INT AS hits, precision_at_k, average_precision
FROM ({_per_user_sql(_ONE_MODEL, "plays_validation", DEFAULT_K)})
"""

# Reference SQL: precision at 500 of one model on validation listeners.
PRECISION_AT_K_SQL = f"""
SELECT model_name, {DEFAULT_K} AS k, count(*) AS n_users, sum(hits) / ({DEFAULT_K} * count(*)) AS precision_at_k
FROM ({_per_user_sql(_ONE_MODEL, "plays_validation", DEFAULT_K)}) GROUP BY model_name
"""

# Reference SQL: mean average precision of one model on validation listeners.
MEAN_AVERAGE_PRECISION_SQL = f"""
SELECT model_name, count(*) AS n_users, avg(average_precision) AS mean_average_precision
FROM ({_per_user_sql(_ONE_MODEL, "plays_validation", DEFAULT_K)}) GROUP BY model_name
"""

# Reference SQL: set-based swapped-role metrics for one model.
SET_METRICS_SWAPPED_SQL = f"""
SELECT model_name, count(*) AS n_users, sum(hits) / ({DEFAULT_K} * count(*)) AS precision_at_k,
       avg(average_precision) AS mean_average_precision
FROM ({_swapped_per_user_sql(_ONE_MODEL, "plays_validation", DEFAULT_K)}) GROUP BY model_name
"""

# Reference SQL: average precision of every model and validation listener.
VALIDATION_AP_SQL = f"""
SELECT model_name, user_id, average_precision FROM ({_per_user_sql("TRUE", "plays_validation", DEFAULT_K)})
"""

# Reference SQL: precision at 500 and MAP of every model on validation listeners.
VALIDATION_SWEEP_SQL = f"""
SELECT model_name, count(hits) AS n_users, sum(hits) / ({DEFAULT_K} * nullif(count(hits), 0)) AS precision_at_k,
       avg(average_precision) AS mean_average_precision
FROM (SELECT DISTINCT model_name FROM user_factors)
LEFT JOIN ({_per_user_sql("TRUE", "plays_validation", DEFAULT_K)}) USING (model_name) GROUP BY model_name
"""

# Reference SQL: the sweep with already-heard tracks left out of every list.
VALIDATION_SWEEP_UNSEEN_SQL = f"""
SELECT model_name, count(hits) AS n_users, sum(hits) / ({DEFAULT_K} * nullif(count(hits), 0)) AS precision_at_k,
       avg(average_precision) AS mean_average_precision
FROM (SELECT DISTINCT model_name FROM user_factors)
LEFT JOIN ({_per_user_sql("TRUE", "plays_validation", DEFAULT_K, unseen=True)}) USING (model_name) GROUP BY model_name
"""

# Reference SQL: set-based swapped-role metrics for every model.
VALIDATION_SWEEP_V1_SQL = f"""
SELECT model_name, count(hits) AS n_users, sum(hits) / ({DEFAULT_K} * nullif(count(hits), 0)) AS precision_at_k,
       avg(average_precision) AS mean_average_precision
FROM (SELECT DISTINCT model_name FROM user_factors)
LEFT JOIN ({_swapped_per_user_sql("TRUE", "plays_validation", DEFAULT_K)}) USING (model_name) GROUP BY model_name
"""

# Reference SQL: swapped-role metrics for every model on the test split.
TEST_SHORTLIST_EVAL_V1_SQL = f"""
SELECT model_name, count(hits) AS n_users, sum(hits) / ({DEFAULT_K} * nullif(count(hits), 0)) AS precision_at_k,
       avg(average_precision) AS mean_average_precision
FROM (SELECT DISTINCT model_name FROM user_factors)
LEFT JOIN ({_swapped_per_user_sql("TRUE", "plays_test", DEFAULT_K)}) USING (model_name) GROUP BY model_name
"""

# Reference SQL: models ranked within their variant by validation MAP.
BEST_MODEL_PER_VARIANT_SQL = f"""
WITH m AS ({VALIDATION_SWEEP_SQL}),
v AS (
  SELECT *, CASE WHEN model_name LIKE 'log\\_%' ESCAPE '\\' THEN 'log'
                 WHEN model_name LIKE 'filter\\_%' ESCAPE '\\' THEN 'filter' ELSE 'plain' END AS variant
  FROM m
)
SELECT model_name, variant, mean_average_precision, precision_at_k,
       row_number() OVER (PARTITION BY variant
                          ORDER BY mean_average_precision DESC, precision_at_k DESC, model_name)::INT AS place
FROM v
"""

# Reference SQL: per variant, the best validation model evaluated on the test split.
TEST_SHORTLIST_EVAL_SQL = f"""
WITH best AS (SELECT * FROM ({BEST_MODEL_PER_VARIANT_SQL})),
pick AS (
  SELECT variant, model_name FROM (
    SELECT variant, model_name, row_number() OVER (PARTITION BY variant
                                                   ORDER BY mean_average_precision DESC, model_name) AS r
    FROM best) WHERE r = 1
), test AS (
  SELECT model_name, count(*) AS n_users, sum(hits) / ({DEFAULT_K} * count(*)) AS precision_at_k,
         avg(average_precision) AS mean_average_precision
  FROM ({_per_user_sql("TRUE", "plays_test", DEFAULT_K)}) GROUP BY model_name
)
SELECT p.variant, p.model_name, coalesce(t.n_users, 0) AS n_users, t.precision_at_k, t.mean_average_precision
FROM pick p LEFT JOIN test t USING (model_name)
"""


# Reference SQL: the three report lines per model of the validation sweep.
METRICS_REPORT_SQL = f"""
WITH m AS ({VALIDATION_SWEEP_SQL})
SELECT model_name, 1 AS line_no, 'Results for model ' || model_name AS line FROM m
UNION ALL
SELECT model_name, 2, 'Precision at {DEFAULT_K} : ' || precision_at_k::VARCHAR FROM m
UNION ALL
SELECT model_name, 3, 'Mean Average Precision: ' || mean_average_precision::VARCHAR FROM m
"""


def per_user_evaluation(spark: SparkSession, root: str, *, model: str | None = DEFAULT_MODEL,
                        split: str = "validation", k: int = DEFAULT_K, exclude_seen: bool = False,
                        swapped: bool = False, vectors: tuple[DataFrame, DataFrame] | None = None,
                        truth: DataFrame | None = None) -> DataFrame:
    """Per (model, listener) metrics: ``model_name, user_id, n_relevant, hits,
    precision_at_k, average_precision``. ``model=None`` evaluates every saved model;
    ``vectors`` replaces the factor tables (see :func:`playlens.plans.common.recommend`)
    and ``truth`` the listeners of ``split`` with their relevant sets."""
    if truth is None:
        truth = truth_sets(read_plays(spark, root, split))
    recs = recommend(spark, root, model=model, k=k, exclude_seen=exclude_seen, vectors=vectors, listeners=truth)
    joined = recs.join(truth, "user_id", "left").withColumn(
        "relevant", F.coalesce(F.col("relevant"), F.array().cast("array<string>"))
    )
    if swapped:
        joined = joined.select("model_name", "user_id", F.col("relevant").alias("ranked"),
                               F.col("items").alias("relevant"))
        return per_user_metrics(joined, k, ranked="ranked", relevant="relevant")
    return per_user_metrics(joined.withColumnRenamed("items", "predicted"), k)


def per_user_ranking_metrics(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                             k: int = DEFAULT_K) -> DataFrame:
    """One row per evaluated validation listener: relevant set size, hits, precision at
    k and average precision; their means are the model's metrics."""
    return per_user_evaluation(spark, root, model=model, k=k).select(
        "user_id", "n_relevant", "hits", "precision_at_k", "average_precision"
    )


def precision_at_k(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, k: int = DEFAULT_K) -> DataFrame:
    """Precision at k of one model, averaged over evaluated validation listeners."""
    summary = summarize(per_user_evaluation(spark, root, model=model, k=k), k)
    return summary.select("model_name", F.lit(k).alias("k"), "n_users", "precision_at_k")


def mean_average_precision(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                           k: int = DEFAULT_K) -> DataFrame:
    """Mean average precision of one model's ranked lists on validation listeners."""
    summary = summarize(per_user_evaluation(spark, root, model=model, k=k), k)
    return summary.select("model_name", "n_users", "mean_average_precision")


def set_metrics_swapped(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, k: int = DEFAULT_K) -> DataFrame:
    """Set-based ("v1") metrics for one model: the sorted relevant list ranked
    against the unordered top-k set."""
    return summarize(per_user_evaluation(spark, root, model=model, k=k, swapped=True), k)


def evaluate_all(spark: SparkSession, root: str, *, split: str = "validation", k: int = DEFAULT_K,
                 exclude_seen: bool = False, swapped: bool = False) -> DataFrame:
    """``model_name, n_users, precision_at_k, mean_average_precision`` for every model,
    in one pass over the listeners (no per-model persistence). A model that has vectors but
    no listener to evaluate has 0 users and no metrics."""
    metrics = summarize(per_user_evaluation(spark, root, model=None, split=split, k=k,
                                            exclude_seen=exclude_seen, swapped=swapped), k)
    return model_names(spark, root).join(metrics, "model_name", "left").select(
        "model_name", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"), "precision_at_k", "mean_average_precision")


def report_lines(metrics: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Three report lines per model: its name, precision at k and MAP.

    Numbers are written as the shortest decimal that reads back as the same double.
    """
    lines = F.array(
        F.struct(F.lit(1).alias("line_no"), F.concat(F.lit("Results for model "), F.col("model_name")).alias("line")),
        F.struct(F.lit(2).alias("line_no"),
                 F.concat(F.lit(f"Precision at {k} : "), F.col("_p")).alias("line")),
        F.struct(F.lit(3).alias("line_no"),
                 F.concat(F.lit("Mean Average Precision: "), F.col("_m")).alias("line")),
    )
    return (
        metrics.withColumn("_p", shortest_decimal(F.col("precision_at_k")))
        .withColumn("_m", shortest_decimal(F.col("mean_average_precision")))
        .select("model_name", F.explode(lines).alias("l"))
        .select("model_name", F.col("l.line_no").cast("int").alias("line_no"), F.col("l.line").alias("line"))
    )


def write_report(spark: SparkSession, metrics: DataFrame, location: str, k: int = DEFAULT_K) -> None:
    """Write the report as one text file, models in ascending name order, replacing the
    previous rendering only once the new one is complete."""
    text = report_lines(metrics, k).orderBy("model_name", "line_no").select("line").coalesce(1)
    publish(spark, text, location, mode="overwrite", fmt="text")


METRICS = "model_name string, n_users bigint, precision_at_k double, mean_average_precision double"


def run_sweep(spark: SparkSession, root: str, out_dir: str, *, split: str = "validation", k: int = DEFAULT_K,
              exclude_seen: bool = False, swapped: bool = False, catalogue_only: bool = False,
              models: list[str] | None = None, store: ModelStore | None = None) -> DataFrame:
    """Evaluate every model (or ``models``) one at a time, in ascending name order.

    Each model's metrics row is appended to ``<out_dir>/metrics`` with the settings it was
    computed under as soon as it is known, and ``<out_dir>/report`` is re-rendered. A restart
    skips models that have metrics under the same settings. ``eval_started``, then
    ``eval_finished`` or, for a model without vectors, ``eval_failed`` go to
    ``<out_dir>/_runs``. With ``store`` the models come from a model store instead of the
    factor tables; with ``catalogue_only`` plays of tracks outside the catalogue don't count.
    """
    metrics_path = f"{out_dir}/metrics"
    log = RunLog(spark, f"{out_dir}/_runs")
    if models is None:
        if store is not None:
            models = store.models()
        else:
            models = [r["model_name"] for r in model_names(spark, root).orderBy("model_name").collect()]
    settings = {"split": split, "k": k, "exclude_seen": exclude_seen, "swapped": swapped, "catalogue_only": catalogue_only}
    schema = f"{METRICS}, split string, k int, exclude_seen boolean, swapped boolean, catalogue_only boolean"

    def saved() -> DataFrame:
        found = spark.read.schema(schema).parquet(metrics_path) if path_exists(spark, metrics_path) else spark.createDataFrame([], schema)
        for name, value in settings.items():
            found = found.where(F.col(name) == value)
        return found.select("model_name", "n_users", "precision_at_k", "mean_average_precision")

    done = {r["model_name"] for r in saved().select("model_name").distinct().collect()}
    pending = sorted(set(models) - done)
    if pending:
        plays = read_plays(spark, root, split)
        if catalogue_only:
            plays = flag_known_tracks(plays, read_catalogue(spark, root)).where("_known_track")
        truth_path = scratch_path(spark, "truth")
        truth_sets(plays).write.parquet(truth_path)  # once for all models
        truth = spark.read.parquet(truth_path)
    for name in pending:
        attempt = log.new_attempt()
        log.log(attempt, parse_model_name(name), "eval_started", split=split)
        if store is None:
            vectors = user_vectors(spark, root, name), track_vectors(spark, root, name)
        else:
            vectors = store.vectors("user", [name]), store.vectors("track", [name])
        if vectors[0].isEmpty():
            log.log(attempt, parse_model_name(name), "eval_failed", split=split, message="the model has no vectors")
            continue
        result = summarize(per_user_evaluation(spark, root, model=name, k=k, exclude_seen=exclude_seen, swapped=swapped,
                                               vectors=vectors, truth=truth), k).first()
        row = result.asDict() if result else {"model_name": name, "n_users": 0, "precision_at_k": None, "mean_average_precision": None}
        append(spark.createDataFrame([row | settings], schema), metrics_path)
        write_report(spark, saved(), f"{out_dir}/report", k)
        log.log(attempt, parse_model_name(name), "eval_finished", split=split)
        release_unused(spark)
    if done and not pending:
        # A stop between a metrics append and its report leaves the report one model
        # behind; a restart with nothing left to evaluate renders it again.
        write_report(spark, saved(), f"{out_dir}/report", k)
    return saved().where(F.col("model_name").isin(models))


def validation_sweep(spark: SparkSession, root: str, k: int = DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """Precision at k and MAP of every saved model on validation listeners, persisted
    per model with a three-line text report per model."""
    out_dir = out_dir or scratch_path(spark, "validation_sweep")
    return run_sweep(spark, root, out_dir, k=k)


def validation_sweep_unseen(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """The validation sweep with already-heard tracks left out of every list."""
    return evaluate_all(spark, root, k=k, exclude_seen=True)


def validation_sweep_v1(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Set-based ("v1") swapped-role metrics for every model on validation."""
    return evaluate_all(spark, root, k=k, swapped=True)


def test_shortlist_eval_v1(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Set-based ("v1") swapped-role metrics for every model on the test split."""
    return evaluate_all(spark, root, split="test", k=k, swapped=True)


def rank_within_variant(metrics: DataFrame) -> DataFrame:
    """Add ``variant`` and ``place``: 1 for the best validation MAP of its variant, ties
    by higher precision, then model name."""
    window = Window.partitionBy("variant").orderBy(
        F.desc("mean_average_precision"), F.desc("precision_at_k"), F.asc("model_name")
    )
    return metrics.withColumn("variant", variant_of(F.col("model_name"))).withColumn(
        "place", F.row_number().over(window).cast("int")
    )


def best_model_per_variant(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Saved models ranked within their variant by validation MAP, to pick the shortlist."""
    ranked = rank_within_variant(evaluate_all(spark, root, k=k))
    return ranked.select("model_name", "variant", "mean_average_precision", "precision_at_k", "place")


def test_shortlist_eval(spark: SparkSession, root: str, k: int = DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """Per variant, the model with the best validation MAP (ties by name), evaluated on
    the test split; the report of the picks is written as text."""
    validation = evaluate_all(spark, root, k=k).withColumn("variant", variant_of(F.col("model_name")))
    pick_window = Window.partitionBy("variant").orderBy(F.desc("mean_average_precision"), F.asc("model_name"))
    picks = [
        (r["variant"], r["model_name"])
        for r in validation.withColumn("_r", F.row_number().over(pick_window)).where(F.col("_r") == 1)
        .select("variant", "model_name").collect()
    ]
    out_dir = out_dir or scratch_path(spark, "test_shortlist")
    test = run_sweep(spark, root, out_dir, split="test", k=k, models=[m for _, m in picks])
    chosen = spark.createDataFrame(picks, "variant string, model_name string")
    return chosen.join(test, "model_name", "left").select(
        "variant", "model_name", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        "precision_at_k", "mean_average_precision",
    )


def metrics_report(spark: SparkSession, root: str, k: int = DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """The validation sweep's three-line report per model, written as one text file and
    returned as ``model_name, line_no, line`` read back from the sweep's metrics."""
    out_dir = out_dir or scratch_path(spark, "metrics_report")
    metrics = run_sweep(spark, root, out_dir, k=k)
    return report_lines(metrics, k)



# Reference SQL: precision at 500 and MAP of the 500 most-played tracks for every listener.
POPULARITY_BASELINE_SQL = """
WITH pop AS (
  SELECT track_id, count(*) AS n FROM plays_train
  WHERE track_id IN (SELECT track_id FROM tracks) AND count >= 1 GROUP BY track_id
), top AS (
  SELECT track_id, row_number() OVER (ORDER BY n DESC, track_id) AS rank FROM pop QUALIFY rank <= 500
), users AS (SELECT DISTINCT user_id FROM plays_validation),
rel AS (SELECT DISTINCT user_id, track_id FROM plays_validation WHERE track_id IS NOT NULL),
nrel AS (SELECT user_id, count(*) AS n_relevant FROM rel GROUP BY user_id),
c AS (
  SELECT rel.user_id, top.rank, row_number() OVER (PARTITION BY rel.user_id ORDER BY top.rank) AS cum
  FROM rel JOIN top USING (track_id)
), per AS (
  SELECT u.user_id, count(c.rank) AS hits, coalesce(sum(c.cum / c.rank), 0) AS ap_sum,
         coalesce(any_value(nrel.n_relevant), 0) AS n_relevant
  FROM users u LEFT JOIN c USING (user_id) LEFT JOIN nrel USING (user_id) GROUP BY u.user_id
)
SELECT count(*) AS n_users, sum(hits) / (500 * count(*)) AS precision_at_k,
       avg(CASE WHEN n_relevant > 0 THEN ap_sum / n_relevant ELSE 0 END) AS mean_average_precision
FROM per
"""


def popularity_baseline(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Precision at k and MAP of recommending every validation listener the ``k`` tracks
    with the most usable training rows (ties by track id): the yardstick a factor model
    has to beat.

    The popular list is ``k`` rows (an ordered limit, never a full sort), joined to the
    listeners' relevant pairs; per-listener precision sums run as a window per listener.
    """
    plays = flag_known_tracks(read_plays(spark, root, "train"), read_catalogue(spark, root))
    popular = (
        plays.where(F.col("_known_track") & (F.col("count") >= 1))
        .groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("track_id")).limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("track_id"))))
        .select("track_id", "rank")
    )
    validation = read_plays(spark, root, "validation")
    relevant = validation.where(F.col("track_id").isNotNull()).select("user_id", "track_id").distinct()
    n_relevant = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    hits = relevant.join(F.broadcast(popular), "track_id").withColumn(
        "cum", F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    )
    per_hit = hits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(F.col("cum") / F.col("rank")).alias("ap_sum")
    )
    per_user = (
        validation.select("user_id").distinct()
        .join(per_hit, "user_id", "left").join(n_relevant, "user_id", "left")
        .select(
            F.coalesce("hits", F.lit(0)).alias("hits"),
            F.when(F.col("n_relevant") > 0, F.coalesce("ap_sum", F.lit(0.0)) / F.col("n_relevant"))
            .otherwise(F.lit(0.0)).alias("average_precision"),
        )
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("hits").cast("double") / (F.lit(float(k)) * F.count(F.lit(1)))).alias("precision_at_k"),
        F.avg("average_precision").alias("mean_average_precision"),
    )


def shortlist(metrics: DataFrame) -> list[tuple[str, str]]:
    """Per variant, the model with the best MAP (ties by name): ``(variant, model)``."""
    window = Window.partitionBy("variant").orderBy(F.desc("mean_average_precision"), F.asc("model_name"))
    picked = (
        metrics.withColumn("variant", variant_of(F.col("model_name")))
        .withColumn("_r", F.row_number().over(window)).where(F.col("_r") == 1)
        .select("variant", "model_name").orderBy("variant").collect()
    )
    return [(r["variant"], r["model_name"]) for r in picked]


def run_experiment(spark: SparkSession, root: str, work_dir: str, k: int = DEFAULT_K,
                   num_blocks: int | None = None) -> DataFrame:
    """The whole study, resumable at every step: encode and train the grid and both
    count variants into ``<work_dir>/models``, evaluate every stored model on the
    validation split (``<work_dir>/validation``), pick the best model per variant and
    evaluate the picks on the test split (``<work_dir>/test``).

    Returns ``variant, model_name, n_users, precision_at_k, mean_average_precision`` of
    the picks on the test split. Rerunning with the same ``work_dir`` skips every model
    already trained or evaluated.
    """
    store = train_sweep(spark, root, f"{work_dir}/models", num_blocks=num_blocks)
    validation = run_sweep(spark, root, f"{work_dir}/validation", k=k, store=store)
    picks = shortlist(validation)
    test = run_sweep(spark, root, f"{work_dir}/test", split="test", k=k, store=store,
                     models=[m for _, m in picks])
    chosen = spark.createDataFrame(picks or [], "variant string, model_name string")
    return chosen.join(test, "model_name", "left").select(
        "variant", "model_name", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        "precision_at_k", "mean_average_precision",
    )


def resume_evaluation_sweep(spark: SparkSession, root: str, out_dir: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Evaluate on validation exactly the models that the run log shows as trained but not
    evaluated, logging each attempt; returns them as they were listed before. A listed model
    whose vectors are gone is logged as failed and stays pending."""
    pending = pending_evaluation(spark, root)
    rows = pending.orderBy("position").collect()
    run_sweep(spark, root, out_dir or scratch_path(spark, "resumed_sweep"), k=k, models=[r["model_name"] for r in rows])
    return spark.createDataFrame(rows, pending.schema)


def grid_sweep_from_store(spark: SparkSession, root: str, work_dir: str | None = None, k: int = DEFAULT_K,
                          num_blocks: int | None = None) -> DataFrame:
    """Train the model grid, save it, read every model back from storage and report its
    precision at k and mean average precision on validation plays of catalogue tracks.

    Rerun with the same ``work_dir``, it neither fits nor evaluates a finished model again.
    """
    work_dir = work_dir or scratch_path(spark, "grid_sweep")
    store = train_sweep(spark, root, f"{work_dir}/models", variants=("plain",), num_blocks=num_blocks)
    return run_sweep(spark, root, f"{work_dir}/validation", k=k, catalogue_only=True, store=store)
