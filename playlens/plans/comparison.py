"""Does one model really beat another, or does it lead by chance?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.plans.common import DEFAULT_K, model_names
from playlens.plans.evaluation import VALIDATION_AP_SQL, per_user_evaluation

#: Average precisions closer than this are a draw.
DRAW = 1e-9

# Reference SQL: differences in average precision between any two models, by listener.
COMPARE_MODELS_SQL = f"""
WITH ap AS ({VALIDATION_AP_SQL}), names AS (SELECT DISTINCT model_name FROM user_factors),
d AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, a.average_precision - b.average_precision AS d
  FROM ap a JOIN ap b ON a.user_id = b.user_id AND a.model_name < b.model_name
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(d) AS n_users, avg(d) AS mean_difference,
       stddev_samp(d) / sqrt(count(d)) AS standard_error,
       count(*) FILTER (WHERE d > {DRAW}) AS n_a_better, count(*) FILTER (WHERE d < -{DRAW}) AS n_b_better
FROM names a JOIN names b ON a.model_name < b.model_name
LEFT JOIN d ON d.model_a = a.model_name AND d.model_b = b.model_name GROUP BY ALL
"""


def paired_differences(per_user: DataFrame, models: DataFrame) -> DataFrame:
    """Compare all ``models`` two by two on the listeners that both were evaluated on.

    ``per_user`` has ``model_name, user_id, average_precision``. A listener's results are
    gathered in one row, no longer than there are models, and its differences are summed up
    before the shuffle, so what moves is a row per listener and one per pair of models.
    """
    results = per_user.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("model_name", "average_precision"))).alias("results"))
    first = results.select("results", F.posexplode("results").alias("at", "a"))
    both = first.select("a", F.explode(F.expr("slice(results, at + 2, size(results))")).alias("b"))
    diff = F.col("a.average_precision") - F.col("b.average_precision")
    found = both.select(F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b"), diff.alias("diff")).groupBy("model_a", "model_b").agg(
        F.count("diff").alias("n_users"), F.avg("diff").alias("mean_difference"),
        (F.stddev_samp("diff") / F.sqrt(F.count("diff"))).alias("standard_error"),
        F.count_if(F.col("diff") > DRAW).alias("n_a_better"), F.count_if(F.col("diff") < -DRAW).alias("n_b_better"))
    names = models.agg(F.sort_array(F.collect_set("model_name")).alias("names")).select("names", F.posexplode("names").alias("at", "model_a"))
    pairs = names.select("model_a", F.explode(F.expr("slice(names, at + 2, size(names))")).alias("model_b"))
    return pairs.join(found, ["model_a", "model_b"], "left").fillna(0, ["n_users", "n_a_better", "n_b_better"])


def compare_models(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Mean difference in average precision of any two saved models on validation listeners,
    with its standard error and how many listeners each model serves better."""
    return paired_differences(per_user_evaluation(spark, root, model=None, k=k), model_names(spark, root))
