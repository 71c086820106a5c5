"""Ranking and error metrics over DataFrames.

Per user, a ranked list is compared with a set of relevant items:

* ``hits``: list entries among the first ``k`` that are relevant;
* ``precision_at_k = hits / k`` (``k`` even when the list is shorter);
* ``average_precision``: the sum, over list positions ``i`` holding a relevant item, of
  (relevant items in positions 1..i) / i, over the whole list, divided by the number
  of relevant items (0 when there are none).

Model-level values are unweighted means over users. All of it is evaluated with
Spark's higher-order array functions, one row per user, with no explode and no shuffle
beyond the final grouping by model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def truth_sets(held_out: DataFrame, user_col: str = "user_id", item_col: str = "track_id",
               extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Relevant set per user: the distinct non-null items of its rows, in ascending
    code-point order, whatever the count; ``n_relevant`` is its length."""
    keys = [*extra_keys, user_col]
    grouped = held_out.groupBy(*keys).agg(F.array_sort(F.collect_set(item_col)).alias("relevant"))
    return grouped.withColumn("n_relevant", F.size("relevant").cast("int"))


def ranking_stats(ranked: Column, relevant: Column, k: int) -> Column:
    """Struct ``(hits, ap_sum)`` of a ranked list against a relevant set.

    ``hits`` counts relevant entries among the first ``k`` positions; ``ap_sum`` sums
    precision at every relevant position over the whole list.
    """
    init = F.struct(
        F.lit(0).alias("pos"), F.lit(0).alias("seen"), F.lit(0).alias("hits"),
        F.lit(0.0).cast("double").alias("ap_sum"),
    )

    def step(acc: Column, x: Column) -> Column:
        hit = F.array_contains(relevant, x)
        pos = acc["pos"] + 1
        seen = acc["seen"] + F.when(hit, 1).otherwise(0)
        return F.struct(
            pos.alias("pos"),
            seen.alias("seen"),
            (acc["hits"] + F.when(hit & (pos <= k), 1).otherwise(0)).alias("hits"),
            (acc["ap_sum"] + F.when(hit, seen.cast("double") / pos.cast("double")).otherwise(0.0)).alias("ap_sum"),
        )

    return F.aggregate(F.coalesce(ranked, F.array()), init, step)


def per_user_metrics(df: DataFrame, k: int, ranked: str = "predicted", relevant: str = "relevant") -> DataFrame:
    """Add ``n_relevant, hits, precision_at_k, average_precision`` per row.

    ``ranked`` and ``relevant`` must each hold distinct items; the AP divisor is the
    size of ``relevant``.
    """
    ranked_list = F.coalesce(F.col(ranked), F.array())
    relevant_set = F.coalesce(F.col(relevant), F.array())
    n_rel = F.size(relevant_set).cast("int")
    # Hit counts come from compiled set intersections (list entries are distinct); the
    # interpreted fold that sums precision at each hit runs only for lists with a hit.
    any_hit = F.size(F.array_intersect(ranked_list, relevant_set)) > 0
    stats = F.when(any_hit, ranking_stats(F.col(ranked), F.col(relevant), k))
    return (
        df.withColumn("_stats", stats)
        .withColumn("n_relevant", n_rel)
        .withColumn("hits", F.size(F.array_intersect(F.slice(ranked_list, 1, k), relevant_set)).cast("int"))
        .withColumn("precision_at_k", F.col("hits").cast("double") / F.lit(float(k)))
        .withColumn(
            "average_precision",
            F.when(
                (F.col("n_relevant") > 0) & F.col("_stats").isNotNull(),
                F.col("_stats.ap_sum") / F.col("n_relevant").cast("double"),
            ).otherwise(F.lit(0.0)),
        )
        .drop("_stats")
    )


def summarize(per_user: DataFrame, k: int, keys: tuple[str, ...] = ("model_name",)) -> DataFrame:
    """``n_users, precision_at_k, mean_average_precision`` per key: unweighted means.

    Mean precision is computed as total hits over ``k`` times the number of users, one
    exact division instead of a sum of rounded fractions.
    """
    return per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("hits").cast("double") / (F.lit(float(k)) * F.count(F.lit(1)))).alias("precision_at_k"),
        F.avg("average_precision").alias("mean_average_precision"),
    )


def squared_error(actual: Column, predicted: Column) -> Column:
    diff = actual.cast("double") - predicted
    return diff * diff
