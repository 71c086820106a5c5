"""Column expressions on texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: the space and the five ASCII control characters for white space.
SEPARATORS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def total(values: Column) -> Column:
    """Sum of an array of integers, 0 when it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)


def per_key(rows: DataFrame, keys: list[str], *sums: Column) -> DataFrame:
    """Aggregates per key, to be joined back to rows by the same keys.

    The extra grouping column keeps Spark from joining where it aggregated. With a shuffle
    of its own, adaptive execution can split the join where one key has many rows.
    """
    return rows.groupBy(*keys, F.xxhash64(*keys).alias("_spread")).agg(*sums).drop("_spread")
