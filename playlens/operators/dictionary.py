"""Id dictionaries: dense 0-based indices for listener and track ids.

A dictionary numbers the distinct non-null keys of a column by the number of rows
holding the key, descending, ties broken by the key in code-point order, so '10'
precedes '9'. Keys are exact strings: case, white space and Unicode matter.

Numbering is distributed: the key counts are range-partitioned and sorted, each row
takes its position within its partition, and a per-partition offset table (one row per
partition) turns positions into global indices. The sorted counts are first written to
shared storage under ``spark.checkpoint.dir``, so both passes see the same positions even
after an executor is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.lookup import DEFAULT_HOT_ROWS, lookup_join
from playlens.session import scratch_path
from playlens.sources.sinks import publish

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
_ROW_BYTES = 40  # per-row overhead of a dictionary entry, beyond the key itself

ON_UNKNOWN = ("error", "skip", "keep")


@dataclass(frozen=True)
class Dictionary:
    """A fitted dictionary: ``table`` has ``key string, idx int, n_rows bigint``."""

    table: DataFrame
    size: int
    total_rows: int
    est_bytes: int


def dense_index(df: DataFrame, order: list[Column], out: str = "idx", start: int = 0) -> tuple[DataFrame, list[tuple[int, int, int, int]]]:
    """Number the rows of ``df`` from ``start`` in ``order`` without a single-partition window.

    Returns the numbered table (read back from storage) and per-partition ``(partition, rows,
    key bytes, sum of n_rows)`` statistics (one entry per partition).
    """
    spark = df.sparkSession
    # The sorted rows are written once to shared storage and read back: that cuts the
    # lineage (a lost executor cannot change positions) in one job, where checkpoint()
    # would run the sorted plan twice. Each row carries its partition and position, so
    # the read-back layout does not matter.
    location = scratch_path(spark, "dense-index")
    ordered = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    publish(spark, ordered, location)
    ordered = spark.read.parquet(location)
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    key_bytes = F.coalesce(F.sum(F.octet_length("key")), F.lit(0)) if "key" in df.columns else F.lit(0)
    weight = F.coalesce(F.sum("n_rows"), F.lit(0)) if "n_rows" in df.columns else F.lit(0)
    stats = (
        ordered.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"), key_bytes.alias("_b"), weight.alias("_w"))
        .orderBy("_part")
        .collect()
    )
    offsets, running = [], start
    for row in stats:
        offsets.append((int(row["_part"]), running))
        running += int(row["_n"])
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    mask = (1 << _POSITION_BITS) - 1
    numbered = (
        ordered.join(F.broadcast(offset_df), part == F.col("_part"))
        .withColumn(out, (F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(mask))).cast("bigint"))
        .drop("_pos", "_part", "_offset")
    )
    return numbered, [(int(r["_part"]), int(r["_n"]), int(r["_b"]), int(r["_w"])) for r in stats]


def key_counts(df: DataFrame, column: str) -> DataFrame:
    """``key, n_rows``: rows per distinct non-null key, repeated rows each counted."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def fit_dictionary(df: DataFrame, column: str) -> Dictionary:
    """Fit a dictionary on ``df[column]`` (nulls ignored)."""
    numbered, stats = dense_index(key_counts(df, column), [F.desc("n_rows"), F.asc("key")])
    size = sum(s[1] for s in stats)
    key_bytes = sum(s[2] for s in stats)
    total = sum(s[3] for s in stats)
    table = numbered.select("key", F.col("idx").cast("int").alias("idx"), "n_rows")
    return Dictionary(table, size, total, key_bytes + _ROW_BYTES * size)


def attach_index(df: DataFrame, column: str, dictionary: Dictionary, out: str,
                 hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Add ``out``, the index of ``df[column]`` (null when the key is null or unknown)."""
    return lookup_join(
        df, column, dictionary.table, "key", [F.col("idx").alias(out)],
        est_bytes=dictionary.est_bytes, weight="n_rows", total_rows=dictionary.total_rows,
        hot_rows=hot_rows,
    )


def encode(df: DataFrame, specs: list[tuple[str, Dictionary, str]], on_unknown: str = "error",
           hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Replace key columns by dictionary indices.

    ``specs`` lists ``(column, dictionary, out)``. ``on_unknown`` decides what happens
    to a null key or one missing from its dictionary: ``error`` fails the job naming
    the column, ``skip`` drops the row, ``keep`` maps it to the dictionary's size.
    """
    if on_unknown not in ON_UNKNOWN:
        raise ValueError(f"on_unknown must be one of {ON_UNKNOWN}, got {on_unknown!r}")
    for column, dictionary, out in specs:
        df = attach_index(df, column, dictionary, out, hot_rows=hot_rows)
    if on_unknown == "skip":
        for _, _, out in specs:
            df = df.where(F.col(out).isNotNull())
    elif on_unknown == "keep":
        for _, dictionary, out in specs:
            df = df.withColumn(out, F.coalesce(F.col(out), F.lit(dictionary.size)))
    else:
        # The check is a filter predicate, so it runs even when a later projection or a
        # count prunes the index columns away.
        for column, _, out in specs:
            message = F.concat(
                F.lit(f"unknown or null {column}: "), F.coalesce(F.col(column), F.lit("<null>"))
            )
            df = df.where(F.when(F.col(out).isNull(), F.raise_error(message)).otherwise(F.lit(True)))
    return df


def decode(df: DataFrame, specs: list[tuple[str, Dictionary, str]], hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Inverse of :func:`encode`: ``specs`` lists ``(index column, dictionary, out key column)``."""
    for column, dictionary, out in specs:
        df = lookup_join(
            df, column, dictionary.table, "idx", [F.col("key").alias(out)],
            est_bytes=dictionary.est_bytes, weight="n_rows", total_rows=dictionary.total_rows,
            hot_rows=hot_rows,
        )
    return df


def save_dictionary(dictionary: Dictionary, location: str, mode: str = "error") -> None:
    publish(dictionary.table.sparkSession, dictionary.table, location, mode=mode)


def load_dictionary(spark: SparkSession, location: str) -> Dictionary:
    """Load a saved dictionary from storage; its size statistics come from one scan."""
    table = spark.read.parquet(location).select("key", "idx", "n_rows")
    row = table.agg(
        F.count(F.lit(1)).alias("size"),
        F.coalesce(F.sum(F.octet_length("key")), F.lit(0)).alias("key_bytes"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("total"),
    ).first()
    size = int(row["size"])
    return Dictionary(table, size, int(row["total"]), int(row["key_bytes"]) + _ROW_BYTES * size)
