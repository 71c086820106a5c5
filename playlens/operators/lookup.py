"""Size-checked lookup joins: broadcast a bounded table, otherwise salt the hot keys.

A lookup table (a dictionary, a catalogue key set, a factor table) is broadcast only
when its estimated size is within the session's budget. Beyond that the join shuffles
on the key, and keys whose expected row count on the big side exceeds ``hot_rows`` are
split across several salt values: each big-side row takes a salt from a hash of its own
columns, the lookup side is replicated once per salt. A listener holding a third of all
plays is then spread over many tasks instead of landing in one, and because the salt is
a function of the row, a task recomputed after an executor loss routes every row as
before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.session import broadcast_limit

#: Rows a single task should receive for one key before the key is salted.
DEFAULT_HOT_ROWS = 2_000_000
#: Parts into which rows with a null key are spread.
NULL_SALTS = 64


def lookup_join(
    big: DataFrame,
    on: str,
    table: DataFrame,
    key: str,
    values: list[str],
    *,
    est_bytes: int,
    weight: str | None = None,
    total_rows: int | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    key_bytes: int = 64,
) -> DataFrame:
    """Left-join ``table[values]`` onto ``big`` where ``big[on] == table[key]``.

    ``table`` must hold each key once. ``est_bytes`` is its estimated size; ``weight``
    names a column of ``table`` with the expected number of ``big`` rows per key (for
    dictionaries, the row count they were fitted on), and ``total_rows`` their sum;
    without it the rows per key are counted. Null or unmatched keys get nulls in ``values``.
    """
    limit = broadcast_limit(big.sparkSession)
    right = table.select(F.col(key).alias("_lk_key"), *values)
    if est_bytes <= limit:
        joined = big.join(F.broadcast(right), big[on] == F.col("_lk_key"), "left")
        return joined.drop("_lk_key")
    # Bound the hot-key list so that it can itself be broadcast: at most
    # total_rows / hot_rows keys can exceed hot_rows rows each.
    if total_rows:
        hot_rows = max(hot_rows, math.ceil(total_rows * key_bytes / max(limit, 1)))
    if weight is None:
        counts = big.where(F.col(on).isNotNull()).groupBy(F.col(on).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_rows"))
    else:
        counts = table.select(F.col(key).alias("_hot_key"), F.col(weight).alias("_rows"))
    hot = hot_keys(counts, "_hot_key", hot_rows)
    tagged = salted(big, on, hot)
    replicated = right.join(F.broadcast(hot), F.col("_lk_key") == F.col("_hot_key"), "left").select(
        "_lk_key", *[F.col(name) for name in right.columns[1:]], each_salt().alias("_lk_salt"))
    joined = tagged.join(replicated, (tagged[on] == F.col("_lk_key")) & (tagged["_salt"] == F.col("_lk_salt")), "left")
    return joined.drop("_lk_key", "_lk_salt", "_salt")


def hot_keys(counts: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """``(_hot_key, _hot_salts)`` for keys with more than ``hot_rows`` rows in ``_rows``: into how
    many parts to divide each. No more than all rows divided by ``hot_rows``."""
    return counts.where(F.col("_rows") > hot_rows).select(
        F.col(key).alias("_hot_key"), F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_hot_salts"))


def salted(big: DataFrame, on: str, hot: DataFrame, within: str | None = None) -> DataFrame:
    """``big`` with ``_salt``, a number from a hash of the whole row, or of column ``within``: 0
    except for hot keys, and for null keys, which match nothing and only need to be spread."""
    own = F.xxhash64(*[F.col(c) for c in ([within] if within else big.columns)])
    salts = F.when(F.col(on).isNull(), F.lit(NULL_SALTS)).otherwise(F.coalesce("_hot_salts", F.lit(1)))
    tagged = big.join(F.broadcast(hot), big[on] == F.col("_hot_key"), "left")
    return tagged.withColumn("_salt", F.pmod(own, salts).cast("int")).drop("_hot_key", "_hot_salts")


#: Rows a task gets from :func:`gathered`, besides those of one large key.
GATHERED_ROWS = 500_000


def gathered(df: DataFrame, key: str, within: str, rows: int, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``df`` with ``_salt``, dealt out so that rows equal in ``key`` and ``within`` share a task.

    Group by ``key``, ``_salt`` and more columns, and nothing is moved again. Rows stored beside
    others of their key stay together and compress well on the way, which rows dealt out
    by both columns don't. Keys with more than ``hot_rows`` rows are divided by ``within``.
    ``rows``, about how many ``df`` has, gives the number of tasks: their compressed size says little.
    """
    hot = hot_keys(df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col(key).isNotNull()), key, hot_rows)
    return salted(df, key, hot, within).repartition(max(1, math.ceil(rows / GATHERED_ROWS)), key, "_salt")


def each_salt() -> Column:
    """A row per salt that rows of the key may carry."""
    return F.explode(F.sequence(F.lit(0), F.coalesce("_hot_salts", F.lit(1)) - 1))


def estimated_bytes(df: DataFrame, *string_cols: str, fixed_bytes_per_row: int = 32) -> tuple[int, int]:
    """Return (rows, estimated bytes) of ``df`` in one aggregate pass."""
    lengths = [F.coalesce(F.sum(F.octet_length(c)), F.lit(0)) for c in string_cols]
    size = F.count(F.lit(1)) * F.lit(fixed_bytes_per_row)
    for length in lengths:
        size = size + length
    row = df.agg(F.count(F.lit(1)).alias("n"), size.alias("b")).first()
    return int(row["n"]), int(row["b"])


def vector_stats(df: DataFrame, key: str, features: str = "features") -> tuple[int, int]:
    """(estimated bytes, longest vector) of a vector table: 4 bytes per float plus keys."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.size(features)), F.lit(0)).alias("elems"),
        F.coalesce(F.max(F.size(features)), F.lit(0)).alias("longest"),
        F.coalesce(F.sum(F.octet_length(key)), F.lit(0)).alias("key_bytes"),
    ).first()
    return 4 * int(row["elems"]) + int(row["key_bytes"]) + 32 * int(row["n"]), int(row["longest"])


def skew_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    hot_key: str,
    small_bytes: int,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` without letting one hot key stall a task.

    ``small`` is broadcast when ``small_bytes`` is within budget. Otherwise the keys of
    ``hot_key`` holding more than ``hot_rows`` rows of ``big`` are found with one
    partially aggregated count, their rows are spread over several salts and the matching
    ``small`` rows replicated. Rows are told apart by their columns, so count repeated
    rows first where ``big`` holds little but its key.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError("skew_join supports inner, left and left_semi joins")
    if small_bytes <= broadcast_limit(big.sparkSession):
        return big.join(F.broadcast(small), on, how)
    hot = hot_keys(big.groupBy(hot_key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col(hot_key).isNotNull()), hot_key, hot_rows)
    copies = small.join(F.broadcast(hot), small[hot_key] == F.col("_hot_key"), "left").withColumn("_salt", each_salt())
    return salted(big, hot_key, hot).join(copies.drop("_hot_key", "_hot_salts"), [*on, "_salt"], how).drop("_salt")
