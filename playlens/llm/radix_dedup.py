"""Exact deduplication by distributed most-significant-digit radix partitioning.

Documents start as one group. Each round splits every group by the next bytes of its
texts, a digit that is wider each round, and sets aside groups that hold one document or
whose texts have ended. What is left goes to the next round, so only texts with long
equal beginnings are read far in. Equality is decided by the bytes themselves.

A group is only counted, never gathered: counts are combined before the shuffle, and rows
find their group's count by a join that adaptive execution splits where a group is large.

Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of a
group the row with the largest id stays; a null id is below all others. Rows that repeat an
id together with its text are all marked as kept by :func:`mark_copies`, while
:func:`drop_copies` leaves one of them.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.llm.columns import per_key
from playlens.session import scratch_path

#: Bytes of the first digit, and how many times wider each next one is.
FIRST_DIGIT, WIDENING = 64, 4


@F.arrow_udf(T.BinaryType())
def folded_bytes(text: pa.Array) -> pa.Array:
    """UTF-8 bytes of each text with A-Z in lower case; empty for null."""
    return pc.fill_null(pc.ascii_lower(text), "").cast(pa.binary())


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Every row once, with the ``carry`` columns in the struct ``row`` (all columns unless
    given) and ``keep_id``, ``group_size``, ``kept`` and ``group``, which equal texts share."""
    spark = docs.sparkSession
    active = docs.select(F.struct(*[docs[c] for c in carry or docs.columns]).alias("row"), docs[id_col].alias("id"),
                         folded_bytes(docs[text_col].cast("string")).alias("body"), F.lit(0).cast("long").alias("group"))
    finished, at, width = [], 0, FIRST_DIGIT
    while True:
        digit = F.substring("body", at + 1, width)
        numbered = active.select("group", digit.alias("digit"), "id", F.monotonically_increasing_id().alias("n"))
        counts = per_key(numbered, ["group", "digit"], F.count(F.lit(1)).alias("group_size"), F.max("id").alias("keep_id"), F.max("n").alias("next"))
        split = active.withColumn("digit", digit).join(counts, ["group", "digit"])
        done = (F.col("group_size") == 1) | (F.length("digit") < width)
        split = split.select("row", "id", "keep_id", "group_size", F.col("next").alias("group"), done.alias("done"),
                             F.when(~done, F.col("body")).alias("body"))
        table = scratch_path(spark, "radix")
        split.write.parquet(table)
        split = spark.read.schema(split.schema).parquet(table)
        finished.append(split.where("done").select(
            "row", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.struct(F.lit(at).alias("depth"), "group").alias("group")))
        active = split.where("not done").select("row", "id", "body", "group")
        if active.isEmpty():
            break
        at, width = at + width, width * WIDENING
    result = finished[0]
    for more in finished[1:]:
        result = result.unionAll(more)
    return result


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts, with the columns of ``docs``."""
    kept = mark_copies(docs, id_col, text_col).where("kept")
    single = kept.where("group_size = 1")
    return single.unionAll(kept.where("group_size > 1").dropDuplicates(["group"])).select("row.*")
