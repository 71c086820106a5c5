"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

A fingerprint is the bitwise majority over the hashes of a text's word shingles. Two
fingerprints link when few bits differ. To find all links, every fingerprint gets a row in
a table of Hamming distances to fixed reference fingerprints, the pivots. By the triangle
inequality two rows that differ by more than the limit in any coordinate cannot link, so
most pairs are discarded there and only the survivors are compared.

Distances to pivots cannot place a pair on one machine, so rows are dealt out by shared
bits: of ``limit + 2`` bit blocks, two fingerprints within the limit agree in two or more,
and meet in the cell of those two. Equal fingerprints are one row throughout, large cells
are divided so that any two of their parts meet in some task, and a task reports a spanning
forest of the links it finds instead of the pairs.

Null and empty texts have fingerprint zero and link like any other. A null id is above all
others when a group's smallest id is chosen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playlens.llm.columns import per_key
from playlens.session import scratch_path, ship_package

#: Words in a shingle, seed of the shingle hash, and most bits that linked texts differ in.
SHINGLE, SEED, MAX_BITS = 4, 42, 4
#: Reference fingerprints of the distance table.
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints of one cell compared in one task.
CELL_ROWS = 8192


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text in lower case."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, last, 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``(id, fingerprint)`` per document, the 64 bits as a signed integer."""

    @F.arrow_udf("long")
    def simhash(text: pa.Array) -> pa.Array:
        lowered = pc.fill_null(pc.ascii_lower(text), "").cast(pa.binary())
        return pa.array(np.array([fingerprint(x.as_py(), shingle) for x in lowered], np.uint64).view(np.int64))

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col).cast("string")).alias("fingerprint"))


def block_masks(max_bits: int) -> list[int]:
    """Masks over each two of ``max_bits + 2`` blocks of bits, as signed integers."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << int(b) for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]


def link_cells(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links ``(fingerprint, root)`` among rows that share a cell."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], cell))
    cell, prints, table = cell[order], prints[order], table[order]
    root = np.arange(len(cell))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    left, lag = np.arange(len(cell)), 0
    while len(left):
        lag += 1
        left = left[left + lag < len(cell)]
        # Rows of a cell are in order of their first coordinate: past the limit there, all later rows are too.
        left = left[(cell[left] == cell[left + lag]) & (table[left + lag, 0] - table[left, 0] <= max_bits)]
        a = left[root[left] != root[left + lag]]
        a = a[np.abs(table[a] - table[a + lag]).max(1, initial=0) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + lag]) <= max_bits]
        for x in a.tolist():
            x, y = sorted((find(x), find(x + lag)))
            root[y] = x
        while len(a) and (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def links(prints: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints a chain of close ones connects.

    ``prints`` has distinct values in ``fingerprint``.
    """
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in block_masks(max_bits)])).alias("mask")
    keyed = prints.select("fingerprint", masks).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    large = (keyed.groupBy("mask", "bits").count().where(F.col("count") > cell_rows)
             .select("mask", "bits", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts")))
    keyed = keyed.join(large, ["mask", "bits"], "left")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != own)
    meetings = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(others, lambda other: F.xxhash64(F.least(own, other), F.greatest(own, other))))
    cells = keyed.select("fingerprint", "mask", "bits", F.explode(meetings).alias("part"))
    cells = cells.select(F.xxhash64("mask", "bits", "part").alias("cell"), "fingerprint")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, value = np.empty(0, np.int64), np.empty(0, np.uint64)

        def report(c: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
            a, b = link_cells(c, v, max_bits)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            cell = np.concatenate((cell, batch.column(0).to_numpy()))
            value = np.concatenate((value, batch.column(1).to_numpy().view(np.uint64)))
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            if whole:
                yield report(cell[:whole], value[:whole])
                cell, value = cell[whole:], value[whole:]
        yield report(cell, value)

    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(search, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges``; ``root`` is its component's smallest node.

    Alternates between linking each node's larger neighbours and then its smaller ones to
    the smallest neighbour, which halves distances, until nothing changes.
    """
    spark = edges.sparkSession

    def stored(pairs: DataFrame) -> DataFrame:
        table = scratch_path(spark, "links")
        pairs.where("node != other").distinct().write.parquet(table)
        return spark.read.schema(pairs.schema).parquet(table)

    def to_smallest(pairs: DataFrame) -> DataFrame:
        """Link every ``other`` of a ``node`` to the smallest of the node and its others."""
        least = per_key(pairs, ["node"], F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
        return pairs.join(least, "node")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    pairs = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")))
    before, now = None, state(pairs)
    while now != before and now[0]:
        both = pairs.unionAll(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = to_smallest(larger)
        pairs = stored(smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
                       .unionAll(smaller.select("node", F.col("least").alias("other"))))
        before, now = now, state(pairs)
    return pairs.select("node", F.col("other").alias("root"))


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` per document: the smallest id it reaches by links."""
    spark = docs.sparkSession
    table = scratch_path(spark, "fingerprints")
    prints = fingerprints(docs, id_col, text_col, shingle)
    prints.write.parquet(table)
    prints = spark.read.schema(prints.schema).parquet(table)
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = per_key(rooted, ["root"], F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
             max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each group, with the columns of ``docs``.

    Rows that share an id, or have none, stay or go together.
    """
    grouped = group_near_copies(docs, id_col, text_col, shingle, max_bits)
    ids = grouped.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("__kept"))
    return docs.join(ids, docs[id_col].eqNullSafe(ids["__kept"]), "left_semi")
