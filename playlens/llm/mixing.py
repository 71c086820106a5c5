"""Mixing sources to target weights.

The words of each source are packed into blocks of fixed length. The mix is a row of output
shards with a fixed number of slots each. How many slots of a shard go to each source is a
multinomial draw by target weight, given that every source gets its target over all shards.
A source's slots are numbered through; a pseudorandom permutation of its block numbers maps
each to a block, with a new permutation whenever all blocks have been used. Joining slots
and blocks by number gives the mix. Draws depend on the seed and the table only.

A source takes part in all of this in pieces: documents are packed in buckets of bounded
size, so a source of any share of the corpus spreads over many tasks. Only one row per
source, and per shard and source, is handled by the driver.

Null and empty texts have size 0 and are never taken; null is a source of its own. Rows that
repeat an id together with its source and text are numbered, and each is a document of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.columns import words
from playlens.session import scratch_path, ship_package

#: Shares of the sources in order of their names, repeating; how often a source is used at most.
WEIGHTS, MOST_REPEATS = (5, 2, 1), 3
#: Words in a block, most blocks in an output shard, documents packed by one task at a time.
BLOCK_WORDS, SHARD_BLOCKS, BUCKET_DOCS = 64, 1 << 20, 2_000
#: Small corpora get smaller shards, so that there are about this many to draw for.
LEAST_SHARDS = 16
#: More sources than this are refused, as a row for each passes through the driver.
MOST_SOURCES = 100_000


def targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: the total by weight, with no source above ``most_repeats``
    times its size; what is cut off goes to the others by weight."""
    shares = list(islice(cycle(weights), len(sizes)))
    found = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(shares[i] for i in free)
        full = {i for i in free if unit * shares[i] > most_repeats * sizes[i]}
        for i in full or free:
            found[i] = most_repeats * float(sizes[i]) if full else unit * shares[i]
        if not full:
            break
        free -= full
        left -= sum(found[i] for i in full)
    return found


def permute(numbers: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size - 1``, applied to some of these numbers.

    Four rounds swap and mix the halves of a number's bits; results past ``size`` are
    mapped again until they are below it.
    """
    half = np.uint64(((size - 1).bit_length() + 1) // 2 or 1)
    mask = np.uint64((1 << int(half)) - 1)
    rounds = np.random.default_rng(key).integers(0, 2**64, 4, dtype=np.uint64)
    found = numbers.astype(np.uint64)
    again = np.arange(len(found))
    while len(again):
        left, right = found[again] >> half, found[again] & mask
        for salt in rounds:
            mixed = (right + salt) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        found[again] = left << half | right
        again = again[found[again] >= size]
    return found.astype(np.int64)


def draw_shards(quotas: Sequence[int], shard_blocks: int, seed: int) -> Iterator[np.ndarray]:
    """Slots of each source in one output shard after another; they add up to ``quotas``.

    Independent multinomial draws with a given sum are draws from what is left.
    """
    rng, left = np.random.default_rng(seed), np.array(quotas, np.int64)
    while left.sum():
        size = min(shard_blocks, int(left.sum()))
        drawn = np.zeros_like(left)
        rest = int(left.sum())
        for i, own in enumerate(left.tolist()):
            rest -= own
            drawn[i] = _share(rng, own, rest, size - int(drawn.sum()))
        left -= drawn
        yield drawn


def _share(rng: np.random.Generator, own: int, rest: int, size: int) -> int:
    """How many of ``size`` slots drawn from ``own`` and ``rest`` are own."""
    if not own or not size or not rest:
        return min(own, size)
    if own + rest < 10**9:
        return int(rng.hypergeometric(own, rest, size))
    drawn = int(rng.binomial(size, own / (own + rest)))  # of so many, what is drawn hardly changes the odds
    return min(max(drawn, size - rest), own)


@dataclass(frozen=True)
class Mix:
    """``documents``: ``id``, ``print``, ``copy`` (a number for each repeated row), ``size``, ``source_size`` and ``target`` of each.
    ``pieces``: what the mix takes, as ``words`` words from word ``first`` on of a document,
    with the output ``shard`` and ``slot`` they go to and the ``turn`` of their source, which
    counts how often all of it has been used before. ``repeats`` tells whether any row is repeated."""

    documents: DataFrame
    pieces: DataFrame
    repeats: bool


def text_print(source: str, text: str) -> Column:
    """Tells apart rows that share an id."""
    return F.xxhash64(F.col(source), F.col(text))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = WEIGHTS,
        most_repeats: float = MOST_REPEATS, block_words: int = BLOCK_WORDS, shard_blocks: int | None = None,
        bucket_docs: int = BUCKET_DOCS, seed: int = 0) -> Mix:
    """Draw a mix as large as the corpus. ``shard_blocks`` follows from its size unless given."""
    spark = docs.sparkSession
    ship_package(spark)
    table = scratch_path(spark, "sizes")
    (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), text_print(source_col, text_col).alias("print"),
                 F.size(words(F.col(text_col))).cast("long").alias("size"))
     .groupBy("id", "source", "print", "size").agg(F.count(F.lit(1)).alias("copies")).write.parquet(table))
    counted = spark.read.parquet(table)
    sized = counted.select("id", "source", "print", "size", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))

    totals = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("size"), F.sum("copies").alias("n"), F.max("copies").alias("most")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"there are more than {MOST_SOURCES} sources")
    totals.sort(key=lambda r: (r.source is None, r.source))
    wanted = targets([r.size for r in totals], weights, most_repeats)
    kind = sized.schema["source"].dataType.simpleString()
    sources = spark.createDataFrame(
        [(i, r.source, r.size, t, -(-r.n // bucket_docs)) for i, (r, t) in enumerate(zip(totals, wanted, strict=True))],
        f"s int, name {kind}, source_size long, target double, buckets long")
    placed = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))

    bucket = F.pmod(F.xxhash64("id", "print", "copy"), F.col("buckets")).alias("bucket")
    before = Window.partitionBy("s", "bucket").orderBy("id", "print", "copy").rowsBetween(Window.unboundedPreceding, -1)
    packed = (placed.where("size > 0").select("s", bucket, "id", "print", "copy", "size")
              .withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0))))
    counts = placed.where("size > 0").select("s", bucket, "size").groupBy("s", "bucket").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
    earlier = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("s", "bucket", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("base"))
    blocks = {r.s: r.blocks for r in counts.groupBy("s").agg(F.sum("blocks").alias("blocks")).collect()}

    quotas = [round(t * blocks[i] / r.size) if r.size else 0 for i, (r, t) in enumerate(zip(totals, wanted, strict=True))]
    shard_blocks = shard_blocks or min(SHARD_BLOCKS, -(-sum(quotas) // LEAST_SHARDS))
    slots = draw_slots(spark, quotas, [blocks.get(i, 0) for i in range(len(totals))], shard_blocks, seed)
    start, stop = F.col("block") * block_words, (F.col("block") + 1) * block_words
    parts = (packed.select("*", F.explode(F.sequence(F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words))).alias("block"))
             .select("s", "bucket", "block", "id", "print", "copy", F.greatest(start - F.col("at"), F.lit(0)).alias("first"),
                     (F.least(stop, F.col("at") + F.col("size")) - F.greatest(start, F.col("at"))).alias("words"))
             .join(bases, ["s", "bucket"]).withColumn("block", F.col("base") + F.col("block")))
    # Spark can't tell how many slots there are, so it is told not to broadcast them.
    pieces = slots.hint("merge").join(parts, ["s", "block"]).select("shard", "slot", "turn", "id", "print", "copy", "first", "words")
    return Mix(placed.select("id", "print", "copy", "size", "source_size", "target"), pieces, any(r.most > 1 for r in totals))


def words_taken(drawn: Mix) -> DataFrame:
    """The documents of a mix with ``taken``, the words it takes from each, repeats counted."""
    taken = drawn.pieces.groupBy(F.col("id").alias("own_id"), F.col("print").alias("own_print"), F.col("copy").alias("own_copy")).agg(F.sum("words").alias("taken"))
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("print") == F.col("own_print")) & (F.col("copy") == F.col("own_copy"))
    found = drawn.documents.join(taken, same, "left").drop("own_id", "own_print", "own_copy")
    return found.withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def draw_slots(spark: SparkSession, quotas: Sequence[int], blocks: Sequence[int], shard_blocks: int, seed: int) -> DataFrame:
    """``(shard, slot, s, block, turn)`` for every slot; a shard's slots are shuffled too."""
    drawn, used = [], np.zeros(len(quotas), np.int64)
    for shard, counts in enumerate(draw_shards(quotas, shard_blocks, seed)):
        first = np.cumsum(counts) - counts
        drawn += [(shard, int(counts.sum()), s, blocks[s], int(first[s]), int(used[s]), int(counts[s])) for s in np.flatnonzero(counts).tolist()]
        used += counts

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, size, s, n, first, begin, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for at in range(0, count, 1 << 16):
                    own = np.arange(at, min(at + (1 << 16), count))
                    turns, numbers = np.divmod(begin + own, n)
                    block = np.empty_like(own)
                    for turn in np.unique(turns).tolist():
                        block[turns == turn] = permute(numbers[turns == turn], n, (seed, s, turn))
                    slot = permute(first + own, size, (seed, shard))
                    columns = [np.full(len(own), shard), slot, np.full(len(own), s), block, turns]
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["shard", "slot", "s", "block", "turn"])

    table = spark.createDataFrame(drawn, "shard long, size long, s long, blocks long, first long, begin long, count long")
    return table.repartition(max(1, min(len(drawn), 10_000))).mapInArrow(fill, "shard long, slot long, s long, block long, turn long")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a row for each turn in which any of a
    document is taken, holding the taken words with the white space between them. Words that
    were not neighbours are parted by an empty line."""
    drawn = mix(docs, id_col, text_col, source_col, **options)
    taken = drawn.pieces.groupBy("id", "print", "copy", "turn").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("spans"))

    @F.arrow_udf("string")
    def cut(text: pa.Array, first: pa.Array, count: pa.Array) -> pa.Array:
        return pa.array([taken_text(t, list(zip(a, b, strict=True))) for t, a, b in
                         zip(text.to_pylist(), first.to_pylist(), count.to_pylist(), strict=True)], pa.string())

    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("own_id"),
                        F.xxhash64(docs[source_col], docs[text_col]).alias("own_print"))
    if drawn.repeats:  # one row then stands for all its copies, whose pieces are told apart
        whole = whole.dropDuplicates(["own_id", "own_print"])
    found = whole.join(taken, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_print") == F.col("print")))
    text = cut(F.col("row")[text_col], F.col("spans.first"), F.col("spans.words"))
    return found.select("row", text.alias("new")).select(*[F.col("new").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def taken_text(text: str, spans: list[tuple[int, int]]) -> str:
    """The words of ``text`` in the given ``(first, count)`` spans, which are in order."""
    runs: list[list[int]] = []
    for first, count in spans:
        if runs and runs[-1][1] == first:
            runs[-1][1] += count
        else:
            runs.append([first, first + count])
    places = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    if runs == [[0, len(places)]]:
        return text
    return "\n\n".join(text[places[a][0]:places[b - 1][1]] for a, b in runs)
