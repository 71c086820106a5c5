"""Spelling variants: words one edit apart, grouped under their most frequent spelling.

Two words are near when one inserted, deleted or replaced character turns one into the other.
Then either their first or their last halves are equal, so words are dealt out by each half and
compared only with those that share it. There they stand in a sorted list, read either forwards
or backwards. Each word walks down the list with a band of the edit matrix: words with a common
beginning share the matrix rows of that beginning, and a stretch of the list is skipped as soon as
its common beginning is more than one edit away. So no word is compared with every other.

Words with one half in common can be many; large groups are divided, and any two parts meet in
some task. The vocabulary is never collected or broadcast.

Words are runs of letters ``A-Z``, ``a-z`` and U+00C0 to U+00FF, with A-Z in lower case. Null and
empty texts have none. Only texts are read, so ids and other columns play no part, and repeated
rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.tokens import slices
from playlens.session import scratch_path, ship_package

#: Fewest characters and occurrences of a word, and how many times as frequent its form must be.
LENGTH, OCCURRENCES, RATIO = 7, 2, 10
#: Words of one group compared in one task, and words that walk down the list together.
GROUP, AT_ONCE = 50_000, 1 << 14
#: What parts words, after lower-casing.
GAP = "[^a-zÀ-ÿ]+"


def count_words(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``word`` and ``n``, its occurrences, for all words of at least ``length`` characters."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(part["text"], "")), GAP).flatten()
            counted = words.filter(pc.greater_equal(pc.utf8_length(words), length)).value_counts()
            yield pa.record_batch([counted.field("values"), counted.field("counts")], ["word", "n"])

    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def walk(letters: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group that are one edit apart, each in both orders.

    ``letters`` has a sorted list of distinct words for each group, padded with zeros up to a last
    column of them; ``sizes`` are the words' lengths. Groups follow each other.
    """
    rows, width = letters.shape
    fresh = np.ones(rows, bool)  # rows where a new beginning of the current length starts
    fresh[1:] = group[1:] != group[:-1]
    starts = [np.append(np.flatnonzero(fresh), rows)]
    for d in range(width):
        fresh[1:] |= letters[1:, d] != letters[:-1, d]
        starts.append(np.append(np.flatnonzero(fresh), rows))
    found = [np.empty((2, 0), np.int64)]
    for a in range(0, rows, AT_ONCE):
        word = np.arange(a, min(a + AT_ONCE, rows))
        node = np.searchsorted(starts[0], word, "right") - 1
        # Edits from the first d letters in the list to the first d - 1, d and d + 1 of the word.
        less, same, more = np.full(len(word), 2), np.zeros(len(word), int), np.ones(len(word), int)
        for d in range(width):
            child = np.searchsorted(starts[d + 1], starts[d][node])
            count = np.searchsorted(starts[d + 1], starts[d][node + 1]) - child
            node = np.arange(count.sum()) + np.repeat(child - np.cumsum(count) + count, count)
            word, less, same, more = (np.repeat(x, count) for x in (word, less, same, more))
            first = starts[d + 1][node]
            letter = letters[first, d]
            over = sizes[word] - d
            ended = np.flatnonzero((letter == 0) & (np.select([over == -1, over == 0, over == 1], [less, same, more], 2) == 1))
            found.append(np.stack((word[ended], first[ended])))

            differs = lambda i: letters[word, min(max(i, 0), width - 1)] != letter
            less = np.minimum(less + differs(d - 1), same + 1)
            same = np.minimum(np.minimum(same + differs(d), more + 1), less + 1)
            more = np.minimum(more + differs(d + 1), same + 1)
            live = np.flatnonzero((letter != 0) & (np.minimum(np.minimum(less, same), more) <= 1))
            word, node, less, same, more = (x[live] for x in (word, node, less, same, more))
            if not len(live):
                break
    left, right = np.concatenate(found, axis=1)
    return left, right


def near_words(counts: DataFrame, group_words: int = GROUP) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``counts`` that are one edit apart,
    in both orders. ``counts`` has distinct words of two letters or more in ``word`` and ``n``."""
    size = F.char_length("word")
    # A pair meets under the length of its shorter word, which is this word's or one less.
    dealt = counts.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    front, back = F.substring("word", F.lit(1), half), F.substring(F.reverse("word"), F.lit(1), F.col("shorter") - half)
    dealt = dealt.select("word", "n", "shorter", F.xxhash64(front).alias("front"), F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.xxhash64("shorter", front).alias("half")),
        F.struct(F.lit(True).alias("backwards"), F.xxhash64("shorter", F.lit("back"), back).alias("half")))).alias("by")).select("*", "by.*").drop("by")
    groups = dealt.groupBy("half").count().where("count > 1")
    groups = groups.select("half", F.ceil(F.col("count") / group_words).cast("int").alias("parts"))
    dealt = dealt.join(groups, "half").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    dealt = dealt.select(F.xxhash64("half", low, high).alias("cell"), (low == high).alias("whole"), "part", "shorter", "backwards", "front", "word", "n")

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for shorter in pc.unique(table["shorter"]).to_pylist():
            own = table.filter(pc.equal(table["shorter"], shorter))
            cell, part, front, n = (own[c].to_numpy() for c in ("cell", "part", "front", "n"))
            whole, backwards = own["whole"].to_numpy(), own["backwards"].to_numpy()
            words = own["word"].to_pylist()
            read = [w[::-1] if back else w for w, back in zip(words, backwards.tolist(), strict=True)]
            order = np.array(sorted(range(len(read)), key=list(zip(cell.tolist(), read, strict=True)).__getitem__))
            sizes = np.fromiter(map(len, read), np.int64, len(read))[order]
            letters = np.zeros((len(read), shorter + 2), np.uint32)
            letters[np.arange(shorter + 2) < sizes[:, None]] = np.frombuffer("".join([read[i] for i in order]).encode("utf-32-le"), "<u4")
            same = shorter // 2  # letters that all words of a group share at least
            a, b = (order[x] for x in walk(letters[:, same:], sizes - same, cell[order]))
            # Each pair counts once: under its shorter word, in one cell, and backwards only if the first halves differ.
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            once = (np.minimum(lengths[a], lengths[b]) == shorter) & (whole[a] | (part[a] != part[b])) & (~backwards[a] | (front[a] != front[b]))
            a, b = a[once], b[once]
            yield pa.record_batch([own["word"].take(pa.array(a)).combine_chunks(), own["word"].take(pa.array(b)).combine_chunks(), pa.array(n[b])],
                                  ["word", "near", "near_n"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch["cell"].to_numpy()
            last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            if held and len(cell) and (last or held[-1]["cell"][-1] != batch["cell"][0]):
                yield from compare(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            elif last:
                yield from compare(pa.Table.from_batches([batch.slice(0, last)]))
            held.append(batch.slice(last))
        if held:
            yield from compare(pa.Table.from_batches(held))

    ship_package(counts.sparkSession)
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "word string, near string, near_n long")


def group_variants(docs: DataFrame, text_col: str = "text", length: int = LENGTH, occurrences: int = OCCURRENCES, ratio: float = RATIO) -> DataFrame:
    """Every word of at least ``length`` characters and ``occurrences`` with its accepted spelling.

    Returns ``word``, ``n``, ``n_near`` (how many words are near), ``form`` and ``form_n`` (the most
    frequent near word, the first in code-point order among equals, if it is at least ``ratio``
    times as frequent; else null) and ``root``, where following forms ends.
    """
    if length < 2 or ratio < 2:
        raise ValueError("words need two characters at least, and forms twice the occurrences")
    spark = docs.sparkSession
    table = scratch_path(spark, "vocabulary")
    count_words(docs, text_col, length).where(F.col("n") >= occurrences).write.parquet(table)
    counts = spark.read.parquet(table)
    best = F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    found = counts.join(near, "word", "left")
    accepted = -F.col("best.col1") >= ratio * F.col("n")
    table = scratch_path(spark, "forms")
    found.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(accepted, F.col("best.near")).alias("form"),
                 F.when(accepted, -F.col("best.col1")).alias("form_n")).write.parquet(table)
    words = spark.read.parquet(table)

    forms = words.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.select(F.col("root").alias("word"), F.col("next").alias("root"))
    while True:  # each form is several times as frequent as the one before, so chains are short
        table = scratch_path(spark, "roots")
        further = roots.join(forms, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further.write.parquet(table)
        roots = spark.read.parquet(table)
        if roots.where("moved").isEmpty():
            break
        roots = roots.select("word", "root")
    return words.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
