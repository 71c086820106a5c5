"""Near-duplicate detection with b-bit MinHash signatures.

A text is the set of its word shingles. For each of many hash functions the least hash in the set
is found; two sets share it with a probability equal to their Jaccard similarity. Sets that agree
in all minima of some band are candidates. Of every minimum only the lowest bits are kept, packed
into a short signature. Counting equal ones estimates the similarity, once the matches that unlike
minima reach by chance are taken out, and discards most candidates. The rest are compared by their
full sets, so every link is exact.

Texts with equal sets are one row throughout. A task reports a few spanning forests of the
candidates it finds, not all pairs. Where comparisons fail, these may fall apart, so the search is
repeated between groups that are not linked yet, with every candidate that is left. Large cells are divided, at first without
comparing their parts: texts that share one band mostly share others, which are divided otherwise.

A pair with the least similarity is missed by all bands in one of 20 million cases. Null and
empty texts have no shingles and link with nothing, not even each other. A null id is above all
others when a group's smallest id is chosen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from playlens.llm.columns import per_key
from playlens.llm.simhash_dedup import components
from playlens.llm.tokens import release_memory, slices
from playlens.llm.word_codes import word_codes
from playlens.session import broadcast_limit, scratch_path, ship_package

#: Words in a shingle, and least similarity of linked texts in per cent.
SHINGLE, PERCENT = 4, 80
#: Bands, minima in each, and lowest bits kept of every minimum.
BANDS, BAND, BITS = 32, 4, 2
#: Estimates this many standard deviations under the least similarity are still compared.
DEVIATIONS = 6
#: Sets of one cell searched in one task.
CELL_ROWS = 8192
#: Spanning forests of candidates in the first search and in the second (0: all that is left).
FORESTS = 8, 0
#: Bytes of text described at once; its signatures take several times as much.
AT_ONCE = 2 << 20
#: Memory that a digest takes in a broadcast.
NODE_BYTES = 100
MULTIPLIERS = np.random.default_rng(12).integers(0, 2**63, BANDS * BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles in a row, and the bounds of each text.
    A text with fewer words has one shingle of them all. A-Z count as a-z."""
    codes, names, bounds = word_codes(pc.ascii_lower(texts))
    words = np.array([xxh64_intdigest(w) for w in names.cast(pa.binary()).to_numpy(zero_copy_only=False)], np.uint64)[codes]
    of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    left = bounds[1:][of] - np.arange(len(words))
    hashes = words.copy()
    for i in range(1, shingle):
        more = np.flatnonzero(left > i)
        hashes[more] = _mixed(hashes[more]) + words[more + i]
    whole = left >= shingle
    short = bounds[:-1][(np.diff(bounds) > 0) & (np.diff(bounds) < shingle)]
    whole[short] = True
    hashes, of = _mixed(hashes[whole]), of[whole]
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes and packed low bits of the minima of every set; none may be empty."""
    minima, product = np.empty((len(bounds) - 1, BANDS * BAND), np.uint64), np.empty_like(hashes)
    for i, multiplier in enumerate(MULTIPLIERS if len(minima) else []):
        np.multiply(hashes, multiplier, out=product)
        minima[:, i] = np.minimum.reduceat(product, bounds[:-1])
    bands = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(minima), 1), np.uint64)
    for column in range(BAND):
        bands = _mixed(bands) + minima[:, column::BAND]
    low = (minima[:, :, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    return _mixed(bands), np.packbits(low.transpose(0, 2, 1).reshape(len(minima), BITS * BANDS * BAND), axis=1)


def least_matches(percent: int) -> int:
    """Equal low bits that a pair of at least that similarity has, but for a negligible share."""
    chance = 2.0 ** -BITS
    expected = chance + (1 - chance) * percent / 100
    size = BANDS * BAND
    return int(size * expected - DEVIATIONS * np.sqrt(size * expected * (1 - expected)))


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Per document ``id``, ``shingles`` (hashes of the distinct ones), ``digest`` (which equal sets
    share), ``bands`` and ``bits``; the last three are null without shingles."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", AT_ONCE)):
            hashes, bounds = shingle_sets(part["text"], shingle)
            real = np.diff(bounds) > 0
            bands, bits = signatures(hashes, np.append(bounds[:-1][real], len(hashes)))
            data, cuts = hashes.tobytes(), (8 * bounds).tolist()
            digests = [xxh3_128_digest(data[a:b]) if b > a else None for a, b in zip(cuts, cuts[1:], strict=False)]
            place = pa.array(np.cumsum(real) - 1, mask=~real)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel()))
            yield pa.record_batch([
                part["id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64))), pa.array(digests, pa.binary()),
                lists.take(place), pa.array([row.tobytes() for row in bits], pa.binary()).take(place)], ["id", "shingles", "digest", "bands", "bits"])

    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"id {kind}, shingles array<long>, digest binary, bands array<long>, bits binary")


def spanning_pairs(cell: np.ndarray, bits: np.ndarray, group: np.ndarray, matches: int, forests: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Candidates of different groups, as edges of up to ``forests`` spanning forests (0: all), and
    whether any were left out. Rows are in order of their cells."""
    size = len(cell)
    _, first = np.unique(np.stack((cell, group)), axis=1, return_inverse=True) if size else (None, np.empty(0, int))
    first = first.ravel()
    lead = np.full(size, size)
    np.minimum.at(lead, first, np.arange(size))
    root = np.tile(lead[first], (forests, 1))
    found, omitted = [], False
    left, lag = np.arange(size), 0
    while len(left):
        lag += 1
        left = left[left + lag < size]
        left = left[cell[left] == cell[left + lag]]
        a = left[group[left] != group[left + lag]]
        if forests:
            joined = (root[:, a] == root[:, a + lag]).all(0)
            omitted |= bool(joined.any())
            a = a[~joined]
        planes = np.bitwise_or.reduce((bits[a] ^ bits[a + lag]).reshape(len(a), BITS, BANDS * BAND // 64), axis=1)
        a = a[BANDS * BAND - np.bitwise_count(planes).sum(1, dtype=int) >= matches]
        if not forests:
            found.append(np.stack((a, a + lag)))
            continue
        for x in a.tolist():
            for tree in root:
                p, q = x, x + lag
                while tree[p] != p:
                    p = tree[p]
                while tree[q] != q:
                    q = tree[q]
                if p != q:
                    tree[max(p, q)] = min(p, q)
                    found.append(np.array([[x], [x + lag]]))
                    break
            else:
                omitted = True
        while len(a) and (np.take_along_axis(root, root, 1) != root).any():
            root = np.take_along_axis(root, root, 1)
    a, b = np.concatenate([np.empty((2, 0), int), *found], axis=1)
    return a, b, omitted


def candidates(rows: DataFrame, matches: int, forests: int) -> DataFrame:
    """Distinct candidates ``(a, b)`` among ``rows`` of ``cell``, ``digest``, ``bits`` and ``group``;
    a row of nulls says that some were left out."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report(table: pa.Table) -> pa.RecordBatch:
            join = lambda name, kind, width: np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(table.num_rows, width)
            cell, key = table["cell"].to_numpy(), join("digest", ">u8", 2)
            order = np.lexsort((key[:, 1], key[:, 0], cell))
            group = table["group"].combine_chunks().dictionary_encode().indices.to_numpy()
            a, b, omitted = spanning_pairs(cell[order], join("bits", "<u8", BITS * BANDS * BAND // 64)[order], group[order], matches, forests)
            names = [pa.concat_arrays([table["digest"].take(pa.array(order[x])).combine_chunks(), pa.array([None] * omitted, pa.binary())]) for x in (a, b)]
            return pa.record_batch(names, ["a", "b"])

        held = []
        for batch in batches:
            cell = batch["cell"].to_numpy()
            if not len(cell):
                continue
            last = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on
            if last or held and held[-1]["cell"][-1] != batch["cell"][0]:
                yield report(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield report(pa.Table.from_batches(held))
        held = []
        release_memory()

    dealt = rows.select("cell", "digest", "bits", "group").repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(search, "a binary, b binary").distinct()


def link_sets(spark: SparkSession, described: DataFrame, percent: int = PERCENT, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(node, root)`` for the digests of all sets that link with another; linked ones share a root."""

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    sets = described.where("digest is not null").select("digest", "bits", "bands").dropDuplicates(["digest"])
    cells = sets.select("digest", "bits", F.explode("bands").alias("cell"))
    large = stored(cells.groupBy("cell").count().where(F.col("count") > cell_rows).select(
        F.col("cell").alias("base"), F.ceil(F.col("count") / cell_rows).cast("int").alias("parts")), "large-cells")
    placed = cells.join(large, cells["cell"] == large["base"], "left").withColumn("part", F.pmod(F.xxhash64("digest", "cell"), F.col("parts")).cast("int"))
    rows = placed.withColumn("cell", F.when(F.col("parts").isNull(), F.col("cell")).otherwise(F.xxhash64("cell", "part"))).withColumn("group", F.col("digest"))
    links, roots, tested = None, None, None
    divided = not large.isEmpty()
    for forests in FORESTS:
        found = stored(candidates(rows, least_matches(percent), forests), "candidates")
        pairs = found.where("a is not null")
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), "candidate-sets")
        small = nodes.count() * NODE_BYTES <= broadcast_limit(spark)  # spares a shuffle of all shingles
        own = stored(described.join(F.broadcast(nodes) if small else nodes, "digest", "left_semi").select("digest", "shingles").dropDuplicates(["digest"]), "compared-sets")
        both = (pairs.join(own.select(F.col("digest").alias("a"), F.col("shingles").alias("x")), "a")
                .join(own.select(F.col("digest").alias("b"), F.col("shingles").alias("y")), "b"))
        both = both.withColumn("shared", F.size(F.array_intersect("x", "y")))
        alike = F.lit(100) * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))
        now = stored(both.select("a", "b", alike.alias("linked")), "compared")
        tested = now.select("a", "b") if tested is None else tested.unionAll(now.select("a", "b"))
        new = now.where("linked").select("a", "b")
        if roots is None or not new.isEmpty():
            links = new if links is None else links.unionAll(new)
            roots = components(links)
        if not divided and found.where("a is null").isEmpty():
            break
        divided = False

        # What may still be missing lies between groups: in cells of candidates, or in those that were divided.
        seen = tested.select(F.explode(F.array("a", "b")).alias("digest")).distinct().withColumn("seen", F.lit(True))
        grouped = placed.join(seen, "digest", "left").where("seen or parts is not null").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
        grouped = grouped.withColumn("group", F.coalesce("root", "digest"))
        mixed = per_key(grouped, ["cell"], F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("cell")
        grouped = grouped.join(mixed, "cell")
        meeting = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        grouped = grouped.withColumn("other", F.explode(meeting)).withColumn("part", F.coalesce("part", F.lit(0)))
        rows = grouped.withColumn("cell", F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")))
    return roots


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = PERCENT,
                      cell_rows: int = CELL_ROWS) -> DataFrame:
    """Per document ``id_col``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest id it
    reaches by links between texts whose sets of shingles have at least ``percent`` of their union in common."""
    spark = docs.sparkSession
    table = scratch_path(spark, "shingles")
    describe(docs, id_col, text_col, shingle).write.parquet(table)
    described = spark.read.parquet(table)
    roots = link_sets(spark, described, percent, cell_rows).withColumnRenamed("node", "digest")
    least = described.where("digest is not null").groupBy("digest").agg(F.min("id").alias("least"))
    rooted = least.join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    named = rooted.join(per_key(rooted, ["root"], F.min("least").alias("component_id")), "root").select("digest", "component_id")
    found = described.select("id", "digest", F.size("shingles").cast("long").alias("n_shingles")).join(named, "digest", "left")
    own = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The document with the smallest id of each group, with the columns of ``docs``. Rows that
    share an id, or have none, stay or go together."""
    grouped = group_near_copies(docs, id_col, text_col, **options)
    ids = grouped.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("__kept"))
    return docs.join(ids, docs[id_col].eqNullSafe(ids["__kept"]), "left_semi")
