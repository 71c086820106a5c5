"""Personal data, and the terms that give it away.

Email and IP addresses, card and phone numbers are found by their form; each is a protected
entity. Hiding them is not enough when other terms always stand next to them. How much a
term t reveals of an entity e is estimated from the corpus as PMI(t, e) / IC(e): the share
of the information in e that t carries, 1 where e is certain from t. Terms past one limit
are replaced by a general word, past a higher one removed, wherever they occur.

A term counts only when it accompanies the entity in several different passages, so copies
of one text are no evidence. Terms are looked for with a bitmap of fixed size that every
task holds; a join with the table of revealing terms, of any size, settles what it lets pass.

Null texts count as empty and hold nothing. Ids are only carried: each row has its own spans.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playlens.llm.tokens import slices
from playlens.session import scratch_path, ship_package

#: Kinds of spans: first the forms, then revealing terms by what becomes of them.
KINDS = ("email", "ip", "card", "phone", "general", "removed")
FORMS, GENERAL, REMOVED = 4, 4, 5
#: Bits of the bitmap that tells which terms to look at.
BITS = 1 << 24
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’…"
SPANS = "array<struct<kind:int,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Limits:
    """``window``: words on either side of an entity that accompany it. ``passages``: different
    passages in which a term must do so. ``general`` and ``removed``: shares of the entity's
    information from which a term is generalised or removed."""

    window: int = 8
    passages: int = 3
    general: float = 0.8
    removed: float = 0.95


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def find_forms(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of personal data by form, in that order."""
    found = [(0, *span) for span in find_emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdecimal, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def entity(kind: int, match: str) -> int:
    """Hash of an entity, alike for all ways to write it."""
    plain = match.lower() if kind < 2 else "".join(filter(str.isdecimal, match))
    return xxh64_intdigest(f"{kind}:{plain}")


def term(word: str) -> int | None:
    """Hash of a word without case and punctuation around it; None for short ones."""
    core = word.lower().strip(EDGES)
    return xxh64_intdigest(core) if len(core) > 2 else None


def _signed(values: Iterable[int]) -> pa.Array:
    return pa.array(np.fromiter(values, np.uint64).view(np.int64))


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select(F.col(text_col).cast("string").alias("text"))


def neighbours(text: str, spans: list[tuple[int, int]], window: int) -> Iterator[list[str]]:
    """For each span, ``window`` whole words on either side, and what its own word holds besides
    it, as far as the next span."""
    if not spans:
        return
    starts = array("q", (m.start() for m in WORD.finditer(text)))
    ends = array("q", (m.end() for m in WORD.finditer(text)))
    firsts, lasts = sorted(start for start, _ in spans), sorted(end for _, end in spans)
    for start, end in spans:
        own, last = bisect_right(starts, start) - 1, bisect_left(ends, end)
        left, right = bisect_right(lasts, start), bisect_left(firsts, end)
        before = text[max(starts[own], lasts[left - 1] if left else 0):start]
        after = text[end:min(ends[last], firsts[right] if right < len(firsts) else len(text))]
        words = [text[starts[i]:ends[i]] for i in (*range(max(0, own - window), own), *range(last + 1, min(last + 1 + window, len(starts))))]
        yield words[:min(own, window)] + [w for w in (before, after) if w] + words[min(own, window):]


def company(docs: DataFrame, window: int, text_col: str = "text") -> DataFrame:
    """``(entity, term, passage, documents)``: once per document, which terms accompany which entity
    in which passages; with ``term`` 0, which entities it holds. ``passage`` is a hash of the words
    around the entity. ``documents`` is 1 in one row per document, entity and term, and 0 in others."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, int, int]] = []
            for text in batch["text"].to_pylist():
                pairs: dict[tuple[int, int], set[int]] = {}
                text = text or ""
                forms = find_forms(text)
                for (kind, start, end), around in zip(forms, neighbours(text, [f[1:] for f in forms], window), strict=True):
                    own = entity(kind, text[start:end])
                    passage = xxh64_intdigest(" ".join(around))
                    for other in {0, *map(term, around)} - {None}:
                        pairs.setdefault((own, other), set()).add(passage)
                found += [(*pair, passage, i == 0) for pair, passages in pairs.items() for i, passage in enumerate(passages)]
            columns = list(zip(*found, strict=True)) or [(), (), (), ()]
            yield pa.record_batch([_signed(c) for c in columns], ["entity", "term", "passage", "documents"])

    return _texts(docs, text_col).mapInArrow(run, "entity long, term long, passage long, documents long")


def bitmap(terms: DataFrame) -> np.ndarray:
    """A bit for each hash in ``term``, by remainder; at most ``BITS / 64`` rows reach the driver."""
    bit = F.pmod("term", F.lit(BITS))
    words = terms.groupBy(F.floor(bit / 64).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(term, {BITS}) % 64 as int))")).alias("bits")).toArrow()
    found = np.zeros(BITS // 64, np.int64)
    found[words["at"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(found.view(np.uint8), bitorder="little").astype(bool)


def wanted_terms(texts: pa.Array, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and term hash, each once, for terms that the bitmap lets pass."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    hashes = np.array([term(w) or 0 for w in coded.dictionary.to_pylist()], np.uint64)
    passing = (bits[(hashes.view(np.int64) % BITS)] & (hashes != 0))[coded.indices.to_numpy()]
    of = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))[passing]
    pairs = np.unique(np.rec.fromarrays([of, hashes[coded.indices.to_numpy()[passing]]], names="of,term"))
    return pairs["of"], pairs["term"]


def count_documents(docs: DataFrame, bits: np.ndarray, text_col: str = "text") -> DataFrame:
    """``(term, documents)`` for terms that the bitmap lets pass."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).astype(bool)
        for part in (p for batch in batches for p in slices(batch, "text")):
            terms, n = np.unique(wanted_terms(part["text"], bits)[1], return_counts=True)
            yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    return _texts(docs, text_col).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("documents"))


def revealing_terms(docs: DataFrame, limits: Limits = Limits(), text_col: str = "text") -> DataFrame:
    """``(term, disclosure, kind)`` of all terms past a limit; ``disclosure`` is the largest
    share of an entity's information that the term carries."""
    spark = docs.sparkSession
    table = scratch_path(spark, "company")
    (company(docs, limits.window, text_col).groupBy("entity", "term", "passage").agg(F.sum("documents").alias("n"))
     .groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("passages")).write.parquet(table))
    pairs = spark.read.parquet(table)
    entities = pairs.where("term = 0").select("entity", F.col("together").alias("with_entity"))
    likely = pairs.where((F.col("term") != 0) & (F.col("passages") >= limits.passages))
    bits = bitmap(likely.select("term"))
    total = F.lit(docs.count())
    together, with_term, with_entity = F.col("together"), F.col("documents"), F.col("with_entity")
    information = F.log2(total / with_entity)
    share = F.when(information > 0, F.log2(total * together / (with_term * with_entity)) / information).otherwise(0.0)
    terms = likely.join(count_documents(docs, bits, text_col), "term").join(entities, "entity").groupBy("term").agg(F.max(share).alias("disclosure"))
    kind = F.when(F.col("disclosure") >= limits.removed, REMOVED).otherwise(GENERAL)
    return terms.where(F.col("disclosure") >= limits.general).withColumn("kind", kind)


def find_personal_data(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)`` per document: its spans by kind and start, in code points, end exclusive."""
    spark = docs.sparkSession
    table = scratch_path(spark, "terms")
    revealing_terms(docs, limits, text_col).write.parquet(table)
    terms = spark.read.parquet(table).select("term", "kind")
    shared = spark.sparkContext.broadcast(np.packbits(bitmap(terms)))
    id_kind = docs.schema[id_col].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
    mark = pa.list_(pa.struct([("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).astype(bool)
        row = TaskContext.get().partitionId() << 40
        for part in (p for batch in batches for p in slices(batch, "text")):
            texts = [t or "" for t in part["text"].to_pylist()]
            spans = [find_forms(t) for t in texts]
            marks: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            of, hashes = wanted_terms(part["text"], bits) if bits.any() else (np.empty(0, int), np.empty(0, np.uint64))
            for i in np.unique(of).tolist():
                marks[i] = find_terms(texts[i], set(hashes[of == i].tolist()), spans[i])
            yield pa.record_batch([pa.array(np.arange(row, row + len(texts))), part["id"], pa.array(spans, span), pa.array(marks, mark)],
                                  ["row", "id", "spans", "marks"])
            row += len(texts)

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"row long, id {id_kind}, spans {SPANS}, marks array<struct<term:bigint,start:bigint,end:bigint>>")
    marked = found.select("row", "id", "spans", F.explode_outer("marks").alias("mark"))
    marked = marked.withColumn("term", F.coalesce("mark.term", F.xxhash64("row")))  # spreads rows without marks over the join
    real = F.when(F.col("mark").isNotNull() & F.col("kind").isNotNull(), F.struct("kind", "mark.start", "mark.end"))
    whole = marked.join(terms, "term", "left").groupBy("row", "id").agg(F.first("spans").alias("spans"), F.collect_list(real).cast(SPANS).alias("more"))
    return whole.select(F.col("id").alias(id_col), F.sort_array(F.concat("spans", "more")).alias("spans"))


def find_terms(text: str, wanted: set[int], spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(term, start, end)`` of wanted terms outside of the given spans, terms as signed integers."""
    found, covered = [], sorted((start, end) for _, start, end in spans)
    at = 0
    for m in WORD.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if (own := term(m[0])) in wanted and not (at < len(covered) and covered[at][0] < m.end()):
            start = m.start() + len(m[0]) - len(m[0].lstrip(EDGES))
            found.append((own - (own >> 63 << 64), start, start + len(m[0].strip(EDGES))))
    return found


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each ``(start, end, kind)`` replaced by its kind, or by nothing for removed terms."""
    parts, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            parts += [text[at:start], {GENERAL: "[something]", REMOVED: ""}.get(kind, f"[{KINDS[kind]}]")]
        at = max(at, end)
    return "".join(parts) + text[at:]


def sanitise(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing terms taken out of the texts."""

    @F.arrow_udf("string")
    def clean(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if t is None or not s else redact(t, [(x["start"], x["end"], x["kind"]) for x in s])
                         for t, s in zip(text.to_pylist(), spans.to_pylist(), strict=True)], pa.string())

    own = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), own.alias("own"), docs[text_col].alias("text"))
    spans = find_personal_data(keyed, limits, "own", "text").where(F.size("spans") > 0).dropDuplicates(["own"])
    found = keyed.join(spans.withColumnRenamed("own", "other"), F.col("own").eqNullSafe(F.col("other")), "left")
    found = found.select("row", clean("text", "spans").alias("new"))
    return found.select(*[F.col("new").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
