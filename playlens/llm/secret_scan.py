"""Secret scan over a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over the trigrams that any
match must hold. An index maps those trigrams to documents; intersecting its postings
gives each rule its candidates, and only candidates are searched with the expression.
Rules without mandatory trigrams (runs of hexadecimal digits) search every document.

Null texts count as empty and hold no secrets. Repeated ids share their candidates, which
only adds searches; every row gets its own spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as node
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.columns import let

#: Exact strings followed per expression before it is cut into separate parts.
MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` must mean the same to Java and Python. A match counts when its ``group``
    has ``least`` characters or more; the search goes on after it either way."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

#: Further key formats that services publish.
RULES = BASE_RULES + (
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)

#: A query holds if each factor does; a factor, if all trigrams of one alternative occur.
Query = list[set[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """What every match of ``pattern`` holds, in lower case; empty when nothing is certain."""
    return _factors(_parser.parse(pattern))


def _strings(item) -> set[str] | None:
    """All strings one element can match, or None when they are too many to list."""
    kind, value = item
    if kind is node.LITERAL:
        return {chr(value).lower()}
    if kind is node.IN:
        found = set()
        for sort, x in value:
            if sort is node.LITERAL:
                found.add(chr(x).lower())
            elif sort is node.RANGE and x[1] - x[0] < MOST_STRINGS:
                found.update(chr(c).lower() for c in range(x[0], x[1] + 1))
            else:
                return None
        return found if len(found) <= 8 else None
    if kind is node.SUBPATTERN:
        return _joined(value[-1])
    if kind is node.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is node.MAX_REPEAT and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _joined(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def _factors(items) -> Query:
    query: Query = []
    run = {""}

    def end_run() -> None:
        options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if all(options):
            query.append({x for x in options if not any(y < x for y in options)})

    for item in items:
        more = _strings(item)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        end_run()
        run = more or {""}
        if more is None and item[0] is node.SUBPATTERN:
            query += _factors(item[1][-1])
        elif more is None and item[0] is node.MAX_REPEAT and item[1][0] > 0:
            query += _factors(item[1][2])
    end_run()
    return query


def build_index(docs: DataFrame, trigrams: Iterable[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings ``(trigram, id)`` of the given lower-case trigrams, ignoring case in texts.

    Write them out to serve later scans: any rule whose trigrams are indexed can use them.
    """
    lowered = docs.select(F.col(id_col).alias("id"), F.lower(F.coalesce(text_col, F.lit(""))).alias("body"))
    each = lowered.select("id", "body", F.explode(F.array(*[F.lit(t) for t in sorted(trigrams)])).alias("trigram"))
    return each.where(F.contains("body", "trigram")).select("trigram", "id")


def candidates(postings: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """``(id, rules)``: a mask with a bit for each rule whose query the document meets."""
    held = postings.groupBy("id").agg(F.collect_set("trigram").alias("held"))

    def meets(query: Query) -> Column:
        factors = [reduce(lambda a, b: a | b, [F.size(F.array_except(F.array(*[F.lit(t) for t in sorted(option)]), "held")) == 0
                                               for option in sorted(factor, key=sorted)]) for factor in query]
        return reduce(lambda a, b: a & b, factors)

    bits = [F.when(meets(query), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, query in queries.items()]
    return held.select("id", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("rules")).where("rules != 0")


def find(text: Column, rule: SecretRule, number: int) -> Column:
    """Spans of a rule as an array of ``(start, kind, end)`` in code points, end exclusive.

    Splitting a text at the matches gives the lengths between them, and so their places.
    """
    span = "array<struct<start:bigint,kind:int,end:bigint>>"
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern)
    pairs = let(between, lambda gaps: F.transform(found, lambda m, i: F.struct(
        F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("size"),
        (F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least).alias("good"))))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        new = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + x["size"]).alias("end"))).cast(span)
        return F.struct((start + x["size"]).alias("at"), F.when(x["good"], F.concat(state["spans"], new)).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(span).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(pairs, first, step, lambda state: state["spans"])).otherwise(F.array().cast(span))


def scan(docs: DataFrame, rules: Sequence[SecretRule] = RULES, postings: DataFrame | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, secrets)`` per document: an array of ``(start, kind, end)`` by start, then
    rule; ``kind`` is the rule's number. ``postings`` is a saved index over the same texts."""
    queries = {i: query for i, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    wanted = F.lit(0).cast("long")
    if queries:
        if postings is None:
            postings = build_index(docs, {t for q in queries.values() for factor in q for option in factor for t in option}, id_col, text_col)
        found = candidates(postings, queries).withColumnRenamed("id", "candidate")
        texts = texts.join(found, F.col("id").eqNullSafe(F.col("candidate")), "left")
        wanted = F.coalesce("rules", wanted)
    spans = [find(F.col("body"), rule, i) if i not in queries else
             F.when(wanted.bitwiseAND(F.lit(1 << i).cast("long")) != 0, find(F.col("body"), rule, i)) for i, rule in enumerate(rules)]
    return texts.select(F.col("id").alias(id_col), F.sort_array(F.flatten(F.filter(F.array(*spans), lambda s: s.isNotNull()))).alias("secrets"))


def span_text(spans: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
