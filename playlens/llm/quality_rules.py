"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one
64-bit mask with a bit per failed rule, so a new policy (which rules reject) or an
ablation (what happens without a rule) is bit arithmetic on a small table and never
reads the texts again.

Null and empty texts have no words: all measurements are 0 and ``too_few_words`` fails.
Rows are judged one by one, so repeated rows and null ids each get their own entry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.columns import let, total, words

#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``fails`` takes a function from measurement name to column. The bit never changes
    once ledgers with it are stored; retired rules keep theirs."""

    bit: int
    name: str
    fails: Callable[[Callable[[str], Column]], Column]


RULES = (
    Rule(0, "too_few_words", lambda m: m("n_words") < 10),
    Rule(1, "repeated_windows", lambda m: 100 * m("n_repeat_words") > 20 * m("n_words")),
    Rule(2, "symbols", lambda m: 100 * m("n_symbols") > 40 * m("n_words")),
    Rule(3, "repeated_lines", lambda m: 100 * m("n_dup_lines") > 50 * m("n_lines")),
    Rule(4, "word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 15 * m("n_words"))),
    Rule(5, "capitals", lambda m: 100 * m("n_capitals") > 60 * m("word_chars")),
)

#: The rules that reject in every policy.
BASE_RULES = ("too_few_words", "repeated_windows")


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        return rule_mask(self.rules, rules)


DEFAULT_POLICY = Policy("prose-1", tuple(rule.name for rule in RULES))


def rule_mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in set(names))


def repeated_words(tokens: Column) -> Column:
    """How many words lie in windows of :data:`WINDOW` words found at least twice.

    Windows are compared by a 64-bit hash within one text. Sorting them brings equal ones
    together, so the work stays near-linear in long texts.
    """

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)))))

    def repeated(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(let(starts, covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(tokens) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)]))
    return F.when(F.size(tokens) <= WINDOW, F.lit(0).cast("long")).otherwise(let(windows, repeated))


def measure(text: Column) -> Column:
    """Struct of everything the rules look at."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda m: F.struct(
        *[m["w"][name].alias(name) for name in ("n_words", "word_chars", "n_repeat_words")],
        *[m["l"][name].alias(name) for name in ("n_lines", "n_dup_lines")],
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals")))


def ledger_entry(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Struct of the measurements and ``failures``, the mask of failed rules."""

    def entry(m: Column) -> Column:
        bits = [F.when(rule.fails(lambda name: m[name]), F.lit(1 << rule.bit).cast("long")).otherwise(F.lit(0).cast("long")) for rule in rules]
        return F.struct(m.alias("measures"), reduce(lambda a, b: a.bitwiseOR(b), bits).alias("failures"))

    return let(measure(text), entry)


def evaluate_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The ledger: one row per document with its id, measurements and ``failures``."""
    entries = docs.select(F.col(id_col), ledger_entry(F.col(text_col), rules).alias("entry"))
    return entries.select(id_col, "entry.measures.*", "entry.failures")


def passes(failures: Column, policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    return failures.bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def keep_good(docs: DataFrame, policy: Policy = DEFAULT_POLICY, text_col: str = "text") -> DataFrame:
    """The documents that ``policy`` accepts, with all their columns."""
    return docs.where(passes(ledger_entry(F.col(text_col))["failures"], policy))


def ablations(ledger: DataFrame, policy: Policy = DEFAULT_POLICY, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of a policy: documents that fail it (``n_failed``), that only it rejects
    (``n_only``), and that would stay without it (``n_kept_without``).

    Masks are counted first, so the rest works on at most one row per combination of rules.
    """
    counts = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    chosen = [rule for rule in rules if rule.name in policy.rules]
    table = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in chosen]))
    rejecting = F.col("failures").bitwiseAND(F.lit(policy.mask(rules)).cast("long"))
    rows = counts.select("n", rejecting.alias("rejecting"), table.alias("r")).select("n", "rejecting", "r.*")
    some = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("long"))
    return rows.groupBy("rule").agg(
        some(F.col("rejecting").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        some(F.col("rejecting") == F.col("bit")).alias("n_only"),
        some(F.col("rejecting").bitwiseAND(F.bitwise_not("bit")) == 0).alias("n_kept_without"))
