import re
from collections import Counter

from corpora import documents, texts

from playlens.llm import quality_rules as rules


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text))


def test_measurements_match_a_plain_count(spark):
    rows = [*texts(), "a b c d e " * 3, "x y z a b x y z a b c", "l\nl\n\n\nl", "a|b <c> 100%"]
    ledger = {r.doc_id: r for r in rules.evaluate_rules(documents(spark, rows)).collect()}
    assert len(ledger) == len(rows)
    for i, text in enumerate(rows):
        r = ledger[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == measured(text), text


def test_policies_and_ablations_use_only_the_mask(spark):
    few, symbols = 1, 4
    ledger = spark.createDataFrame([(1, 0), (2, few), (3, few | symbols), (4, symbols), (5, symbols)], "doc_id long, failures long")
    policy = rules.Policy("test", ("too_few_words", "symbols"))
    assert {r.doc_id for r in ledger.where(rules.passes(ledger.failures, policy)).collect()} == {1}
    found = {r.rule: (r.n_failed, r.n_only, r.n_kept_without) for r in rules.ablations(ledger, policy).collect()}
    assert found == {"too_few_words": (2, 1, 2), "symbols": (3, 2, 3)}


def test_filter_keeps_columns_and_handles_empty_tables(spark):
    docs = documents(spark).withColumnRenamed("lang", "failures").withColumnRenamed("n_chars", "entry")
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
    assert rules.evaluate_rules(documents(spark, [])).count() == 0
    assert rules.ablations(rules.evaluate_rules(documents(spark, []))).count() == 0
