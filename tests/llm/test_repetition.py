import random

import pytest
from corpora import documents, texts

from playlens.llm import repetition


def stretches(words, repeats=4, least=6):
    """Every maximal periodic stretch, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            size = j - i + period
            if j > i and size >= max(least, repeats * period):
                found.setdefault((i, size), period)  # periods come in ascending order
            i = j + 1
    return sorted((start, size, period) for (start, size), period in found.items())


def split(text):
    return [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]


def check(spark, rows, **options):
    found = repetition.find_stretches(documents(spark, rows), **options).collect()
    assert len(found) == len(rows)
    for r in found:
        words = split(rows[r.doc_id])
        expected = stretches(words, options.get("repeats", 4), options.get("words", 6))
        assert [tuple(s) for s in r.stretches] == expected
        dropped = {i for start, size, period in expected for i in range(start + period, start + size)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_stretches_match_trying_every_period(spark):
    rng = random.Random(11)
    rows = texts()
    for _ in range(300):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            root = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
            size = rng.randint(1, 7 * len(root))
            words += (root * 8)[:size]
        rows.append(" ".join(words))
    rows += ["x " * 5000, "a b c d e " * 3 + "a b c d", "A a " * 4, "A a " * 3]
    check(spark, rows)
    check(spark, rows[-60:], repeats=3, words=1)


def test_empty_tables_clashing_columns_and_repeated_ids(spark):
    assert repetition.find_stretches(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "x x x x x x", 1), (None, "x x x x x x", 2), (3, None, 3)], "doc_id long, text string, stretches int")
    found = repetition.find_stretches(rows).collect()
    assert sorted((len(r.stretches), r.collapsed) for r in found) == [(0, ""), (1, "x"), (1, "x")]
    with pytest.raises(ValueError, match="three periods"):
        repetition.find_stretches(rows, repeats=2)
