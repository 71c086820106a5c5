import random
import re

import pytest
from corpora import documents, prose, texts

from playlens.llm import minhash_dedup as near


def shingles(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reached(sets, percent=80):
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(sets))]


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    """Groups of copies with more and more edits, many of them close to the least similarity."""
    rng = random.Random(4)
    rows = texts()
    for size in (3, 10, 60):
        start = prose(rng, 200)
        rows += [edited(rng, start, rng.randint(0, 8)) for _ in range(size)]
        for _ in range(size):
            start = edited(rng, start, rng.randint(1, 6))
            rows.append(start)
    return rows + ["a b", "A  b", "a b c", "a b c d", "a b c d e"]


@pytest.mark.parametrize("cell_rows", [8192, 5])
def test_groups_match_comparing_every_two_texts(spark, cell_rows):
    rows = corpus()
    sets = [shingles(t) for t in rows]
    found = near.group_near_copies(documents(spark, rows), cell_rows=cell_rows).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [
        (i, len(s), root) for i, (s, root) in enumerate(zip(sets, smallest_reached(sets), strict=True))]


def test_one_document_of_each_group_stays(spark):
    rows = ["a b c d e", "", None, "A b c d e", "x"]
    docs = documents(spark, rows).withColumnRenamed("lang", "digest").withColumnRenamed("source", "component_id")
    kept = near.keep_one(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2, 4}
    assert near.keep_one(documents(spark, [])).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "x y z")], "doc_id long, text string")
    assert near.keep_one(unnamed).count() == 3
