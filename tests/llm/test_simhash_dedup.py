import random
import re

import numpy as np
import pytest
from corpora import documents, texts
from xxhash import xxh64_intdigest

from playlens.llm import simhash_dedup as near


def simhash(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, bits=4):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {p: find(p) for p in prints}


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = texts()
    prints = [simhash(t) for t in rows]
    roots = brute_components(set(prints))
    smallest = {}
    for i, p in enumerate(prints):
        smallest.setdefault(roots[p], i)
    found = near.group_near_copies(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.fingerprint % 2**64 == prints[r.doc_id]
        assert r.component_id == smallest[roots[prints[r.doc_id]]]


@pytest.mark.parametrize("cell_rows", [8192, 7])
def test_links_connect_dense_clusters_and_chains(spark, cell_rows):
    rng = random.Random(3)
    prints = set()
    for _ in range(12):
        p = rng.getrandbits(64)
        for _ in range(rng.choice([1, 5, 40])):
            prints.add(p)
            for bit in rng.sample(range(64), rng.choice([1, 4, 5])):
                p ^= 1 << bit
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    edges = near.links(spark.createDataFrame(signed, "fingerprint long"), cell_rows=cell_rows)
    roots = {r.node: r.root for r in near.components(edges).collect()}
    expected = brute_components(prints)
    same = lambda a, b, of: of[a] == of[b]
    value = {p: s for p, (s,) in zip(prints, signed, strict=True)}
    found = {p: roots.get(value[p], value[p]) for p in prints}
    assert all(same(a, b, found) == same(a, b, expected) for a in prints for b in prints)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark).withColumnRenamed("lang", "fingerprint").withColumnRenamed("source", "component_id")
    kept = near.keep_one(docs)
    groups = near.group_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in groups.collect()}
    assert near.keep_one(documents(spark, [])).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "x y z")], "doc_id long, text string")
    assert near.keep_one(unnamed).count() == 3
