from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import documents, texts

from playlens.llm import mixing


def test_targets_share_the_total_below_the_limit():
    assert mixing.targets([80, 80, 80]) == [150, 60, 30]
    assert mixing.targets([10, 100, 100], (8, 1, 1)) == [30, 90, 90]
    assert mixing.targets([0, 10], (5, 2)) == [0, 10] and mixing.targets([]) == [] and mixing.targets([0]) == [0]
    sizes = [1, 2, 500, 30, 7, 90]
    found = mixing.targets(sizes)
    assert sum(found) == pytest.approx(sum(sizes)) and all(t <= 3 * s for t, s in zip(found, sizes, strict=True))


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000, 4097])
def test_permutations_hit_every_number_once(size):
    a, b = (mixing.permute(np.arange(size), size, (1, k)) for k in (0, 1))
    assert sorted(a.tolist()) == sorted(b.tolist()) == list(range(size))
    assert size < 64 or (a != b).any()


def test_shards_add_up_to_the_quotas():
    quotas = [500, 0, 70, 2]
    drawn = list(mixing.draw_shards(quotas, 100, 4))
    assert np.sum(drawn, axis=0).tolist() == quotas and [int(d.sum()) for d in drawn] == [100] * 5 + [72]
    assert all(60 < d[0] < 100 for d in drawn[:5])


def test_mix_meets_targets_and_repeats(spark):
    rows = texts(n=150)
    docs = documents(spark, rows)
    options = {"block_words": 16, "shard_blocks": 100, "bucket_docs": 20}
    found = mixing.mix(docs, **options)
    documents_, pieces = found.documents.collect(), found.pieces.collect()
    assert sorted(map(tuple, pieces)) == sorted(map(tuple, mixing.mix(docs, **options).pieces.collect()))
    source = {r.doc_id: r.source for r in docs.collect()}
    size = {r.id: r.size for r in documents_}
    assert size == {i: len((t or "").encode().split()) for i, t in enumerate(rows)}
    taken, uses, slots = Counter(), defaultdict(Counter), defaultdict(int)
    for p in pieces:
        taken[p.id] += p.words
        uses[p.id].update(range(p.first, p.first + p.words))
        slots[p.shard, p.slot] += p.words
    assert all(n <= 3 for c in uses.values() for n in c.values()) and all(max(c) < size[i] for i, c in uses.items())
    assert max(slots.values()) <= 16
    for name in set(source.values()):
        target = next(r.target for r in documents_ if source[r.id] == name)
        assert abs(sum(taken[i] for i in source if source[i] == name) - target) < 0.03 * target + 16


def test_small_corpora_are_drawn_in_several_shards(spark):
    rows = [" ".join(["word"] * 640)] * 160
    docs = documents(spark, rows)
    source = {r.doc_id: r.source for r in docs.collect()}
    shards = defaultdict(Counter)
    for p in mixing.mix(docs).pieces.collect():
        shards[p.shard][source[p.id]] += p.words
    assert len(shards) == mixing.LEAST_SHARDS and len({tuple(sorted(c.items(), key=str)) for c in shards.values()}) > 1


def test_mixed_documents_hold_what_was_taken(spark):
    docs = documents(spark).withColumnRenamed("lang", "id").withColumnRenamed("n_chars", "row")
    mixed = mixing.mix_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    own = {r.doc_id: (r.text or "").encode().split() for r in docs.collect()}
    counts = Counter()
    for r in mixed.collect():
        taken = r.text.encode().split()
        assert not Counter(taken) - Counter(own[r.doc_id])
        counts[r.doc_id] += len(taken)
    pieces = mixing.mix(docs, block_words=8).pieces.groupBy("id").sum("words").collect()
    assert counts == {r[0]: r[1] for r in pieces}
    assert mixing.mix_documents(documents(spark, [])).count() == 0 and mixing.mix_documents(documents(spark, [None, ""])).count() == 0
    unnamed = spark.createDataFrame([(None, "a b", None), (None, "c d", None), (1, "e", "x"), (1, "f", "x")], "doc_id long, text string, source string")
    assert sum(len(r.text.split()) for r in mixing.mix_documents(unnamed, block_words=1).collect()) in (5, 6, 7)


def test_repeated_rows_are_documents_of_their_own(spark):
    rows = [(1, "a b c d", "x")] * 3 + [(2, "e f g", "x"), (None, "h i", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.words_taken(mixing.mix(docs, block_words=1)).collect()
    assert sorted((r.size, r.source_size) for r in found) == [(2, 2), (3, 15), (4, 15), (4, 15), (4, 15)]
    assert abs(sum(r.taken for r in found) - 17) <= 1 and all(r.taken <= 3 * r.size for r in found)
    mixed = mixing.mix_documents(docs, block_words=1).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in found)
