import random
import re
from collections import Counter

import pytest
from corpora import documents, texts

from playlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def variants(rows, length, occurrences, ratio):
    """The accepted spellings, by comparing every two words."""
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in rows]
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= length and n >= occurrences}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= ratio * counts[w] else None for w, vs in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def misspelt(rng, word):
    at = rng.randrange(len(word) + 1)
    return rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("aeéß") + word[at:], word[:at] + rng.choice("aeéß") + word[at + 1:]])


def corpus(seed):
    rng = random.Random(seed)
    words = []
    for _ in range(40):
        word = "".join(rng.choice("abeéß") for _ in range(rng.randint(3, 12)))
        for size in (300, 25, 2):
            words += [word] * size
            word = misspelt(rng, word)
            words += [misspelt(rng, word) for _ in range(6)]
    rng.shuffle(words)
    return texts() + [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + ["aaaaaaaa aaaaaaa aaaaaaaaa " * 2, "x" * 3000 + " " + "x" * 3000]


@pytest.mark.parametrize(("length", "occurrences", "ratio"), [(7, 2, 10), (2, 1, 2)])
def test_forms_and_roots_match_comparing_every_two_words(spark, length, occurrences, ratio):
    rows = corpus(3)
    found = spelling.group_variants(documents(spark, rows), length=length, occurrences=occurrences, ratio=ratio).collect()
    expected = variants(rows, length, occurrences, ratio)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert len(found) == len(expected) and any(r.root not in (r.word, r.form) for r in found)


def test_divided_groups_lose_and_repeat_no_pair(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(7, 9))) for _ in range(400)}
    found = spelling.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), group_words=5).collect()
    pairs = [(r.word, r.near) for r in found]
    assert len(set(pairs)) == len(pairs)
    assert set(pairs) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_no_words(spark):
    for rows in ([], [None, "", "1 2 3"]):
        assert spelling.group_variants(documents(spark, rows)).count() == 0
    with pytest.raises(ValueError, match="two characters"):
        spelling.group_variants(documents(spark, []), length=1)
