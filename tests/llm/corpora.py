"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["an", "be", "ko", "li", "mu", "ra", "su", "to", "é", "ß"]


def prose(rng: random.Random, n_words: int) -> str:
    words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n_words)]
    return "".join(w + rng.choice([" ", " ", " ", " ", "\n", ", ", "  ", ".\n"]) for w in words)


def texts(seed: int = 5, n: int = 60) -> list[str | None]:
    """Prose with exact copies, near copies, copies in capitals, empty, null and one long text."""
    rng = random.Random(seed)
    found: list[str | None] = [prose(rng, rng.choice([3, 12, 80, 300])) for _ in range(n)]
    long = prose(rng, 4000)
    found += [found[0], found[0], found[1].upper(), found[2] + " add", long, long + "x", long]
    return found + ["", "", None, None, " \n\t ", "İı ſK \x1c     end", "one", "ONE"]


def documents(spark, rows: list[str | None] | None = None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None) for i, t in enumerate(rows)], SCHEMA)
