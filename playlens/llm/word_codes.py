"""Words of whole texts as numbers, for operators that work on many words at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def word_codes(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words in a row as places in a list of distinct words, that list, and the bounds of
    each text among them. ASCII white space separates words; null has none."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    bounds = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
    empty = coded.dictionary.index("").as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty piece
        real = codes != empty
        codes, bounds = codes[real], np.append(0, np.cumsum(real))[bounds]
    return codes, coded.dictionary, bounds
