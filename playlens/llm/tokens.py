"""Token ids of whole texts by a public tokenizer, fast enough for large corpora.

Byte-pair tokenizers never join what a space separates, so a text's ids are those of its
space-led pieces in a row. Pieces recur, so each is encoded once and remembered, in one array of
names and one of ids, which take little memory beside an executor. Texts in which a space stands
inside a run of white space, or that hold the name of a special token, are encoded directly, as
more than the piece decides there.
"""

from __future__ import annotations

import ctypes
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters that tokenizers take as white space (the Unicode property White_Space).
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Bytes of pieces remembered, and bytes of text encoded at once.
REMEMBERED, AT_ONCE = 32 << 20, 8 << 20


class Ids:
    """Lists of ids, one after another in one array."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.sizes = ids, sizes

    def __add__(self, more: Ids) -> Ids:
        return Ids(np.concatenate((self.ids, more.ids)), np.concatenate((self.sizes, more.sizes)))

    def take(self, places: np.ndarray) -> Ids:
        starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        sizes = self.sizes[places]
        ends = np.cumsum(sizes, dtype=np.int32)
        at = np.repeat(starts[places] - ends + sizes, sizes)
        at += np.arange(len(at), dtype=np.int32)
        return Ids(self.ids.take(at), sizes)


class Encoder:
    """Ids of texts by the tokenizer file at ``path``, as its own plain call gives them. With
    ``special_as_text`` the names of special tokens are ordinary text."""

    def __init__(self, path: str, special_as_text: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        special = [] if special_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.direct = "|".join([f"[{WHITE}] (?:[{WHITE}]|$)", *[f"(?i:{re.escape(name)})" for name in special]])
        self.lowers = "Lowercase" in str(json.loads(self.tokenizer.to_str())["normalizer"])
        self.names, self.known = pa.array([], pa.string()), self._encode([])

    def _encode(self, texts: list[str]) -> Ids:
        ids, sizes = array("I"), []
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            own = found.ids
            ids.extend(own)
            sizes.append(len(own))
        return Ids(np.array(ids, "<u4"), np.array(sizes, np.int32))

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of each piece are in ``known``; encodes new ones."""
        if self.names.nbytes + self.known.ids.nbytes > REMEMBERED:
            used = pc.unique(pc.index_in(pieces, self.names).drop_null())
            self.names, self.known = self.names.take(used), self.known.take(used.to_numpy())
        found = pc.index_in(pieces, self.names)
        new = pieces.filter(found.is_null())
        names, base = new.unique(), len(self.names)
        places = found.fill_null(0).to_numpy(zero_copy_only=False).copy()
        places[found.is_null().to_numpy(zero_copy_only=False)] = base + pc.index_in(new, names).to_numpy(zero_copy_only=False)
        self.names, self.known = pa.concat_arrays([self.names, names]), self.known + self._encode(names.to_pylist())
        return places

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the bounds of each text in them; ``end`` closes every text. Null counts as empty."""
        texts = pc.fill_null(texts, "")
        direct = pc.match_substring_regex(texts, self.direct)
        lowered = pc.ascii_lower(texts) if self.lowers else texts  # pieces that differ in case only are then one
        split = pc.split_pattern(pc.if_else(direct, "", lowered), " ")
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        codes, pieces = coded.indices.to_numpy(), coded.dictionary
        heads = pieces.take(pa.array(codes[bounds[:-1]]))
        places = self._places(pa.concat_arrays([pc.binary_join_element_wise("", pieces, " "), heads]))
        codes = places[codes]
        codes[bounds[:-1]] = places[len(pieces):]
        whole = np.flatnonzero(direct.to_numpy(zero_copy_only=False))
        known = self.known + self._encode(texts.take(pa.array(whole)).to_pylist())
        codes[bounds[whole]] = len(self.names) + np.arange(len(whole))
        if end is not None:
            codes = np.insert(codes, bounds[1:], len(known.sizes))
            bounds = bounds + np.arange(len(bounds))
            known += Ids(np.array([end], "<u4"), np.ones(1, np.int32))
        found = known.take(codes)
        return found.ids, np.append(0, np.cumsum(found.sizes, dtype=np.int64))[bounds]


@cache
def encoder(path: str, special_as_text: bool = False) -> Encoder:
    """One encoder per worker process and file, so that what it remembers serves later tasks."""
    return Encoder(path, special_as_text)


def release_memory() -> None:
    """Return what past batches needed to the system. Workers outlive their tasks, and would
    otherwise keep it from the executor's JVM."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, text: str, at_once: int = AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``at_once`` bytes of text each; frees memory after the last."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // at_once
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
    release_memory()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """File ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
