"""Periodic stretches of words in texts, found with a dictionary of basic factors.

The basic factors of a text are its sub-sequences of 1, 2, 4, 8, ... words. Each gets a
name, so that equal factors have equal names; names of one length follow from pairs of names
of half that length. Where the next occurrence of a factor begins before the factor ends, the
distance between the two is a possible period. Such places in a row, an arithmetic progression
of occurrences for every factor in them, are one stretch: it reaches from the first of them to
the end of the last occurrence, and no neighbouring word extends it. A period is proposed at one
length only, so no stretch is found twice.

Factors that occur once are dropped at once, and with them all longer ones that hold them, so
ordinary prose costs little beyond its words. Texts are searched where they lie: nothing is
shuffled. Null and empty texts have no stretches. Ids are only carried, so null and repeated
ones do no harm; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.tokens import slices
from playlens.llm.word_codes import word_codes
from playlens.session import ship_package

#: A stretch repeats its period so many times at least, and has so many words.
REPEATS, WORDS = 4, 6


def periodic_stretches(codes: np.ndarray, bounds: np.ndarray, repeats: int = REPEATS, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every stretch, by start and then period. ``bounds`` parts the
    codes of one text from the next; starts count from the first text on."""
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at, name = np.arange(len(codes)), of * (int(codes.max(initial=0)) + 1) + codes
    known = np.empty(len(codes), np.int64)
    found, length = [np.empty((3, 0), np.int64)], 1
    longest = int(np.diff(bounds).max(initial=0)) // repeats
    while len(at) and length // 2 < longest:
        order = np.argsort(name, kind="stable")
        place, name = at[order], name[order]
        again = name[1:] == name[:-1]
        gap = np.diff(place)
        close = np.flatnonzero(again & (gap > length // 2) & (gap <= length))
        start, period = place[close], gap[close]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        new = np.ones(len(start), bool)
        new[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        runs = np.diff(np.append(first, len(start)))
        found.append(np.stack((start[first], runs - 1 + length + period[first], period[first])))

        # Names of factors twice as long, where both halves occur more than once.
        recurs = np.append(again, False) | np.append(False, again)
        known.fill(-1)
        known[place[recurs]] = np.append(0, np.cumsum(~again))[recurs]
        at = np.flatnonzero(known[:max(0, len(known) - length)] >= 0)
        at = at[known[at + length] >= 0]
        name = known[at] * len(known) + known[at + length]
        length *= 2
    start, size, period = np.concatenate(found, axis=1)
    enough = (size >= words) & (size >= repeats * period)
    order = np.lexsort((period[enough], start[enough]))
    return start[enough][order], size[enough][order], period[enough][order]


def find_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = REPEATS, words: int = WORDS) -> DataFrame:
    """Per document ``id_col``, ``stretches`` and ``collapsed``.

    ``stretches`` has the ``start`` (number of the first word, from 0), ``length`` and smallest
    ``period`` of all stretches of at least ``words`` words that repeat ``repeats`` times or more.
    ``collapsed`` is the text with only the first period of each, words parted by one space.
    """
    if repeats < 3:
        raise ValueError("shorter repetitions than three periods are not all found")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            codes, names, bounds = word_codes(part["text"])
            start, size, period = periodic_stretches(codes, bounds, repeats, words)
            edges = np.zeros(len(codes) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + size, -1)
            kept = np.cumsum(edges)[:-1] == 0
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[bounds], pa.int32()), names.take(pa.array(codes[kept])))
            of = np.searchsorted(bounds, start, "right") - 1
            stretches = pa.StructArray.from_arrays([pa.array(start - bounds[of]), pa.array(size), pa.array(period)], ["start", "length", "period"])
            yield pa.record_batch([part["id"], pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds), pa.int32()), stretches),
                                   pc.binary_join(lists, " ")], [id_col, "stretches", "collapsed"])

    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"`{id_col}` {kind}, stretches array<struct<start:long,length:long,period:long>>, collapsed string")
