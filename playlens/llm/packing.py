"""Packing examples into training sequences under several limits at once.

An example is a vector: its tokens, one segment, and its loss-bearing tokens. A sequence
has a limit for each. Sequences are filled by the dot-product heuristic of vector bin
packing: of the waiting examples that fit, the one whose vector points most towards the
room that is left goes in. When none fits, a waiting example is cut to fill the gap.

A sequence that cannot be filled is cut back to a power of two, a length that needs no
padding, and the rest waits on; gaps under ``least_piece`` tokens are left to padding
instead, as shorter pieces teach little. Each task packs the rows it reads, with a bounded
number of examples waiting, so nothing is shuffled.

Null and empty texts are examples of just the end token. Ids are only carried, so null and
repeated ones do no harm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.tokens import encoder, release_memory, slices
from playlens.session import ship_package


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"every limit must be 1 or more: {self}")


@dataclass(frozen=True)
class Piece:
    """Ids ``start`` to ``stop`` of an example, whose first ``free`` ids bear no loss."""

    name: object
    ids: np.ndarray
    start: int
    stop: int
    free: int

    def vector(self) -> tuple[int, int, int]:
        size = self.stop - self.start
        return size, 1, size - min(size, max(0, self.free - self.start))

    def reach(self, tokens: int, loss_tokens: int) -> int:
        """Most ids from ``start`` on that fit into that room."""
        return min(tokens, max(0, self.free - self.start) + loss_tokens, self.stop - self.start)

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return replace(self, stop=self.start + size), replace(self, start=self.start + size)


class Packer:
    """The pieces that wait in one task, and the sequences made from them."""

    def __init__(self, limits: Limits, waiting: int, least_piece: int) -> None:
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.most, self.least_piece = waiting, least_piece
        self.waiting: list[Piece] = []
        self.vectors = np.zeros((waiting + limits.segments + 2, 3))

    def wait(self, piece: Piece) -> None:
        self.vectors[len(self.waiting)] = piece.vector()
        self.waiting.append(piece)

    def take(self, i: int) -> Piece:
        """Remove piece ``i``; the last one moves to its place."""
        last = self.waiting.pop()
        if i == len(self.waiting):
            return last
        found, self.waiting[i] = self.waiting[i], last
        self.vectors[i] = self.vectors[len(self.waiting)]
        return found

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Let a piece wait; yields sequences while too many do."""
        self.wait(piece)
        while len(self.waiting) >= self.most:
            yield self.fill()

    def finish(self) -> Iterator[list[Piece]]:
        while self.waiting:
            yield self.fill()

    def fill(self) -> list[Piece]:
        """One sequence."""
        room, pieces = self.limits.copy(), []
        while self.waiting and room.min() >= 1:
            vectors = self.vectors[:len(self.waiting)]
            fits = (vectors <= room).all(1)
            if fits.any():
                towards_room = (vectors / self.limits) @ (room / self.limits)
                piece = self.take(int(np.where(fits, towards_room, -1).argmax()))
            else:
                i = int(vectors[:, 0].argmax())
                size = self.waiting[i].reach(int(room[0]), int(room[2]))
                if pieces and size < self.least_piece:
                    break
                piece, rest = self.take(i).cut(size)
                self.wait(rest)
            pieces.append(piece)
            room -= piece.vector()
        return pieces if room[0] < self.least_piece else self.cut_back(pieces, int(self.limits[0] - room[0]))

    def cut_back(self, pieces: list[Piece], size: int) -> list[Piece]:
        """Shorten a sequence to the largest power of two; what is cut off waits again."""
        excess = size - (1 << size.bit_length() - 1)
        while excess:
            last = pieces.pop()
            length = last.stop - last.start
            if length > excess:
                last, rest = last.cut(length - excess)
                pieces.append(last)
                self.wait(rest)
                break
            self.wait(last)
            excess -= length
        return pieces


def pack(docs: DataFrame, tokenizer: str, end: int, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text",
         prompt_col: str | None = None, waiting: int = 1024, least_piece: int = 32) -> DataFrame:
    """Pieces of all examples, placed in sequences.

    Returns ``id_col``, ``start`` (ids of the example before the piece), ``ids`` (the
    piece's ids as little-endian 32-bit integers), ``doc_tokens`` (ids of the whole
    example, ``end`` included), ``sequence_id`` and ``offset`` (the piece's place there).
    Ids from ``prompt_col`` come first in an example and bear no loss. ``tokenizer`` is a
    file that every executor can read.
    """
    names = [id_col, "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, waiting, least_piece)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def place(sequences: Iterable[list[Piece]]) -> None:
            nonlocal sequence
            for pieces in sequences:
                at = 0
                for x in pieces:
                    rows.append((x.name, x.start, x.ids[x.start:x.stop].tobytes(), len(x.ids), sequence, at))
                    at += x.stop - x.start
                sequence += 1

        def output() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            batch = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
            rows.clear()
            return batch

        for batch in batches:
            types[0] = batch.schema.field("id").type
            for part in slices(batch, "text"):
                ids, bounds = encoder(tokenizer).encode(part["text"], end)
                prompts, free = encoder(tokenizer).encode(part["prompt"])
                for i, name in enumerate(part["id"].to_pylist()):
                    prompt = prompts[free[i]:free[i + 1]]
                    own = np.concatenate((prompt, ids[bounds[i]:bounds[i + 1]]))
                    place(packer.add(Piece(name, own, 0, len(own), len(prompt))))
                yield output()
        place(packer.finish())
        yield output()
        release_memory()

    ship_package(docs.sparkSession)
    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    examples = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), prompt.cast("string").alias("prompt"))
    kind = docs.schema[id_col].dataType.simpleString()
    return examples.mapInArrow(run, f"`{id_col}` {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
