"""Token ids in binary shards of patched frame-of-reference blocks.

A shard holds the ids of a range of documents in a row, cut into blocks. Of each block the
minimum is subtracted and every difference is packed at the width that suffices for most
of them; the few that need more are kept in a list of exceptions. An index of where blocks
start and a table of where documents start let a reader fetch any document by a range read.

Layout, little-endian: magic; blocks (``BLOCK_HEADER``, packed bits, exceptions' places as
uint16, their differences as uint32); file offset of each block as int64; for each document
its start as int64, its id as int64 and a byte that is 0 where the id is null; ``FOOTER``.

Null and empty texts hold just the end token. Null ids come first; rows that repeat an id
follow each other in the order of their texts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.storage import create, open_file, read_range
from playlens.llm.tokens import encoder, slices
from playlens.session import ship_package

MAGIC = b"PFORIDS1"
#: Smallest difference, width in bits, ids, exceptions.
BLOCK_HEADER = struct.Struct("<IBHH")
#: Blocks, documents, ids, offset of the block index, magic.
FOOTER = struct.Struct("<QQQQ8s")
#: Ids in a block, the share of them that must fit the packed width, and ids decoded at once.
BLOCK, FITTING, AT_ONCE = 1024, 0.95, 1 << 20


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of :data:`BLOCK` ids; the last may hold fewer."""
    if not len(ids):
        return []
    rows = -(-len(ids) // BLOCK)
    table = np.pad(ids.astype("<u4"), (0, rows * BLOCK - len(ids)), mode="edge").reshape(rows, BLOCK)
    least = table.min(1)
    table = table - least[:, None]
    fitting = np.partition(table, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)]
    widths = np.ceil(np.log2(fitting.astype(float) + 1)).astype(int)
    blocks = []
    for i, (low, width) in enumerate(zip(least.tolist(), widths.tolist(), strict=True)):
        row = table[i, :len(ids) - i * BLOCK]
        large = np.flatnonzero(row >> width if width < 32 else row * 0)
        blocks.append(BLOCK_HEADER.pack(low, width, len(row), len(large)) + pack_bits(row, width)
                      + large.astype("<u2").tobytes() + row[large].tobytes())
    return blocks


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each value in a row."""
    if width in (8, 16, 32):
        return values.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(data: bytes, at: int, size: int, width: int) -> np.ndarray:
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", size, at).astype("<u4")
    bits = np.zeros((size, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, -(-size * width // 8), at), count=size * width, bitorder="little").reshape(size, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4")[:, 0]


def decode_block(data: bytes) -> np.ndarray:
    low, width, size, exceptions = BLOCK_HEADER.unpack_from(data)
    packed = -(-size * width // 8)
    at = BLOCK_HEADER.size
    ids = unpack_bits(data, at, size, width)
    places = np.frombuffer(data, "<u2", exceptions, at + packed)
    ids[places] = np.frombuffer(data, "<u4", exceptions, at + packed + 2 * exceptions)
    return ids + np.uint32(low)


class ShardWriter:
    def __init__(self, folder: str) -> None:
        self.uri, self.file = create(folder, ".pfor")
        self.file.write(MAGIC)
        self.offsets, self.at, self.size = [], len(MAGIC), 0
        self.rest = np.empty(0, "<u4")
        self.starts, self.names, self.named = [], [], []

    def _write(self, ids: np.ndarray) -> None:
        for block in encode_blocks(ids):
            self.file.write(block)
            self.offsets.append(self.at)
            self.at += len(block)

    def add(self, names: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Documents in a row: their ids, their token ids, and each one's bounds in these."""
        self.starts.append(self.size + bounds[:-1])
        self.names.append(names.fill_null(0).to_numpy(zero_copy_only=False))
        self.named.append(names.is_valid().to_numpy(zero_copy_only=False))
        self.size += len(ids)
        ids = np.concatenate((self.rest, ids))
        whole = len(ids) // BLOCK * BLOCK
        self._write(ids[:whole])
        self.rest = ids[whole:]

    def close(self) -> tuple[str, int, int]:
        """The shard's URI, documents and ids."""
        self._write(self.rest)
        documents = sum(map(len, self.names))
        self.file.write(np.array(self.offsets, "<i8").tobytes())
        for parts, kind in ((self.starts, "<i8"), (self.names, "<i8"), (self.named, "u1")):
            for part in parts:
                self.file.write(part.astype(kind).tobytes())
        self.file.write(FOOTER.pack(len(self.offsets), documents, self.size, self.at, MAGIC))
        self.file.close()
        return self.uri, documents, self.size


class ShardReader:
    """Range reads from one shard: ``names``, ``named`` and ``starts`` of its documents, and ids."""

    def __init__(self, uri: str) -> None:
        self.file = open_file(uri)
        end = self.file.size() - FOOTER.size
        blocks, documents, self.size, index, magic = FOOTER.unpack(read_range(self.file, end, FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a shard of token ids")
        table = read_range(self.file, index, end - index)
        self.offsets = np.append(np.frombuffer(table, "<i8", blocks), index)
        self.starts = np.append(np.frombuffer(table, "<i8", documents, 8 * blocks), self.size)
        self.names = np.frombuffer(table, "<i8", documents, 8 * (blocks + documents))
        self.named = np.frombuffer(table, "u1", documents, 8 * (blocks + 2 * documents)).astype(bool)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        begin = int(self.offsets[first])
        data = read_range(self.file, begin, int(self.offsets[last]) - begin)
        cuts = (self.offsets[first:last + 1] - begin).tolist()
        blocks = [decode_block(data[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        return np.concatenate(blocks)[start - first * BLOCK:stop - first * BLOCK] if blocks else np.empty(0, "<u4")


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all documents to new shards in ``folder``, in ascending order of id,
    and the list of shards to its table ``shards``. ``id_col`` holds whole numbers."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for part in slices(batch, "text"):
                shard = shard or ShardWriter(f"{folder}/ids")
                shard.add(part["id"], *encoder(tokenizer).encode(part["text"], end))
        if shard:
            values = [TaskContext.get().partitionId(), *shard.close()]
            yield pa.record_batch([pa.array([x]) for x in values], ["part", "uri", "documents", "ids"])

    ship_package(docs.sparkSession)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    ordered.mapInArrow(write, "part long, uri string, documents long, ids long").write.parquet(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of :func:`write_tokens`: ``id_col``, ``start`` (ids of all documents
    before it) and ``ids`` as little-endian 32-bit integers."""
    before, shards = 0, []
    for row in spark.read.parquet(f"{folder}/shards").orderBy("part").toLocalIterator():  # a row per file
        shards.append((row.uri, before))
        before += row.ids

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, base in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shard = ShardReader(uri)
                at, documents = 0, len(shard.names)
                while at < documents:
                    to = max(at + 1, int(np.searchsorted(shard.starts[:documents], shard.starts[at] + AT_ONCE)))
                    starts = shard.starts[at:to + 1]
                    data = shard.read(int(starts[0]), int(starts[-1])).tobytes()
                    cuts = (4 * (starts - starts[0])).tolist()
                    ids = [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                    yield pa.record_batch([pa.array(shard.names[at:to], mask=~shard.named[at:to]), pa.array(starts[:-1] + base),
                                           pa.array(ids, pa.binary())], [id_col, "start", "ids"])
                    at = to

    ship_package(spark)
    table = spark.createDataFrame(shards, "uri string, base long").repartition(max(1, len(shards)))
    return table.mapInArrow(read, f"`{id_col}` long, start long, ids binary")
