"""Token ids of documents in packed binary files, written and read by Spark tasks.

A file holds the ids of a stretch of documents in ascending order of their ids::

    8 bytes         the letters IDPACK01
    blocks          BLOCK_IDS ids each (the last one fewer), every id in the same
                    number of bits, the least that the vocabulary needs
    block offsets   little-endian 64-bit integers, one per block
    documents       their ids, whether each has an id, and where each begins, as
                    little-endian 64-bit integers
    48 bytes        bits of an id, ids of a block, number of ids, blocks and documents, and
                    where the block offsets begin, as little-endian 64-bit integers

Any range of ids is read by fetching only its blocks and unpacks with a few numpy steps.
Each task writes a file under a new name and reports it; the list of reported files is
written by Spark, so a task that is repeated leaves a file that no list names.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.llm import tokens
from sheetwise.session import run_dir
from sheetwise.sources.tables import read_table, write_table

MAGIC = b"IDPACK01"
BLOCK_IDS = 1 << 16
END_ID = 0
# Blocks read at once when a whole file is gone through.
READ_BLOCKS = 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bits first; eight ids fill ``bits`` bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.ravel()[: len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        value = rows[:, i] << np.uint64(shift)
        for k in range((shift + bits + 7) // 8):
            out[:, byte + k] |= ((value >> np.uint64(8 * k)) & np.uint64(255)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``."""
    rows = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for k in range((shift + bits + 7) // 8):
            value |= rows[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, i] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.ravel()[:count]


def _store(path: str):
    """File system of ``path`` and the path in it; ``file:/x`` is written ``file:///x``."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class TokenFile:
    """One packed file, open for reading."""

    def __init__(self, path: str):
        store, inner = _store(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        self.bits, self.block_ids, self.n_ids, blocks, docs, at = np.frombuffer(self.file.read_at(48, size - 48), "<i8").tolist()
        table = np.frombuffer(self.file.read_at(size - 48 - at, at), "<i8")
        self.blocks = np.append(table[:blocks], at)
        self.doc_ids, self.known, self.begins = table[blocks:].reshape(3, docs)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from the one numbered ``start``."""
        count = min(count, self.n_ids - start)
        if count <= 0:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (start + count - 1) // self.block_ids
        lo, hi = int(self.blocks[first]), int(self.blocks[last + 1])
        skip = start - first * self.block_ids
        return unpack(self.file.read_at(hi - lo, lo), self.bits, skip + count)[skip:]

    def stretches(self) -> Iterator[tuple[int, np.ndarray]]:
        """All ids in order, as (number of the first, ids)."""
        size = READ_BLOCKS * self.block_ids
        for at in range(0, self.n_ids, size):
            yield at, self.ids(at, size)


def _write(folder: str, tokenizer, end_id: int):
    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = tokens.load(tokenizer.value), tokens.known_words(tokenizer.value)
        bits = max(int(encoder.get_vocab_size() - 1).bit_length(), 1)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/ids-{shard:06d}-{uuid.uuid4().hex[:8]}.bin"
        store, inner = _store(path)
        store.create_dir(os.path.dirname(inner), recursive=True)
        blocks, docs, named, begins, n = [], [], [], [], 0
        with store.open_output_stream(inner) as out:
            out.write(MAGIC)
            rest, size = [], 0
            for part in parts:
                doc_ids = part.column("doc_id")
                docs += doc_ids.fill_null(0).to_pylist()
                named += doc_ids.is_valid().to_pylist()
                texts = tokens.stretches(part.column("text"))
                for ids in chain.from_iterable(tokens.encode(encoder, some, known) for some in texts):
                    begins.append(n)
                    n += len(ids) + 1
                    rest += [ids, np.array([end_id], np.uint32)]
                    size += len(ids) + 1
                    if size >= BLOCK_IDS:
                        ready = np.concatenate(rest)
                        for at in range(0, size - BLOCK_IDS + 1, BLOCK_IDS):
                            blocks.append(out.tell())
                            out.write(pack(ready[at : at + BLOCK_IDS], bits))
                        rest = [ready[size // BLOCK_IDS * BLOCK_IDS :]]
                        size = len(rest[0])
            if size:
                blocks.append(out.tell())
                out.write(pack(np.concatenate(rest), bits))
            at = out.tell()
            out.write(np.array([*blocks, *docs, *named, *begins, bits, BLOCK_IDS, n, len(blocks), len(docs), at], "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [path], "documents": [len(docs)], "ids": [n]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``) into packed files below ``folder``.

    ``end_id`` follows each document. Documents stand in ascending order of ``doc_id``,
    those without one first and those of one id in a fixed order of their texts. A null
    text is encoded like an empty one. Returns the list of files, which is also written to
    ``folder``/files: ``shard``, ``path``, ``documents``, ``ids`` and ``start``, the number
    of ids in all files before. ``folder`` is a path that every executor can reach.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(n, *order).sortWithinPartitions(*order)
    written = ordered.mapInArrow(_write(folder, tokens.share(spark, tokenizer), end_id), "shard int, path string, documents long, ids long")
    files = spark.read.parquet(write_table(written, f"{folder}/files"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for path, start in zip(part["path"], part["start"]):
            file = TokenFile(path)
            ends = np.append(file.begins[1:], file.n_ids)
            check, doc = np.zeros(len(ends), np.int64), 0
            for at, ids in file.stretches():
                raw = memoryview(ids.astype("<u4")).cast("B")
                while doc < len(ends) and file.begins[doc] < at + len(ids):
                    lo, hi = max(int(file.begins[doc]), at) - at, min(int(ends[doc]), at + len(ids)) - at
                    check[doc] = zlib.crc32(raw[4 * lo : 4 * hi], int(check[doc]))
                    if ends[doc] > at + len(ids):
                        break
                    doc += 1
            ids = pd.array(file.doc_ids, "Int64")
            ids[file.known == 0] = pd.NA
            yield pd.DataFrame({"doc_id": ids, "start": file.begins + start, "n_tokens": ends - file.begins, "ids_crc32": check, "path": path})


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of packed ``files``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` with the end id, ``ids_crc32`` over all its ids as
    little-endian 32-bit integers, and ``path``."""
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(n).mapInPandas(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long, path string")


def document_token_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the token ids of all landed documents and read them back as digests."""
    docs = read_table(spark, table_dir, "documents")
    return read_token_files(write_token_files(docs, run_dir(spark, "token-files")))
