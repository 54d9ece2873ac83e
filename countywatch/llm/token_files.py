"""Binary files of token ids, written and read by Spark.

A file is a row of segments. A segment holds whole documents in ascending
``doc_id`` order:

    magic, byte length, part number, ids before it in its part, documents, blocks
    per document: whether it has an id, the id, its number of tokens
    index: where each block starts
    blocks of up to 4096 ids

A block stores its smallest id once and every id as the difference to it, in
as many bits as 95 % of the differences need (patched frame of reference).
The rest keep their low bits in place and stand in full in an exception list.
Spark's own writer commits the files, so any file system that Spark reaches
will do and a repeated task leaves no half file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywatch.llm.tokens import shared_encoder
from countywatch.operators.joins import materialize

BLOCK = 4096
PERCENTILE = 95
SEGMENT_IDS = 1_000_000   # a segment is closed at the first document end after so many ids
SEGMENTS_PER_FILE = 32    # some 64 MB
MAGIC = b"TOKSEG1\0"
_HEAD = struct.Struct("<8sQQQII")
_BLOCK_HEAD = struct.Struct("<IHBH")


def pack_block(ids: np.ndarray) -> bytes:
    """Encode 1 to 4096 unsigned 32-bit ids."""
    low = int(ids.min())
    diff = ids - np.uint32(low)
    at = (len(diff) * PERCENTILE - 1) // 100
    width = int(np.partition(diff, at)[at]).bit_length()
    odd = np.flatnonzero(diff >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(diff.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return (_BLOCK_HEAD.pack(low, len(ids), width, len(odd)) + np.packbits(bits, bitorder="little").tobytes()
            + odd.astype("<u2").tobytes() + diff[odd].astype("<u4").tobytes())


def unpack_block(data: bytes, at: int) -> np.ndarray:
    """Decode the block that starts at byte ``at``."""
    low, n, width, n_odd = _BLOCK_HEAD.unpack_from(data, at)
    at += _BLOCK_HEAD.size
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little")
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :width] = bits.reshape(n, width)
    diff = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel().copy()
    at += size
    odd = np.frombuffer(data, "<u2", n_odd, at)
    diff[odd] = np.frombuffer(data, "<u4", n_odd, at + 2 * n_odd)
    return diff + np.uint32(low)


def pack_segment(part: int, before: int, doc_ids: list[int | None], texts_ids: list[bytes]) -> bytes:
    ids = np.frombuffer(b"".join(texts_ids), "<u4")
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    docs = (np.array([d is not None for d in doc_ids], np.uint8).tobytes()
            + np.array([d or 0 for d in doc_ids], "<i8").tobytes()
            + np.array([len(t) // 4 for t in texts_ids], "<u8").tobytes())
    starts = np.cumsum([0, *map(len, blocks)])[:-1].astype("<u8").tobytes()
    body = b"".join([docs, starts, *blocks])
    return _HEAD.pack(MAGIC, _HEAD.size + len(body), part, before, len(doc_ids), len(blocks)) + body


def unpack_segments(data: bytes) -> Iterator[tuple[int, int, list[int | None], list[np.ndarray]]]:
    """(part, ids before, doc ids, ids of each document) of every segment of a file."""
    at = 0
    while at < len(data):
        magic, size, part, before, n_docs, n_blocks = _HEAD.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError(f"no token segment at byte {at}")
        pos = at + _HEAD.size
        known = np.frombuffer(data, np.uint8, n_docs, pos)
        doc_ids = np.frombuffer(data, "<i8", n_docs, pos + n_docs)
        lengths = np.frombuffer(data, "<u8", n_docs, pos + 9 * n_docs).astype(np.int64)
        starts = np.frombuffer(data, "<u8", n_blocks, pos + 17 * n_docs)
        blocks = pos + 17 * n_docs + 8 * n_blocks
        ids = np.concatenate([unpack_block(data, blocks + int(s)) for s in starts])
        yield (part, before, [int(d) if k else None for d, k in zip(doc_ids, known)],
               np.split(ids, np.cumsum(lengths)[:-1]))
        at += size + 1  # the writer ends each segment with a newline


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, keeps_space: bool = True,
                      end_id: int = 2) -> None:
    """Encode the whole texts and write them to ``path`` in ascending ``doc_id`` order.

    Null texts count as empty, and every document ends with ``end_id``.
    Rows without an id come first; rows that share one are all written,
    ordered by text. An empty table writes no segment.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_file, keeps_space)
        part = TaskContext.get().partitionId()
        before, size, doc_ids, found = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                found.append(ids)
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield pd.DataFrame({"segment": [pack_segment(part, before, doc_ids, found)]})
                    before, size, doc_ids, found = before + size, 0, [], []
        if found:
            yield pd.DataFrame({"segment": [pack_segment(part, before, doc_ids, found)]})

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(encode, "segment binary")
     .select(F.col("segment").cast("string"))
     .write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode all files below ``path``: doc_id, start, n_tokens and ids_crc32 of each document.

    ``start`` counts the ids of all documents before it in the whole folder.
    """
    schema = "part long, doc_id long, start long, n_tokens long, ids_crc32 long"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for part, before, doc_ids, ids in unpack_segments(content):
                    n = np.array([len(x) for x in ids], np.int64)
                    yield pd.DataFrame({
                        "part": part, "doc_id": pd.array(doc_ids, "Int64"), "start": before + np.cumsum(n) - n,
                        "n_tokens": n, "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]})

    files = spark.read.format("binaryFile").load(path).select("content")
    rows = materialize(files.mapInPandas(decode, schema))
    # One row per part, so a single ordered window stays small however large the files are.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    return rows.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("start") + F.col("_base")).alias("start"), "n_tokens", "ids_crc32")
