"""Pack token sequences into fixed windows with little padding.

Each input partition is packed on its own in one pass, so nothing is shuffled
and a lost task repeats only its partition. A document longer than a window is
first cut into full windows; what remains of every document is then placed by
best-fit decreasing: longest first, each into the open window that it leaves
fullest. A task keeps only the lengths and checksums of its pieces, not their
ids. A partition ends with at most a few partly filled windows, so input in
few large partitions pads least.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywatch.llm.tokens import shared_encoder

END_ID = 2
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


class OpenWindows:
    """Open windows by free room, with a segment tree over the room.

    Leaf r counts the open windows with r free places; an inner node counts
    those below it. The tightest window for a piece is the first non-empty
    leaf at or after the piece's length, found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self._windows[room].append(window)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) of the tightest window with room for ``length``."""
        node = length + self._leaves
        while not self._count[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(window, offset) of each piece; lengths lie between 1 and ``capacity``."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    windows, opened = OpenWindows(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = windows.take(lengths[i])
        if found is None:
            found, opened = (opened, capacity), opened + 1
        window, room = found
        placed[i] = window, capacity - room
        windows.put(window, room - lengths[i])
    return placed


def pack_documents(docs: DataFrame, tokenizer_file: str, keeps_space: bool = False,
                   window: int = 4096, end_id: int = END_ID) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    Takes ``doc_id`` and ``text``; other columns are ignored. Every document
    ends with ``end_id``, so a null or empty text is a document of one token.
    Repeated rows are packed like any others. ``sequence_id`` is unique over
    the result but not gapless; offsets within a sequence are.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_file, keeps_space)
        first = TaskContext.get().partitionId() << 33
        full, rest = [], []
        windows = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    row = (None if pd.isna(doc_id) else int(doc_id), start, len(piece) // 4,
                           zlib.crc32(piece), total)
                    if row[2] == window:
                        full.append((*row, first + windows, 0))
                        windows += 1
                    else:
                        rest.append(row)
            yield _frame(full)
            full = []
        placed = best_fit_decreasing([r[2] for r in rest], window)
        for i in range(0, len(rest), 50_000):
            yield _frame([(*r, first + windows + w, offset)
                          for r, (w, offset) in zip(rest[i:i + 50_000], placed[i:i + 50_000])])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(pack, PIECE_SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({c: "int64" for c in names[1:]} | {"doc_id": "Int64"})
