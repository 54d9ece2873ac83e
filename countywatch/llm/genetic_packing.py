"""Pack documents into as few fixed windows as possible with a grouping genetic algorithm.

Only documents longer than a window are cut, into full windows and a rest.
All other pieces are dealt by a hash to problems of a few thousand pieces. A
solution says which window each piece of its problem lies in. Crossover puts
whole well-filled windows of one solution into another, removes the windows
that hold one of their pieces a second time, and places what these held again,
each piece where it fits best.

Every problem evolves on several islands. An island is one task's work; between
two epochs its best solution moves to the next island. A problem whose number of
windows reaches a lower bound is solved and evolves no further.

A problem ends with some badly filled windows. Their pieces are given back and
packed again together with those of the other problems, so each round has about
a tenth of the pieces of the one before and the last one a single problem.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywatch.llm.tokens import shared_encoder
from countywatch.operators.joins import broadcast_if_small, materialize

PROBLEM_PIECES = 5_000
ISLANDS, EPOCHS = 3, 3
POPULATION, CHILDREN = 6, 12   # solutions of an island, and new ones in an epoch
GIVEN_BACK = 0.1               # share of a problem's pieces that the next round packs again, at most
_STATE = "problem long, island int, windows int, bound int, filled double, best binary, solutions binary"
_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


def fewest_windows(lengths: np.ndarray, window: int) -> int:
    """A lower bound of the windows needed (Martello and Toth).

    For every limit, pieces that leave less room than the limit stand alone,
    other pieces over half a window take one each, and only what these leave
    free can hold the pieces between the limit and half a window.
    """
    count = np.bincount(lengths, minlength=window + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(window + 1))
    half = window // 2
    limit = np.arange(half + 1)
    large = number[-1] - number[half]
    paired, paired_total = number[window - limit] - number[half], total[window - limit] - total[half]
    below = np.maximum(limit - 1, 0)
    small_total = total[half] - total[below]
    more = np.ceil((small_total - (paired * window - paired_total)) / window)
    return int(large + max(0, more.max()))


def place(pieces: list[int], lengths: list[int], window: int, where: np.ndarray, room: list[int]) -> None:
    """Put each piece, in this order, into the window that it leaves fullest, or a new one.

    ``room`` is the free room of every window. Bit r of ``rooms`` tells whether some window has r places free.
    """
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for w, free in enumerate(room):
        if free:
            by_room.setdefault(free, []).append(w)
            rooms |= 1 << free
    for i in pieces:
        n = lengths[i]
        fitting = rooms >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            w = by_room[free].pop()
            if not by_room[free]:
                rooms ^= 1 << free
        else:
            free, w = window, len(room)
            room.append(window)
        where[i] = w
        room[w] = free = free - n
        if free:
            by_room.setdefault(free, []).append(w)
            rooms |= 1 << free


class Problem:
    """The pieces of one problem and what can be done with their solutions."""

    def __init__(self, lengths: np.ndarray, window: int, seed: int):
        self.lengths, self.window = lengths, window
        self.bound = fewest_windows(lengths, window)
        self._list = lengths.tolist()
        self._drawn = np.random.default_rng(seed)

    def fills(self, where: np.ndarray) -> np.ndarray:
        return np.bincount(where, self.lengths)

    def rank(self, where: np.ndarray) -> tuple[int, float]:
        """Fewer windows first, then those whose free room lies together."""
        fills = self.fills(where)
        return len(fills), -float(np.square(fills / self.window).sum())

    def _placed(self, pieces: np.ndarray, where: np.ndarray, room: list[int]) -> np.ndarray:
        place(pieces.tolist(), self._list, self.window, where, room)
        return where

    def start(self, longest_first: bool) -> np.ndarray:
        order = np.argsort(-self.lengths, kind="stable") if longest_first else self._drawn.permutation(len(self.lengths))
        return self._placed(order, np.zeros(len(self.lengths), np.int32), [])

    def cross(self, into: np.ndarray, giver: np.ndarray) -> np.ndarray:
        """A child of ``into`` with some of the best-filled windows of ``giver``."""
        fills = self.fills(giver)
        best = np.argsort(-(fills + self._drawn.random(len(fills))))[:len(fills) // 2 + 1]
        chosen = np.zeros(len(fills), bool)
        chosen[self._drawn.choice(best, len(best) // 4 + 1, replace=False)] = True
        moved = chosen[giver]
        doubled = np.zeros(int(into.max()) + 1, bool)
        doubled[into[moved]] = True
        # The emptiest windows are opened too, which lets their pieces fill others.
        fills = self.fills(into)
        doubled[np.argsort(fills)[:len(fills) // 50 + 1]] = True
        loose = np.flatnonzero(doubled[into] & ~moved)
        child = np.where(moved, giver + len(doubled), into)
        child[loose] = -1
        used, child = np.unique(child, return_inverse=True)
        child = (child - (used[0] == -1)).astype(np.int32)
        room = self.window - np.bincount(child[child >= 0], self.lengths[child >= 0]).astype(int)
        return self._placed(loose[np.argsort(-self.lengths[loose], kind="stable")], child, room.tolist())

    def evolve(self, solutions: list[np.ndarray]) -> list[np.ndarray]:
        """Best first: the given solutions, new ones where these are too few, and their children."""
        solutions = sorted(solutions or [self.start(longest_first=True)], key=self.rank)[:POPULATION]
        while len(solutions) < POPULATION and not self.solved(solutions[0]):
            solutions = sorted([*solutions, self.start(longest_first=False)], key=self.rank)
        for _ in range(CHILDREN):
            if self.solved(solutions[0]):
                break
            a, b = np.sort(self._drawn.choice(len(solutions), 2, replace=False))
            solutions = sorted([*solutions, self.cross(solutions[a], solutions[b])], key=self.rank)[:POPULATION]
        return solutions

    def solved(self, where: np.ndarray) -> bool:
        return self.rank(where)[0] <= self.bound


def _evolve(window: int, seed: int):
    def on_island(key, pieces: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces.sort_values("row")["length"].to_numpy()
        problem = Problem(lengths, window, zlib.crc32(f"{seed}:{key}".encode()))
        known = [s for x in state["solutions"] for s in np.frombuffer(x, np.int32).reshape(-1, len(lengths))]
        solutions = problem.evolve(known)
        windows, filled = problem.rank(solutions[0])
        row = (*key, windows, problem.bound, -filled, solutions[0].tobytes(), np.concatenate(solutions).tobytes())
        return pd.DataFrame([row], columns=[c.split()[0] for c in _STATE.split(", ")])

    return on_island


def _laid_out(window: int, last: bool):
    """Offsets of a problem's pieces; unless it is the last, those of its emptiest windows stay without a place."""
    def lay_out(key, pieces: pd.DataFrame, best: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("row")
        lengths = pieces["length"].to_numpy()
        where = np.frombuffer(best["best"].iloc[0], np.int32)
        order = np.argsort(where, kind="stable")
        starts = np.cumsum(lengths[order]) - lengths[order]
        first = np.flatnonzero(np.diff(where[order], prepend=-1))
        offset = np.empty(len(lengths), np.int64)
        offset[order] = starts - starts[first][where[order]]
        fills, held = np.bincount(where, lengths), np.bincount(where)
        emptiest = np.argsort(fills, kind="stable")
        back = np.zeros(len(fills), bool)
        if not last:
            back[emptiest] = (np.cumsum(held[emptiest]) <= GIVEN_BACK * len(lengths)) & (fills[emptiest] < window)
        return pd.DataFrame({"row": pieces["row"], "length": lengths, "problem": key[0], "window": where,
                             "offset": np.where(back[where], -1, offset)})

    return lay_out


def _solutions(dealt: DataFrame, window: int, seed: int) -> DataFrame:
    """(problem, best): the best solution found for each problem of ``dealt`` (problem, row, length)."""
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    state = dealt.sparkSession.createDataFrame([], _STATE)
    settled, unsolved = [], dealt
    for epoch in range(EPOCHS):
        evolved = materialize(
            unsolved.select("problem", islands, "row", "length").groupBy("problem", "island")
            .cogroup(state.groupBy("problem", "island")).applyInPandas(_evolve(window, seed * EPOCHS + epoch), _STATE))
        best = materialize(evolved.groupBy("problem").agg(
            F.max_by("best", F.struct(-F.col("windows"), "filled")).alias("best"),
            (F.min("windows") > F.first("bound")).alias("open")))
        still_open = best.where("open").select("problem")
        if epoch + 1 == EPOCHS or still_open.isEmpty():
            settled.append(best)
            break
        settled.append(best.where("not open"))
        still_open = broadcast_if_small(still_open)
        unsolved = dealt.join(still_open, "problem", "left_semi")
        state = evolved.join(still_open, "problem", "left_semi")
        elite = state.withColumn("island", (F.col("island") + 1) % ISLANDS).withColumn("solutions", F.col("best"))
        state = state.unionByName(elite)
    return reduce(DataFrame.unionByName, settled).select("problem", "best")


def pack_pieces(pieces: DataFrame, window: int, problem_pieces: int = PROBLEM_PIECES) -> DataFrame:
    """(row, sequence_id, offset) of all ``pieces`` (row, length), each at most as long as ``window``.

    ``row`` is unique. A sequence number is made of the round, the problem and the window.
    """
    placed = []
    left = pieces.select("row", F.col("length").cast("int").alias("length"))
    while n := left.count():
        turn, problems = len(placed), math.ceil(n / problem_pieces)
        problem = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(problems)).alias("problem")
        dealt = left.select(problem, "row", "length")
        laid = materialize(dealt.groupBy("problem").cogroup(_solutions(dealt, window, turn).groupBy("problem")).applyInPandas(
            _laid_out(window, problems == 1), "row long, length int, problem long, window int, offset long"))
        number = F.lit((1 << 62) + (turn << 56)) + F.shiftleft("problem", 16) + F.col("window")
        placed.append(laid.where("offset >= 0").select("row", number.alias("sequence_id"), "offset"))
        left = laid.where("offset < 0").select("row", "length")
    none = left.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return reduce(DataFrame.unionByName, placed, none)


def cut_documents(docs: DataFrame, tokenizer_file: str, keeps_space: bool, window: int, end_id: int) -> DataFrame:
    """Pieces of the documents' tokens: full windows and at most one shorter piece for each document."""
    end = end_id.to_bytes(4, "little")
    names = [c.split()[0] for c in _PIECES.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_file, keeps_space)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encoder.encode(text) + end
                for start in range(0, len(ids) // 4, window):
                    piece = ids[4 * start:4 * (start + window)]
                    rows.append((doc_id, start // window, start, len(piece) // 4, zlib.crc32(piece)))
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, keeps_space: bool = False, window: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Takes ``doc_id`` and ``text``; other columns are ignored. Every document
    ends with ``end_id``, so a null or empty text is a document of one token.
    Repeated rows and rows without an id are packed like any others. Sequence
    numbers are unique but not gapless; offsets within a sequence are.
    """
    pieces = cut_documents(docs, tokenizer_file, keeps_space, window, end_id)
    # Once stored, the row numbers stay as they are.
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()))
    full = F.col("length") == window
    packed = pieces.where(~full).join(pack_pieces(pieces.where(~full), window), "row")
    alone = pieces.where(full).withColumn("sequence_id", F.col("row")).withColumn("offset", F.lit(0).cast("long"))
    columns = ["doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"]
    return packed.select(*columns).unionByName(alone.select(*columns))
