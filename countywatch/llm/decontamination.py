"""Find benchmark items inside documents, also when their passages are reordered.

Greedy string tiling: equal runs of words between a document and an item are
its tiles, the longest first, none overlapping another. The share of the item
that tiles cover tells how much of it the document holds, in whatever order.
Runs start from shared seeds of five words, found by a Karp-Rabin rolling hash
over the whole document at once.

The benchmark is a small, stated set of queries. It is sent to the tasks in
blocks of bounded size, each of which meets every document, so documents are
never shuffled.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_WORDS = 5
COVERAGE = 0.8
BLOCK_ITEMS = 20_000   # items that are sent to the tasks together
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r"\w+")
_MATCHES = "array<struct<item_id:long,coverage:double,matched_words:int>>"


def greedy_tiles(matches: list[tuple[int, int, int]], n_words: int, tile_words: int = TILE_WORDS) -> int:
    """Words of an item that greedy tiles cover.

    ``matches`` are (place in document, place in item, length) of all maximal
    equal runs. A run that overlaps earlier tiles gives way and competes again
    with what is left of it.
    """
    heap = [(-n, i, j) for i, j, n in matches]
    heapq.heapify(heap)
    in_doc, in_item = set(), bytearray(n_words)
    while heap:
        n, i, j = heapq.heappop(heap)
        free, whole = 0, True
        for k in range(-n + 1):
            if k < -n and not in_item[j + k] and i + k not in in_doc:
                free += 1
                continue
            if k < -n:
                whole = False
            if free >= tile_words and not (whole and free == -n):
                heapq.heappush(heap, (-free, i + k - free, j + k - free))
            elif free == -n:
                in_doc.update(range(i, i - n))
                in_item[j:j - n] = b"\1" * -n
            free = 0
    return sum(in_item)


class Benchmark:
    """The words and seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str | None]], tile_words: int = TILE_WORDS):
        self._tile = tile_words
        self._word_ids: dict[str, int] = {}
        self._items: list[tuple[int, int]] = []
        places = defaultdict(list)
        self._short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))  # by length and hash
        for item_id, text in items:
            words = _WORD.findall((text or "").lower())
            ids = np.array([self._word_ids.setdefault(w, len(self._word_ids) + 1) for w in words], np.uint64)
            if len(ids) < self._tile:
                for h in self._seeds(ids, len(ids)).tolist():
                    self._short[len(ids)][h].append(item_id)
            for j, h in enumerate(self._seeds(ids, self._tile).tolist()):
                places[h].append((len(self._items), j))
            self._items.append((item_id, len(words)))
        self._places = dict(places)
        self._short = {size: dict(items) for size, items in self._short.items()}
        self._known = np.array(sorted(places), np.uint64)

    @staticmethod
    def _seeds(ids: np.ndarray, size: int) -> np.ndarray:
        """Rolling hash of every run of ``size`` words; none if ``size`` is 0."""
        n = len(ids) - size + 1 if size else 0
        total = np.zeros(max(n, 0), np.uint64)
        for k in range(size if n > 0 else 0):
            total = total * _BASE + ids[k:k + n]
        return total

    def find(self, text: str | None, coverage: float) -> list[dict]:
        """Items of which tiles in ``text`` cover at least the share ``coverage``."""
        get = self._word_ids.get
        ids = np.array([get(w, 0) for w in _WORD.findall((text or "").lower())], np.uint64)
        found = [{"item_id": item_id, "coverage": 1.0, "matched_words": size}
                 for size, items in self._short.items()
                 for h in set(self._seeds(ids, size).tolist()) & items.keys() for item_id in items[h]]
        if not len(self._known) or len(ids) < self._tile:
            return sorted(found, key=lambda x: x["item_id"])
        seeds = self._seeds(ids, self._tile)
        near = np.minimum(np.searchsorted(self._known, seeds), len(self._known) - 1)
        hits = np.flatnonzero(self._known[near] == seeds)
        runs: dict[int, dict[tuple[int, int], int]] = defaultdict(dict)  # by item: (document end, item end): length
        for i, h in zip(hits.tolist(), seeds[hits].tolist()):
            for item, j in self._places[h]:
                ends = runs[item]
                ends[i + 1, j + 1] = ends.pop((i, j), self._tile - 1) + 1
        for item, ends in runs.items():
            item_id, n = self._items[item]
            matches = [(i + self._tile - 1 - length, j + self._tile - 1 - length, length) for (i, j), length in ends.items()]
            words = greedy_tiles(matches, n, self._tile)
            if words >= coverage * n:
                found.append({"item_id": item_id, "coverage": words / n, "matched_words": words})
        return sorted(found, key=lambda x: x["item_id"])


def benchmark_matches(benchmark: DataFrame, text: str = "text", coverage: float = COVERAGE,
                      tile_words: int = TILE_WORDS) -> Column:
    """Column of the benchmark items that a document's ``text`` holds.

    ``benchmark`` has ``item_id`` and ``text``. Words are compared in lower
    case and without punctuation. Items of fewer than ``tile_words`` words
    match as one run of their own length; null and empty ones match nothing.
    """
    def of(block: Benchmark) -> Column:
        def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series([block.find(text, coverage) for text in batch], dtype=object)

        return F.pandas_udf(find, _MATCHES)(text)

    found, block = F.array().cast(_MATCHES), []
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == BLOCK_ITEMS:
            found, block = F.concat(found, of(Benchmark(block, tile_words))), []
    return F.concat(found, of(Benchmark(block, tile_words))) if block else found


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and item that it holds: doc_id, item_id, coverage, matched_words."""
    found = docs.select("doc_id", benchmark_matches(benchmark, coverage=coverage).alias("found"))
    return found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return (docs.withColumn("_found", benchmark_matches(benchmark, coverage=coverage))
            .where(F.size("_found") == 0).drop("_found"))
