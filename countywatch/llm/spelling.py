"""Group the words of a corpus that are spelling variants of each other.

Two words are near if they differ by one inserted, deleted or replaced letter.
A word that is much rarer than a near word is taken for a variant of it.

Near words have nearly the same letters. So letters are put into groups, and
words are arranged in a trie by how often each group occurs in them, one group
per level. A word searches the trie depth first with a budget of one letter
more and one letter fewer; what it reaches is then compared letter by letter.

The first levels part the trie into subtrees, which tasks search on their own.
A word lies in one subtree and also visits those which the budget lets it
reach, as long as their counts follow its own in order; so each pair meets once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywatch.operators.joins import broadcast_if_small, materialize

LEVELS = 12               # letter groups
SUBTREE_WORDS = 50_000    # more levels part the trie where a subtree would have more words
BROADCAST_WORDS = 300_000  # longer lists of links are joined by a shuffle
COUNTED_WORDS = 200_000   # distinct words that a task counts before it passes them on
# Letters A to Z and U+00C0 to U+00FF, in UTF-8.
_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def word_counts(docs: DataFrame, min_letters: int = 6) -> DataFrame:
    """(word, n) of all words of the whole texts in ``text``; only A to Z are lower-cased."""
    def rows(seen: Counter) -> pd.DataFrame:
        words = [(w, n) for w, n in ((w.decode(), n) for w, n in seen.items()) if len(w) >= min_letters]
        return pd.DataFrame(words, columns=["word", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(_WORD.findall((text or "").encode().lower()))
                if len(seen) > COUNTED_WORDS:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def group_counts(word: str) -> list[int]:
    """How many letters of each group a word has; groups deal the letters out in turn."""
    counts = [0] * LEVELS
    for letter in word:
        counts[ord(letter) % LEVELS] += 1
    return counts


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, letter in enumerate(a) if letter != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _halves(word: str) -> set[tuple[str, str]]:
    """Near words agree in their first or in their last half, by the length of the shorter one."""
    return {half for size in {len(word) // 2, (len(word) - 1) // 2} for half in (("^", word[:size]), (word[-size:], "$"))}


class Trie:
    """Words by the counts of their letter groups from ``level`` on."""

    def __init__(self, level: int):
        self._level = level
        self._root: dict = {}

    def add(self, word: str, counts: list[int]) -> None:
        node = self._root
        for n in counts[self._level:]:
            node = node.setdefault(n, {})
        for half in _halves(word):
            node.setdefault(half, []).append(word)

    def near(self, word: str, counts: list[int], more: int = 1, fewer: int = 1) -> set[str]:
        """Words one edit apart that have up to ``more`` letters more and ``fewer`` letters fewer here."""
        found, halves = set(), _halves(word)
        waiting = [(self._root, self._level, more, fewer)]
        while waiting:
            node, level, more, fewer = waiting.pop()
            if level == LEVELS:
                found.update(w for half in halves for w in node.get(half, ()))
                continue
            n = counts[level]
            for change, left in ((0, (more, fewer)), (1, (more - 1, fewer)), (-1, (more, fewer - 1))):
                if min(left) >= 0 and n + change in node:
                    waiting.append((node[n + change], level + 1, *left))
        return {w for w in found if one_edit_apart(word, w)}


def _visits(counts: list[int], levels: int) -> Iterator[tuple[list[int], int, int]]:
    """(first counts, letters more, letters fewer) of all subtrees that a word searches; its own comes first."""
    own = counts[:levels]
    yield own, 1, 1
    for up in range(-1, levels):
        for down in range(-1, levels):
            there = list(own)
            if up >= 0:
                there[up] += 1
            if down >= 0:
                there[down] -= 1
            if up != down and there > own and min(there) >= 0:
                yield there, int(up < 0), int(down < 0)


def _subtree_levels(words: DataFrame) -> int:
    """The fewest levels that part the trie into subtrees of a stated size, or all levels."""
    for levels in range(2, LEVELS, 2):
        largest = words.groupBy(F.slice("counts", 1, levels)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= SUBTREE_WORDS:
            return levels
    return LEVELS


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, best) for each word of ``vocabulary`` (word, n) that has near words.

    ``best`` holds the largest n among them and its word, the first in code-point order if tied.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(counts=[group_counts(w) for w in batch["word"]])

    words = materialize(vocabulary.select("word", "n").mapInPandas(counted, "word string, n long, counts array<int>"))
    levels = _subtree_levels(words)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                yield pd.DataFrame(
                    [(",".join(map(str, there)), more, fewer, i == 0, word, n, counts)
                     for word, n, counts in zip(part["word"], part["n"], part["counts"])
                     for i, (there, more, fewer) in enumerate(_visits(counts.tolist(), levels))],
                    columns=["subtree", "more", "fewer", "lives", "word", "n", "counts"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        trie, times, found = Trie(levels), dict(zip(rows["word"], rows["n"])), {}
        for lives, more, fewer, word, counts in rows.sort_values("lives", ascending=False)[
                ["lives", "more", "fewer", "word", "counts"]].itertuples(index=False):
            counts = counts.tolist()
            for other in trie.near(word, counts, more, fewer):
                for a, b in ((word, other), (other, word)):
                    n_near, best = found.get(a, (0, (0, "")))
                    found[a] = n_near + 1, min(best, (-times[b], b))
            if lives:
                trie.add(word, counts)
        return pd.DataFrame([(w, n, -times_, b) for w, (n, (times_, b)) in found.items()],
                            columns=["word", "n_near", "best_n", "best_word"])

    visits = words.mapInPandas(visit, "subtree string, more int, fewer int, lives boolean, word string, n long, counts array<int>")
    found = visits.groupBy("subtree").applyInPandas(search, "word string, n_near long, best_n long, best_word string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best_word").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the links of ``forms`` (word, form) end. They hold no circle, and each word once.

    After k steps every word points 2^k links ahead.
    """
    ahead = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        later = broadcast_if_small(ahead.select(F.col("word").alias("root"), F.col("root").alias("_next")), BROADCAST_WORDS)
        ahead = materialize(ahead.join(later, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if ahead.where("_moved").isEmpty():
            return ahead.select("word", "root")


def group_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, rarer: int = 5) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    Takes ``text``; other columns are ignored, and null texts hold no words.
    Words of fewer than ``min_letters`` letters or ``min_count`` occurrences in
    all texts are left out. ``form`` is the most frequent near word if it occurs
    at least ``rarer`` times as often, else null. ``root`` is where forms lead.
    """
    vocabulary = materialize(word_counts(docs, min_letters).where(F.col("n") >= min_count))
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    is_form = F.col("best.n") >= rarer * F.col("n")
    near = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                   F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")))
    roots = follow(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
