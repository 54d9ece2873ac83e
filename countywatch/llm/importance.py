"""Draw documents so that together they resemble a target text collection.

Words and word pairs are hashed to a fixed number of buckets. A bucket's gain
is the logarithm of how much more frequent it is in the target than in the
corpus, and a document's weight is the mean gain of its features, looked up in
one array. Adding random noise of the right shape to every weight and keeping
the highest sums draws documents without replacement in proportion to their
weights.

The scores are stored, never sorted as a whole. The lowest score drawn is found
by bisection: jobs count exactly how many documents reach a threshold. Ties are
cut by doc_id in the same way. Only drawn documents are ordered, in ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countywatch.operators.joins import materialize

BUCKETS = 10_000
COUNTED_AT_ONCE = 15   # thresholds that one job counts; 15 of them save three more jobs
# A to Z become a to z; digits, letters and everything beyond ASCII stay; the rest parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def feature_buckets(text: str | None, run: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each run of 1 to ``run`` consecutive words, repeats included."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    if not words:
        return 0, np.empty(0, np.int64)
    sums = [*map(crc32, words)]
    found = [np.array(sums, np.int64)]
    following = (b" " + b"\0 ".join(words)).split(b"\0")
    for k in range(1, min(run, len(words))):
        # The checksum of a run goes on from that of the run without its last word.
        sums = [*map(crc32, following[k:], sums)]
        found.append(np.array(sums, np.int64))
    return len(words), np.concatenate(found) % buckets


def bucket_counts(docs: DataFrame, run: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text, run, buckets)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, smoothed by one."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def score_documents(docs: DataFrame, gain: np.ndarray, run: int = 2, seed: int = 7) -> DataFrame:
    """doc_id, n_words, n_features, weight, score of each row.

    The noise in ``score`` depends on the seed and the doc_id only. Texts without words weigh 0.
    """
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, found = feature_buckets(text, run, len(gain))
                rows.append((n_words, len(found), int(gain[found].sum()) // max(len(found), 1)))
            weighed = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
            yield weighed.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        weigh, "n_words long, n_features long, weight long, doc_id long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    return weighed.select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score"))


def threshold(rows: DataFrame, value: Column, wanted: int) -> int:
    """The largest integer that at least ``wanted`` of the rows reach; 0 < wanted <= rows."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    high += 1
    while high - low > 1:
        parts = min(COUNTED_AT_ONCE + 1, high - low)
        tried = [low + (high - low) * k // parts for k in range(1, parts)]
        for at, reached in zip(tried, rows.agg(*[F.count_if(value >= F.lit(at)) for at in tried]).first()):
            if reached < wanted:
                high = at
                break
            low = at
    return low


def highest(rows: DataFrame, wanted: int, order: list[Column]) -> Column:
    """Condition that holds for exactly the first ``wanted`` rows by descending ``order``, whose last column is unique."""
    chosen, tied = F.lit(False), F.lit(True)
    for value in order:
        if wanted <= 0:
            break
        cut = F.lit(threshold(rows, value, wanted))
        chosen = chosen | (tied & (value > cut))
        tied = tied & (value == cut)
        wanted -= rows.where(value > cut).count()
        rows = rows.where(value == cut)
    return chosen | tied if wanted > 0 else chosen


def draw(scored: DataFrame, percent: int = 25, min_words: int = 20) -> DataFrame:
    """Add ``rank`` (1, 2, 3...) to the drawn rows of ``scored``; it is null for the others.

    Of the documents with at least ``min_words`` words, ``percent`` per cent are
    drawn, those with the highest scores. Ties go to the smaller doc_id, and
    rows without one come last. Of repeated rows any may be drawn.
    """
    # Once stored, the row numbers stay as they are.
    scored = materialize(scored.withColumn("_row", F.monotonically_increasing_id()))
    long_enough = F.col("n_words") >= min_words
    pool = scored.where(long_enough)
    order = [F.col("score"), F.coalesce(F.bitwise_not("doc_id"), F.lit(-2**63)), F.bitwise_not("_row")]
    drawn = long_enough & highest(pool, percent * pool.count() // 100, order)
    falling = [c.desc() for c in order]
    # The upper part of this number is the partition, the lower 33 bits the place in it.
    placed = materialize(scored.where(drawn).repartitionByRange(*falling).sortWithinPartitions(*falling)
                         .withColumn("_place", F.monotonically_increasing_id()))
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit(2**33 - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("rank", F.col("_start") + place + 1)
    columns = [c for c in scored.columns if c != "_row"]
    return ranked.select(*columns, "rank").unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, run: int = 2,
             buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_features, weight, score, rank.

    ``docs`` has doc_id and text, ``target`` has text; other columns are
    ignored. Null texts have no words. Where either table is empty or has no
    words, counts of zero take its place.
    """
    gain = gains(bucket_counts(docs, run, buckets), bucket_counts(target, run, buckets))
    return draw(score_documents(docs, gain, run, seed), percent, min_words)
