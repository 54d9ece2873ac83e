"""Type-2 (versioned) history of slowly changing attributes.

Rows arrive in landing order (``fetch_id``, then ``pos``). A row opens a new
version when its attributes differ from the row before it of the same key;
the first row opens version 1. Finding "the row before" would normally need
a window over every row of a key, which puts a hot key in one task. Here
rows are cut into segments of (snapshot, position bucket): windows run per
(key, segment) for rows inside a segment, and per key over one summary row
per segment for the first row of each segment. No window partition holds
more than ``bucket_size`` rows of a key, however large its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _differs(a: str, b: str, attrs: Sequence[str]):
    cond = F.lit(False)
    for c in attrs:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def version_openings(rows: DataFrame, key: str, attrs: Sequence[str],
                     batch: str = "fetch_id", pos: str = "pos", bucket_size: int = 100_000) -> DataFrame:
    """Rows that open a version: (key, batch, pos, attrs...)."""
    rows = rows.select(key, batch, pos, *attrs).dropDuplicates([key, batch, pos])
    rows = rows.withColumn("_a", F.struct(*[F.col(c) for c in attrs])).withColumn(
        "_b", F.floor(F.col(pos) / bucket_size))
    in_segment = Window.partitionBy(key, batch, "_b").orderBy(pos)
    inner = (rows.withColumn("_prev", F.lag("_a").over(in_segment))
             .where(F.col("_prev").isNotNull() & _differs("_a", "_prev", attrs))
             .select(key, batch, pos, *attrs))
    per_segment = rows.groupBy(key, batch, "_b").agg(
        F.min_by(F.struct(F.col(pos).alias("p"), F.col("_a").alias("a")), F.col(pos)).alias("_first"),
        F.max_by(F.col("_a"), F.col(pos)).alias("_last"))
    across = Window.partitionBy(key).orderBy(batch, "_b")
    firsts = (per_segment.withColumn("_prev", F.lag("_last").over(across))
              .withColumn("_a", F.col("_first.a"))
              .where(F.col("_prev").isNull() | _differs("_a", "_prev", attrs))
              .select(key, batch, F.col("_first.p").alias(pos), *[F.col(f"_a.{c}").alias(c) for c in attrs]))
    return inner.unionByName(firsts)


def versions(openings: DataFrame, key: str, attrs: Sequence[str],
             batch: str = "fetch_id", pos: str = "pos", bucket_size: int = 100_000) -> DataFrame:
    """Number the versions of each key and close each at the next opening.

    Openings are numbered inside their (key, snapshot, position bucket)
    segment and shifted by the number of openings in the key's earlier
    segments, found over one summary row per segment; the last opening of a
    segment closes at the first opening of the next segment. So even a key
    whose attributes change on every row never lands in one task.
    """
    seg = [key, batch, "_b"]
    rows = openings.withColumn("_b", F.floor(F.col(pos) / bucket_size))
    summary = rows.groupBy(*seg).agg(F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_first_pos"))
    across = Window.partitionBy(key).orderBy(batch, "_b")
    summary = summary.select(
        *seg, F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("_before"),
        F.lead(batch).over(across).alias("_next_batch"))
    inside = Window.partitionBy(*seg).orderBy(pos)
    numbered = (rows.withColumn("_rn", F.row_number().over(inside))
                .withColumn("_next", F.lead(batch).over(inside))
                .join(summary, seg))
    nxt = F.coalesce(F.col("_next"), F.col("_next_batch"))
    return numbered.select(
        key, (F.col("_before") + F.col("_rn")).cast("int").alias("version"), *attrs,
        F.col(batch).alias("valid_from_fetch_id"), F.col(pos).alias("valid_from_pos"),
        nxt.alias("valid_to_fetch_id"), nxt.isNull().alias("is_current"))


def merge_history(stored: DataFrame, new_rows: DataFrame, key: str, attrs: Sequence[str],
                  batch: str = "fetch_id", pos: str = "pos") -> DataFrame:
    """Merge new snapshot rows into a stored history.

    Closed versions are kept as they are. The current version of each key is
    treated as a row at its opening position, so a new row opens a version
    only when it differs from it; the current version is closed when one
    does. Rows already merged (at or before the stored opening) change
    nothing.
    """
    closed = stored.where(~F.col("is_current"))
    current = stored.where(F.col("is_current")).select(
        key, *attrs, F.col("valid_from_fetch_id").alias(batch), F.col("valid_from_pos").alias(pos),
        F.col("version").alias("_base"))
    start = current.select(key, F.struct(batch, pos).alias("_from"))
    fresh = (new_rows.select(key, batch, pos, *attrs)
             .join(start, key, "left")
             .where(F.col("_from").isNull() | (F.struct(batch, pos) > F.col("_from")))
             .drop("_from"))
    tail = version_openings(current.drop("_base").unionByName(fresh), key, attrs, batch, pos)
    base = stored.groupBy(key).agg(F.max("version").alias("_top"))
    numbered = versions(tail, key, attrs, batch, pos).join(base, key, "left").withColumn(
        "version", (F.col("version") + F.coalesce(F.col("_top"), F.lit(1)) - 1).cast("int")).drop("_top")
    return closed.unionByName(numbered)
