"""Keep one row per key, chosen by an explicit order.

A DataFrame has no row order, so "first" always names its order columns
(for the feeds: landing order, ``fetch_id`` then ``pos``). The choice is made
by a ``min_by``/``max_by`` aggregate rather than a ranking window: the
aggregate runs a partial step in every map task before the shuffle, so a hot
key that holds a third of all rows still sends one row per task, where a
window would sort all of that key's rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] | None,
          latest: bool) -> DataFrame:
    keys = list(keys)
    values = [c for c in (values if values is not None else df.columns) if c not in keys]
    chooser = F.max_by if latest else F.min_by
    payload = F.struct(*[F.col(c) for c in values]) if values else F.struct(F.lit(True).alias("_"))
    picked = df.groupBy(*keys).agg(chooser(payload, F.struct(*[F.col(c) for c in order])).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    ``values`` names the columns to keep besides the keys (all by default;
    list the order columns too if they are wanted in the output).
    """
    return _pick(df, keys, order, values, latest=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple."""
    return _pick(df, keys, order, values, latest=True)
