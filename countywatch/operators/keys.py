"""Surrogate keys, key lookups and insert-if-absent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countywatch.operators.joins import materialize


# Up to this many rows are numbered by one ordered window in a single task.
SINGLE_TASK_ROWS = 100_000


def number_rows(df: DataFrame, order_col: str, id_col: str, offset: Column | int = 0,
                single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Add dense ids offset+1..offset+N in ascending ``order_col`` order.

    The input is checkpointed and counted first. Up to ``single_task_rows``
    rows (a dimension of names) are numbered by one ordered window. Larger
    inputs are range-partitioned on ``order_col``, numbered inside each
    partition and shifted by the row count of all earlier partitions (a
    table of one row per partition), so no task sees more than its own
    range. ``order_col`` values must be distinct.
    """
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    df = materialize(df)
    if df.count() <= single_task_rows:
        w = Window.orderBy(F.col(order_col).asc())
        return df.withColumn(id_col, (F.row_number().over(w) + offset_col).cast("int"))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample and may differ between runs, so rows and
    # their partition numbers are stored once for both uses below.
    ranged = materialize(df.repartitionByRange(n, F.col(order_col).asc()).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = local.join(F.broadcast(starts), "_part")
    return numbered.select(*df.columns, (F.col("_start") + F.col("_rn") + offset_col).cast("int").alias(id_col))


def key_lookup(dim: DataFrame, key: Column, id_col: str, key_col: str = "_lookup_key") -> DataFrame:
    """Map each key to the largest id of the dimension rows that share it.

    Taking one id per key means a lookup never multiplies fact rows.
    """
    return (dim.select(key.alias(key_col), F.col(id_col))
            .where(F.col(key_col).isNotNull())
            .groupBy(key_col).agg(F.max(id_col).alias(id_col)))


def resolve(facts: DataFrame, fact_key: Column, lookup: DataFrame, id_col: str,
            key_col: str = "_lookup_key", required: bool = False) -> DataFrame:
    """Attach ``id_col`` from ``lookup`` by key; a miss gives null, or drops
    the row when ``required``."""
    keyed = facts.withColumn(key_col, fact_key)
    joined = keyed.join(lookup, on=key_col, how="inner" if required else "left")
    return joined.drop(key_col)


def only_new_keys(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``stored`` (insert-if-absent)."""
    kept = batch.join(stored.select(*keys), on=list(keys), how="left_anti")
    return kept.select(*batch.columns)
