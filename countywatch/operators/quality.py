"""Data-quality profiles computed in one pass over a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column, in one aggregation.

    Floating-point NaN counts as missing too. For a struct column only a
    null object counts, not an object whose fields are null.
    """
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).cast("long").alias(field.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], [f"`{f.name}`" for f in df.schema.fields], "column_name", "null_count")
