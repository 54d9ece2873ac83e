"""Reshaping steps for ``DataFrame.transform``: wide sheets to long, split
and combined text columns, and column picking by rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywatch.functions import text as tx


def value_columns(df: DataFrame, after: str | None = None, containing: str | None = None,
                  drop_last: bool = False) -> list[str]:
    """Names of the value columns of a wide sheet.

    ``after`` keeps the columns that follow an anchor column; ``containing``
    keeps names that contain a text; ``drop_last`` leaves out the last one.
    Names are returned as they are (quote them with backticks in
    expressions, since they may hold dots or quotes).
    """
    cols = list(df.columns)
    if after is not None:
        cols = cols[cols.index(after) + 1:]
    if containing is not None:
        cols = [c for c in cols if containing in c]
    return cols[:-1] if drop_last and cols else cols


def unpivot_wide(df: DataFrame, ids: list[str], values: list[str], name: str, value: str) -> DataFrame:
    """Wide to long: one row per id row and value column, nulls kept."""
    quoted = [F.col(f"`{c}`") for c in values]
    return df.unpivot([F.col(f"`{c}`") for c in ids], quoted, name, value)


def split_column(df: DataFrame, column: str, delimiter: str, width: int | None = None) -> DataFrame:
    """Split ``column`` into ``<column>_1..N``; N is the widest value unless given.

    Short values get nulls, parts are not trimmed and the source column is
    dropped. Finding N takes one aggregate pass over the data.
    """
    parts = tx.split_parts(column, delimiter)
    if width is None:
        width = max(int(df.agg(F.max(F.size(parts))).first()[0] or 1), 1)
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, *[tx.part(parts, i).alias(f"{column}_{i + 1}") for i in range(width)])


def name_split_parts(df: DataFrame, base: str, sep: str = "_") -> DataFrame:
    """Rename ``<base>_1, <base>_2, ...`` after the tokens of ``base``:
    ``city_state_zip_1`` becomes ``city``; extra parts keep their number."""
    tokens = base.split(sep)
    renames = {f"{base}_{i + 1}": t for i, t in enumerate(tokens) if f"{base}_{i + 1}" in df.columns}
    return df.withColumnsRenamed(renames)


def combine_columns(df: DataFrame, first: str, second: str, new: str, separator: str = " ") -> DataFrame:
    """Join two columns as text with a separator and drop both; a missing
    part is written as 'nan', so the result is never null."""
    combined = tx.facility_key(first, second, separator)
    out = df.withColumn("_combined", combined).drop(first, second)
    return out.withColumnRenamed("_combined", new)
