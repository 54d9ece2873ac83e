"""Save the records still readable in fetches that could not be landed."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countywatch.operators.joins import broadcast_if_small, materialize
from countywatch.sources.pages import typed_records, parse_pages
from countywatch.sources.tables import FeedTables

_ARRAY_START = re.compile(r"\s*\[")
_SPACE = re.compile(r"[ \t\r\n]*")
_COMMA = re.compile(r"[ \t\r\n]*,")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers stay text: only the end of each object is of interest.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant)


def leading_objects(text: str | None) -> list[str]:
    """JSON texts of the objects that stand whole at the start of an array, which may break off anywhere."""
    start = _ARRAY_START.match(text or "")
    found: list[str] = []
    while start:
        at = _SPACE.match(text, start.end()).end()
        if not text.startswith("{", at):
            break
        try:
            end = _DECODER.raw_decode(text, at)[1]
        except (ValueError, RecursionError):
            break
        found.append(text[at:end])
        start = _COMMA.match(text, end)
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def _leading_objects(bodies: pd.Series) -> pd.Series:
    return bodies.map(leading_objects)


def _action() -> Column:
    """What makes two records of a feed the same action; null for a water record without a case number."""
    air = F.struct("feed", F.col("ai").alias("a"), F.col("action_description").alias("b"), F.col("achieved_date").alias("c"))
    none = F.lit(None).cast("string")
    water = F.struct("feed", F.col("enforcement_action_no").alias("a"), none.alias("b"), none.alias("c"))
    return F.when(F.col("feed") == "air_enforcement", air).when(F.col("enforcement_action_no").isNotNull(), water)


def salvage(pages: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Records at the start of each page of the quarantined fetches, and whether a landed fetch carries their action.

    A sound page gives all its records, a truncated one those before the cut,
    and one that is no array of objects gives none. ``position`` counts from 0
    within the page.
    """
    landed = parse_pages(pages, fetch_log)
    unusable = broadcast_if_small(materialize(landed.quarantine.select("fetch_id")))
    feeds = broadcast_if_small(fetch_log.select("fetch_id", "feed"))
    rest = pages.join(unusable, "fetch_id", "left_semi").dropDuplicates(["page_id"]).join(feeds, "fetch_id")
    rows = rest.select("feed", "fetch_id", "page_id", F.posexplode(_leading_objects("body")).alias("position", "element"))
    known = landed.records.select(_action().alias("_action")).where(F.col("_action").isNotNull()).distinct()
    records = typed_records(rows)
    return records.withColumn("_action", _action()).join(known.withColumn("_known", F.lit(True)), "_action", "left").select(
        *records.columns, F.coalesce("_known", F.lit(False)).alias("known"))


def recover_quarantined_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records still readable in quarantined fetches, and which of them no landed snapshot carries."""
    t = FeedTables(spark, source_dir)
    return salvage(t.fetch_pages, t.fetch_log)
