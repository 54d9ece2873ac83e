"""The register of regulated facilities: one current record each, from both feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywatch.plans.warehouse import DEFAULT_RULES, Rules
from countywatch.plans.water_cases import CASE, latest_cases

PROFILE = ("name", "county", "address")


def _records(rows: DataFrame, feed: str, names: dict[str, str], item: list[Column]) -> DataFrame:
    """Records of one feed under common names; of rows at one landing position the water row is the later."""
    order = F.struct("fetch_id", "pos", F.lit(feed == "water").alias("water"))
    return rows.where(F.col(names["ai"]).isNotNull()).select(
        *[F.col(source).alias(name) for name, source in names.items()],
        F.lit(feed).alias("feed"), *[c.alias(f"item{i}") for i, c in enumerate(item)], "fetch_id", order.alias("at"))


def facility_register(air: DataFrame, water: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each facility's latest known name, county and address, and its enforcement totals.

    A missing value never replaces a known one. The first grouping is by
    facility and action, so that a facility with very many records is spread
    over all tasks and the second one only sees its distinct actions.
    """
    records = _records(air, "air", {"ai": "ai", "name": "facility_name", "county": "county", "address": "addressinfo"},
                       [F.col("action_description"), F.col("achieved_date")])
    records = records.unionByName(_records(
        water, "water", {"ai": "ai_id", "name": "ai_name", "county": "county", "address": "address"},
        [F.col(CASE), F.lit(None).cast("string")]))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("at", F.col(c).alias("value")))).alias(c) for c in PROFILE]
    items = records.groupBy("ai", "feed", "item0", "item1").agg(*latest, F.max("fetch_id").alias("last_fetch_id"))
    in_air, in_water = F.col("feed") == "air", F.col("feed") == "water"
    facilities = items.groupBy("ai").agg(
        *[F.max(c)["value"].alias(c) for c in PROFILE],
        F.when(F.bool_and(in_air), "air").when(F.bool_and(in_water), "water").otherwise("both").alias("feeds"),
        F.count_if(in_air).alias("air_actions"), F.count_if(in_water & F.col("item0").isNotNull()).alias("water_cases"),
        F.max("last_fetch_id").alias("last_fetch_id"))
    still_open = (latest_cases(water).where(F.col("case_closed").isNull()).groupBy(F.col("ai_id").alias("ai"))
                  .agg(F.count(F.lit(1)).alias("open_cases")))
    return facilities.join(still_open, "ai", "left").select(
        "ai", "name", rules.county_key(F.col("county")).alias("county_key"), "address", "feeds", "air_actions",
        "water_cases", F.coalesce("open_cases", F.lit(0)).alias("open_cases"), "last_fetch_id")
