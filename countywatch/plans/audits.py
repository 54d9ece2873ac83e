"""Reports that explain the overview: what it counts, when it grew, and what it leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywatch.functions import text as tx
from countywatch.operators.dedup import first_per_key
from countywatch.operators.joins import broadcast_if_small
from countywatch.plans import wages
from countywatch.plans.cleaning import clean_air, clean_water
from countywatch.plans.warehouse import DEFAULT_RULES, LANDING_ORDER
from countywatch.plans.water_cases import latest_cases
from countywatch.sources.tables import FeedTables


def _records(tables: FeedTables) -> dict[str, DataFrame]:
    """Per feed: landing position, facility key, county key and report year of every record."""
    dated = {"air": (clean_air(tables.air_actions), "achieved_date"),
             "water": (clean_water(tables.water_actions), "case_closed")}
    return {feed: rows.select(*LANDING_ORDER, "ai_combined", F.col("county").isNotNull().alias("has_county"),
                              DEFAULT_RULES.county_key(F.col("county")).alias("county_key"),
                              tx.leading_year(date).alias("year"))
            for feed, (rows, date) in dated.items()}


def report_coverage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many landed records the reports count, and why the others drop out.

    Records other than a facility's first are found by subtraction, so the
    records of a large facility never meet in one task.
    """
    found = []
    for feed, rows in _records(FeedTables(spark, source_dir)).items():
        landed = rows.groupBy(*LANDING_ORDER).agg(
            F.count(F.lit(1)).alias("n"), F.first("county_key").alias("county_key"))
        repeats = landed.groupBy("county_key").agg(F.sum(F.col("n") - 1).alias("copy"), F.count(F.lit(1)).alias("later_record"))
        first = first_per_key(rows, ["ai_combined"], LANDING_ORDER, ["has_county", "county_key", "year"])
        usable = F.col("has_county") & F.col("year").isNotNull()
        kept = first.groupBy("county_key").agg(
            (-F.count(F.lit(1))).alias("later_record"), F.count_if(~F.col("has_county")).alias("no_county"),
            F.count_if(F.col("has_county") & F.col("year").isNull()).alias("no_year"), F.count_if(usable).alias("counted"))
        for part in (repeats, kept):
            names = [c for c in part.columns if c != "county_key"]
            part = part.select("county_key", *[F.col(c).cast("long") for c in names])
            found.append(part.unpivot(["county_key"], names, "outcome", "records").withColumn("feed", F.lit(feed)))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return (rows.groupBy("feed", "county_key", "outcome").agg(F.sum("records").alias("records"))
            .where("records > 0"))


def overview_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each county-year total of the overview grew from month to month."""
    tables = FeedTables(spark, source_dir)
    facts = [first_per_key(rows.where("ai_combined is not null"), ["ai_combined"], LANDING_ORDER,
                           ["fetch_id", "has_county", "county_key", "year"])
             for rows in _records(tables).values()]
    months = broadcast_if_small(tables.fetch_log.select(
        "fetch_id", F.to_date(F.date_trunc("month", "requested_at")).alias("landed_month")))
    added = (facts[0].unionByName(facts[1]).where("has_county and year is not null").join(months, "fetch_id")
             .groupBy("county_key", "year", "landed_month").agg(F.count(F.lit(1)).alias("added")))
    so_far = Window.partitionBy("county_key", "year").orderBy("landed_month")
    return added.withColumn("total", F.sum("added").over(so_far))


def enforcement_episodes(spark: SparkSession, source_dir: str, gap_days: int = 365) -> DataFrame:
    """Each facility's air actions and water cases, joined while no gap exceeds ``gap_days``."""
    t = FeedTables(spark, source_dir)
    requested = broadcast_if_small(t.fetch_log.select("fetch_id", F.to_date("requested_at").alias("day")))

    def events(rows: DataFrame, facility: str, date: str, what: str, feed: str) -> DataFrame:
        return (rows.select("fetch_id", F.col(facility).alias("ai"), tx.leading_date(date).alias("date"),
                            F.col(what).alias("what"))
                .where("ai is not null and date is not null").join(requested, "fetch_id").where("date <= day")
                .select("ai", "date", "what", F.lit(feed).alias("feed")).distinct())

    both = events(t.air_actions, "ai", "achieved_date", "action_description", "air").unionByName(
        events(t.water_actions.where("enforcement_action_no is not null"), "ai_id", "enforcement_action_issued",
               "enforcement_action_no", "water"))
    # A facility has at most one row per day here, however many actions it has.
    by_date = Window.partitionBy("ai").orderBy("date")
    days = both.select("ai", "date").distinct()
    opens = F.coalesce(F.datediff("date", F.lag("date").over(by_date)) > gap_days, F.lit(True))
    days = days.withColumn("opens", opens.cast("int")).select(
        "ai", "date", F.sum("opens").over(by_date).cast("int").alias("episode"))
    return both.join(days, ["ai", "date"]).groupBy("ai", "episode").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_if(F.col("feed") == "air").alias("air_actions"),
        F.count_distinct(F.when(F.col("feed") == "water", F.col("what"))).alias("water_cases"))


def county_year_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every air action and water case per county and year, beside the average wage."""
    t = FeedTables(spark, source_dir)
    rules = DEFAULT_RULES
    key = rules.county_key(F.col("county")).alias("county_key")

    def counted(rows: DataFrame, date: str, name: str) -> DataFrame:
        rows = rows.where(F.col("county").isNotNull()).withColumn("year", tx.leading_year(date)).where("year is not null")
        return rows.select(key, "year", F.lit(name).alias("what"))

    actions = t.air_actions.select("ai", "action_description", "achieved_date", "county").where("county is not null")
    actions = actions.withColumn("county", rules.county_key(F.col("county"))).distinct()
    cases = latest_cases(t.water_actions)
    events = (counted(actions, "achieved_date", "air_actions")
              .unionByName(counted(cases, "enforcement_action_issued", "water_issued"))
              .unionByName(counted(cases, "case_closed", "water_closed")))
    names = ("air_actions", "water_issued", "water_closed")
    counts = events.groupBy("county_key", "year").agg(*[F.count_if(F.col("what") == n).alias(n) for n in names])
    paid = (wages.wage_sheet_long(spark, source_dir).where(F.col("jurisdiction") != rules.statewide_column)
            .groupBy(rules.county_key(F.col("jurisdiction")).alias("county_key"), "year")
            .agg(F.max("wage").cast("double").alias("average_wage")))
    return counts.join(paid, ["county_key", "year"], "full").select(
        "county_key", F.col("year").cast("int"), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names],
        "average_wage")
