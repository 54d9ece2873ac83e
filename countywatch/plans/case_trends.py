"""How water cases pile up and how long they stay open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywatch.functions import text as tx
from countywatch.operators.joins import broadcast_if_small
from countywatch.plans.warehouse import DEFAULT_RULES, Rules
from countywatch.plans.water_cases import SNAPSHOT_SPAN_END, latest_cases
from countywatch.sources.tables import FeedTables


def monthly_backlog(latest: DataFrame, until: dt.date = SNAPSHOT_SPAN_END, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cases issued, closed and open at month's end per county, without gaps until the month of ``until``.

    ``latest`` has one row per case. Cases without a usable issue date, issued
    after ``until``, or closed at no usable date or before their issue are left
    out. Cases without a county form a group of their own.
    """
    cases = latest.select(rules.county_key(F.col("county")).alias("county_key"), "case_closed",
                          tx.leading_date("enforcement_action_issued").alias("issued"),
                          tx.leading_date("case_closed").alias("closed"))
    cases = cases.where((F.col("issued") <= F.lit(until)) & (F.col("case_closed").isNull() | (F.col("closed") >= F.col("issued"))))

    def event(day: str, issued: int, closed: int):
        return F.struct(F.trunc(day, "month").alias("month"), F.lit(issued).alias("issued"), F.lit(closed).alias("closed"))

    events = cases.select("county_key", F.explode(F.array(event("issued", 1, 0), event("closed", 0, 1))).alias("e"))
    counts = (events.where(F.col("e.month") <= F.lit(until)).groupBy("county_key", F.col("e.month").alias("month"))
              .agg(F.sum("e.issued").alias("issued"), F.sum("e.closed").alias("closed")))
    # Months in which nothing happened come in as zeros, so the group without a county needs no join.
    months = F.sequence(F.min("month"), F.trunc(F.lit(until), "month"), F.expr("INTERVAL 1 MONTH"))
    quiet = counts.groupBy("county_key").agg(months.alias("months")).select(
        "county_key", F.explode("months").alias("month"), F.lit(0).alias("issued"), F.lit(0).alias("closed"))
    dense = counts.unionByName(quiet).groupBy("county_key", "month").agg(
        F.sum("issued").alias("issued"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("county_key").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return dense.withColumn("open_at_end", F.sum(F.col("issued") - F.col("closed")).over(so_far))


def survival(latest: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Share of cases still open after each number of days, per program (Kaplan-Meier estimate).

    Open cases count for as long as they were followed: until the request of
    the snapshot that last carried them. Cases with dates that contradict each
    other or that request are left out. There is one row per number of days
    after which a case closed.
    """
    requests = broadcast_if_small(fetch_log.select(F.col("fetch_id").alias("last_fetch_id"), F.to_date("requested_at").alias("seen")))
    cases = latest.join(requests, "last_fetch_id").select(
        "program", "case_closed", "seen", tx.leading_date("enforcement_action_issued").alias("issued"),
        tx.leading_date("case_closed").alias("closed"))
    cases = cases.where((F.col("issued") <= F.col("seen"))
                        & (F.col("case_closed").isNull() | F.col("closed").between(F.col("issued"), F.col("seen"))))
    per_day = cases.groupBy("program", F.datediff(F.coalesce("closed", "seen"), "issued").alias("days")).agg(
        F.count(F.lit(1)).alias("followed"), F.count("closed").alias("closed"))
    # One row per program and day is left, however many cases there are.
    by_days = Window.partitionBy("program").orderBy("days")
    longer = by_days.rowsBetween(0, Window.unboundedFollowing)
    at_risk = per_day.withColumn("at_risk", F.sum("followed").over(longer)).where("closed > 0")
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("program", "days", "at_risk", "closed", share.alias("share_open"))


# ---------------------------------------------------------------- entry points

def water_case_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water cases issued, closed and open at month's end, per county and month."""
    return monthly_backlog(latest_cases(FeedTables(spark, source_dir).water_actions))


def water_case_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of water cases still open after any number of days, per program."""
    t = FeedTables(spark, source_dir)
    return survival(latest_cases(t.water_actions), t.fetch_log)
