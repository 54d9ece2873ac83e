"""Report queries over the warehouse tables.

These answer what the report endpoints answer: the county list, wages,
enforcement counts per county and year, and the flagship overview that sets
counts beside average wages. Filters are applied to the inputs of the full
outer join (Spark does not push a filter through the join's merged keys),
and counts are aggregated per county id before the names are attached.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywatch.functions import text as tx
from countywatch.operators.joins import broadcast_if_small
from countywatch.plans.warehouse import (FACT_TABLES, ORIGINAL_RULES, Rules, Warehouse, WarehouseFrames,
                                         build_frames)
from countywatch.sources.tables import FeedTables

MAX_LIMIT = 10_000


# ---------------------------------------------------------------- arguments

def check_limit(limit: int | None) -> None:
    if limit is not None and not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, got {limit}")


def check_year(year: int | None) -> None:
    if year is not None and not 1900 <= year <= 2100:
        raise ValueError(f"year must be between 1900 and 2100, got {year}")


def contains_pattern(text: str) -> str:
    """ILIKE pattern for 'contains ``text``'; '%' and '_' stay wildcards.

    A backslash before an ordinary character only escapes that character,
    so it is dropped (Spark rejects such escapes).
    """
    return "%" + re.sub(r"\\(.?)", lambda m: m[0] if m[1] and m[1] in "%_\\" else m[1], text, flags=re.DOTALL) + "%"


def where_county_year(df: DataFrame, county: str | None, year: int | None,
                      county_col: str = "county") -> DataFrame:
    """AND the supplied filters; None or '' means no filter."""
    check_year(year)
    if county:
        df = df.where(F.col(county_col).ilike(contains_pattern(county)))
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    return df


def page(df: DataFrame, order: list[str], limit: int | None) -> DataFrame:
    """Ascending sort with nulls last, then the first ``limit`` rows."""
    check_limit(limit)
    if limit is None:
        return df
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(limit)


# ---------------------------------------------------------------- building blocks

def county_names(counties: DataFrame) -> DataFrame:
    return broadcast_if_small(counties.select("county_id", F.col("county_name").alias("county")))


def enforcement_facts(frames: WarehouseFrames) -> DataFrame:
    """(county_id, year, source) of every fact: air dated by achieved_date,
    water by case_closed (open cases have no year)."""
    air = frames.air.select("county_id", tx.leading_year("achieved_date").alias("year"),
                            F.lit("air").alias("source"))
    water = frames.water.select("county_id", tx.leading_year("case_closed").alias("year"),
                                F.lit("water").alias("source"))
    return air.unionByName(water)


def enforcement_counts(frames: WarehouseFrames, source: str | None = None,
                       names: DataFrame | None = None) -> DataFrame:
    """(county, year, total_enforcements, source) over facts with a county
    and a year; source is the smaller label present ('air' when both)."""
    facts = enforcement_facts(frames).where(F.col("county_id").isNotNull() & F.col("year").isNotNull())
    if source is not None:
        facts = facts.where(F.col("source") == F.lit(source.lower()))
    per_id = facts.groupBy("county_id", "year").agg(
        F.count(F.lit(1)).cast("int").alias("total_enforcements"), F.min("source").alias("source"))
    names = names if names is not None else county_names(frames.counties)
    return per_id.join(names, "county_id").select("county", "year", "total_enforcements", "source")


def county_wage_rows(frames: WarehouseFrames, names: DataFrame | None = None) -> DataFrame:
    """(county, year, wage) with the county's display name; null name if absent."""
    names = names if names is not None else county_names(frames.counties)
    return (frames.county_wages.join(names, "county_id", "left")
            .select("county", "year", F.col("wage_for_county").cast("double").alias("wage")))


def overview_rows(frames: WarehouseFrames, county: str | None = None, year: int | None = None,
                  totals: DataFrame | None = None) -> DataFrame:
    """The overview: counts and wages full-outer-joined on county and year.

    ``totals`` (county_id, year, facts) saves counting the facts of ``frames``.
    """
    names = county_names(frames.counties)
    if totals is None:
        counts = enforcement_counts(frames, names=names).select("county", "year", "total_enforcements")
    else:
        counts = totals.groupBy("county_id", "year").agg(F.sum("facts").alias("total_enforcements")).join(
            names, "county_id").select("county", "year", "total_enforcements")
    wages = county_wage_rows(frames, names).where(F.col("county").isNotNull())
    counts = where_county_year(counts, county, year)
    wages = where_county_year(wages, county, year)
    joined = wages.join(counts, ["county", "year"], "full")
    return joined.select(
        "county", F.col("year").cast("int"),
        F.coalesce(F.col("total_enforcements"), F.lit(0)).cast("int").alias("total_enforcements"),
        F.col("wage").cast("double").alias("average_wage"))


# ---------------------------------------------------------------- endpoints over frames

def list_counties_from(frames: WarehouseFrames, name: str | None = None, limit: int | None = None) -> DataFrame:
    df = frames.counties.select("county_id", "county_name", "state")
    if name:
        df = df.where(F.col("county_name").ilike(contains_pattern(name)))
    return page(df, ["county_name"], limit)


def list_wages_from(frames: WarehouseFrames, county: str | None = None, year: int | None = None,
                    limit: int | None = None) -> DataFrame:
    rows = county_wage_rows(frames).withColumnRenamed("wage", "wage_for_county")
    rows = where_county_year(rows, county, year)
    return page(rows.select("county", F.col("year").cast("int"), "wage_for_county"), ["county", "year"], limit)


def enforcement_summary_from(frames: WarehouseFrames, county: str | None = None, year: int | None = None,
                             source: str | None = None, limit: int | None = None) -> DataFrame:
    check_year(year)
    counts = enforcement_counts(frames, source=source)
    counts = where_county_year(counts, county, year)
    return page(counts, ["county", "year"], limit)


def overview_page_from(frames: WarehouseFrames, county: str | None = None, year: int | None = None,
                       limit: int | None = 1000) -> DataFrame:
    return page(overview_rows(frames, county, year), ["county", "year"], limit)


def envelope(items: DataFrame) -> DataFrame:
    """One record: the page's rows as an ordered array, and their count."""
    item = F.struct("county", "year", "total_enforcements", "average_wage")
    return items.agg(F.sort_array(F.collect_list(item)).alias("items")).select(
        "items", F.size("items").cast("int").alias("count"))


# ---------------------------------------------------------------- stored report

FACT_DATES = {"air": "achieved_date", "water": "case_closed"}


def fact_totals(tables: Warehouse, released: Warehouse | None) -> DataFrame:
    """(source, county_id, year, facts): how many stored facts each county has per year.

    The totals of the last release are corrected by the facts that came and
    went since, so only the folders that differ are read. County ids are those
    that the facts were stored with.
    """
    if released is not None and not released.exists("fact_totals"):
        released = None
    parts = []
    for source, date in FACT_DATES.items():
        now = tables.fact_places(source)
        before = released.fact_places(source) if released else set()
        if now & before:
            parts.append(released.read("fact_totals").where(F.col("source") == source))
        else:  # nothing is left of them
            before = set()
        for places, sign in ((now - before, 1), (before - now, -1)):
            if places:
                year = tx.leading_year(date)
                parts.append(tables.facts_at(source, places).where(F.col("county_id").isNotNull() & year.isNotNull())
                             .groupBy(F.lit(source).alias("source"), "county_id", year.alias("year"))
                             .agg((F.count(F.lit(1)) * sign).alias("facts")))
    return (reduce(DataFrame.unionByName, parts).groupBy("source", "county_id", "year")
            .agg(F.sum("facts").alias("facts")).where("facts != 0"))


def materialize_report(warehouse: Warehouse) -> DataFrame:
    """Replace all of the stored overview, check it, and release it with the tables that it was made from."""
    tables = warehouse.as_of_now()
    warehouse.replace("fact_totals", fact_totals(tables, warehouse.released()))
    # The facts themselves are not read again.
    frames = WarehouseFrames(*map(tables.read, ("counties", "state_wages")), tables.with_current_ids("county_wages"),
                             *map(tables.read, FACT_TABLES), rules=warehouse.rules)
    warehouse.replace("overview", overview_rows(frames, totals=warehouse.with_current_ids("fact_totals")))
    report = warehouse.read("overview")
    check_report(report)
    written = warehouse.as_of_now().versions
    tables.versions.update({name: written[name] for name in ("fact_totals", "overview")})
    warehouse.publish(tables)
    return report


def overview_with_fallback(warehouse: Warehouse, county: str | None = None, year: int | None = None) -> DataFrame:
    """From the stored report when it exists, else from the base tables, both as last released.

    Only a missing report triggers the fallback; the filters act the same
    on both paths. No staleness check is made.
    """
    warehouse = warehouse.released() or warehouse
    if warehouse.exists("overview"):
        return where_county_year(warehouse.read("overview"), county, year)
    return overview_rows(warehouse.frames(), county, year)


def check_report(report: DataFrame) -> None:
    """Raise when the report has a null key or count, or repeats a key."""
    r = report.agg(
        F.count_if(F.col("county").isNull() | F.col("year").isNull()
                   | F.col("total_enforcements").isNull()).alias("nulls"),
        (F.count(F.lit(1)) - F.count_distinct("county", "year")).alias("repeats")).first()
    if r["nulls"] or r["repeats"]:
        raise ValueError(f"overview report check failed: {r['nulls']} null keys, {r['repeats']} repeated keys")


def refresh(spark: SparkSession, tables: FeedTables, warehouse: Warehouse) -> DataFrame:
    """Load everything, rebuild and check the stored report, release both, read the report back."""
    warehouse.load(tables)
    return materialize_report(warehouse)


# ---------------------------------------------------------------- derived reports

def county_year_grid(frames: WarehouseFrames, wage_sheet: DataFrame) -> DataFrame:
    """Every county with a wage × every year of the wage sheet's span."""
    ov = overview_rows(frames)
    years = wage_sheet.select(F.col("year").cast("int").alias("y"))
    lo, hi = years.agg(F.min("y")).scalar(), years.agg(F.max("y")).scalar()
    counties = ov.where(F.col("average_wage").isNotNull()).select("county").distinct()
    grid = counties.select("county", F.explode(F.sequence(lo, hi)).alias("year"))
    return grid.join(ov, ["county", "year"], "left").select(
        "county", F.col("year").cast("int"),
        F.coalesce("total_enforcements", F.lit(0)).cast("int").alias("total_enforcements"),
        "average_wage")


def share_of_actions(frames: WarehouseFrames) -> DataFrame:
    """Each county's share of the year's facts (shares of a year add to 1)."""
    counts = enforcement_counts(frames).select("county", "year", "total_enforcements")
    per_year = Window.partitionBy("year")
    return counts.withColumn(
        "share", F.col("total_enforcements") / F.sum("total_enforcements").over(per_year))


def wage_count_correlation(frames: WarehouseFrames) -> DataFrame:
    """Per year, Pearson correlation across counties of wage and fact count."""
    ov = overview_rows(frames).where(F.col("average_wage").isNotNull())
    n = F.col("total_enforcements").cast("double")
    # Pearson r from population moments; corr() itself divides by zero
    # (an error under ANSI mode) when a variable is constant.
    g = ov.groupBy("year").agg(
        F.count(F.lit(1)).cast("int").alias("counties"),
        F.covar_pop("average_wage", n).alias("cov"),
        F.var_pop("average_wage").alias("vw"),
        F.var_pop(n).alias("vc"))
    ok = (F.col("counties") >= 3) & (F.col("vw") > 0) & (F.col("vc") > 0)
    r = F.try_divide(F.col("cov"), F.sqrt(F.col("vw")) * F.sqrt(F.col("vc")))
    return g.select("year", "counties", F.when(ok, r).alias("correlation"))


def action_forecast(frames: WarehouseFrames, fetch_log: DataFrame, first_year: int = 1900) -> DataFrame:
    """Fact count per county for the year after the last fetched one, from a least-squares trend.

    The year of the latest successful fetch is still running, so the history
    ends with the year before it; later years are typing errors, as are
    those before ``first_year``. Yearly counts are completed with zeros from
    each county's first year on; the forecast is the fitted line's value,
    floored at 0. With a single year of history it is that year's count.
    """
    fetched = fetch_log.where(F.col("status") == 200).agg(F.max(F.year("requested_at"))).scalar()
    latest = fetched - 1
    counts = (enforcement_counts(frames).select("county", "year", "total_enforcements")
              .where(F.col("year").between(F.lit(first_year), latest)))
    spans = counts.groupBy("county").agg(F.min("year").alias("first"))
    grid = spans.select("county", F.explode(F.sequence("first", latest)).alias("year"))
    filled = grid.join(counts, ["county", "year"], "left").withColumn(
        "n", F.coalesce(F.col("total_enforcements"), F.lit(0)).cast("double"))
    fit = filled.groupBy("county").agg(
        F.count(F.lit(1)).cast("int").alias("history_years"),
        F.regr_slope("n", F.col("year").cast("double")).alias("slope"),
        F.regr_intercept("n", F.col("year").cast("double")).alias("intercept"),
        F.avg("n").alias("mean"),
        F.max_by("n", "year").alias("last_count"))
    target = latest + F.lit(2)
    trend = F.col("intercept") + F.col("slope") * target
    return fit.select(
        "county", target.cast("int").alias("forecast_year"),
        F.greatest(F.coalesce(trend, F.col("mean")), F.lit(0.0)).alias("forecast"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("trend_per_year"),
        "history_years", F.col("last_count").cast("long").alias("last_count"))


# ---------------------------------------------------------------- entry points

# Fact columns the reports read.
REPORT_AIR_COLUMNS = ["ai_combined", "county_id", "achieved_date"]
REPORT_WATER_COLUMNS = ["ai_combined", "county_id", "case_closed"]


def _frames(spark: SparkSession, source_dir: str, rules: Rules | None = None) -> WarehouseFrames:
    return build_frames(FeedTables(spark, source_dir), rules or Rules(),
                        REPORT_AIR_COLUMNS, REPORT_WATER_COLUMNS)


def list_counties(spark: SparkSession, source_dir: str, name: str | None = None,
                  limit: int | None = None) -> DataFrame:
    """The county dimension: ids, names and state flag."""
    return list_counties_from(_frames(spark, source_dir), name, limit)


def list_wages(spark: SparkSession, source_dir: str, county: str | None = None, year: int | None = None,
               limit: int | None = None) -> DataFrame:
    """Average wage per county and year with the county's display name."""
    return list_wages_from(_frames(spark, source_dir), county, year, limit)


def enforcement_summary(spark: SparkSession, source_dir: str, county: str | None = None,
                        year: int | None = None, source: str | None = None,
                        limit: int | None = None) -> DataFrame:
    """Facts per county and year, labelled with their source feed."""
    return enforcement_summary_from(_frames(spark, source_dir), county, year, source, limit)


def enforcement_summary_water_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts per county and year of the water feed only (argument in any case)."""
    return enforcement_summary(spark, source_dir, source="WATER")


def overview(spark: SparkSession, source_dir: str, county: str | None = None,
             year: int | None = None) -> DataFrame:
    """The whole overview report: counts beside wages per county and year."""
    return overview_rows(_frames(spark, source_dir), county, year)


def overview_page(spark: SparkSession, source_dir: str, county: str | None = "har",
                  year: int | None = None, limit: int = 1000) -> DataFrame:
    """One filtered, ordered and limited page of the overview.

    The defaults give the sample page published with the report: counties
    whose name contains 'har', first 1000 rows. Pass ``county=None`` for no
    filter.
    """
    return overview_page_from(_frames(spark, source_dir), county, year, limit)


def overview_envelope(spark: SparkSession, source_dir: str, limit: int = 1000) -> DataFrame:
    """The first ``limit`` overview rows as one record with their count."""
    return envelope(overview_page_from(_frames(spark, source_dir), None, None, limit))


def overview_original_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The overview under the original matching rules ('city' removed from
    keys too, last sheet column skipped, wage amount as county wage key)."""
    return overview_rows(_frames(spark, source_dir, ORIGINAL_RULES))


def county_year_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete county × year grid of wages and counts, zeros filled in."""
    return county_year_grid(_frames(spark, source_dir), FeedTables(spark, source_dir).wage_sheet)


def county_share_of_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each county's share of all facts in each year."""
    return share_of_actions(_frames(spark, source_dir))


def wage_enforcement_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, correlation across counties of wage and number of facts."""
    return wage_count_correlation(_frames(spark, source_dir))


def county_action_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next year's fact count per county from its yearly trend."""
    return action_forecast(_frames(spark, source_dir), FeedTables(spark, source_dir).fetch_log)
