"""Wage-sheet reports: long form, growth, ranks and ratios.

The sheet holds one row per year and sheet column (the statewide column and
each jurisdiction). It does not grow with the feeds, but nothing here relies
on that: every report is an aggregate or an equi-join on (jurisdiction,
year) or year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywatch.functions import text as tx
from countywatch.plans.warehouse import DEFAULT_RULES, Rules
from countywatch.sources.landing import wage_cells
from countywatch.sources.tables import FeedTables


def long_wages(wage_sheet: DataFrame) -> DataFrame:
    """(year, jurisdiction, wage) with wage text parsed: ' 55,389' -> 55389.

    A null wage stays null; text that is not a whole number fails the job.
    """
    return wage_sheet.select(F.col("year").cast("int").alias("year"), "jurisdiction",
                             tx.grouped_int("wage", strict=True).alias("wage"))


def yoy_growth(long: DataFrame) -> DataFrame:
    """Wage against the same jurisdiction's wage of the year before."""
    prev = long.select("jurisdiction", (F.col("year") + 1).alias("year"), F.col("wage").alias("previous_wage"))
    joined = long.join(prev, ["jurisdiction", "year"])
    growth = F.when(F.col("previous_wage") != 0, F.col("wage") / F.col("previous_wage") - 1)
    return joined.select("jurisdiction", "year", "wage", "previous_wage", growth.alias("growth"))


def rank_by_year(long: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Competition rank by wage (descending) among jurisdictions per year."""
    rows = long.where((F.col("jurisdiction") != rules.statewide_column) & F.col("wage").isNotNull())
    w = Window.partitionBy("year").orderBy(F.col("wage").desc())
    return rows.select("year", "jurisdiction", "wage", F.rank().over(w).cast("int").alias("rank"))


def ratio_to_state(long: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each jurisdiction's wage over the statewide wage of the same year."""
    state = (long.where(F.col("jurisdiction") == rules.statewide_column)
             .groupBy("year").agg(F.max("wage").alias("state_wage")))
    rows = long.where(F.col("jurisdiction") != rules.statewide_column)
    joined = rows.join(state, "year", "left")
    ratio = F.when(F.col("state_wage") != 0, F.col("wage") / F.col("state_wage"))
    return joined.select("year", "jurisdiction", "wage", "state_wage", ratio.alias("ratio"))


def state_vs_mean(long: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Published statewide wage beside the plain mean of jurisdictions."""
    is_state = F.col("jurisdiction") == rules.statewide_column
    g = long.groupBy("year").agg(
        F.max(F.when(is_state, F.col("wage"))).alias("state_wage"),
        F.avg(F.when(~is_state, F.col("wage"))).alias("county_mean"))
    return g.select("year", "state_wage", "county_mean",
                    (F.col("state_wage") - F.col("county_mean")).alias("difference"))


def landed_revisions(landed_files: DataFrame) -> DataFrame:
    """Wages of all landed wage files, with the time at which each file was written."""
    written = landed_files.select("file_id", "modified_at")
    return wage_cells(landed_files).join(written, "file_id")


def revise(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply republished wages to ``stored`` (year, jurisdiction, wage), the newest winning.

    Revisions are applied in the order of their file's time, its id and the
    line. Those without a wage or a year are skipped. Returns one row per year
    and jurisdiction:

    * ``original_wage``: the wage before all revisions
    * ``wage``: the wage after them
    * ``changes``: revisions that set another value than the one before them
    * ``last_file_id``: file of the last such revision

    Revisions are compared within each day first and then from day to day, so
    no task gets all revisions of a wage that every file repeats.
    """
    pair = ["year", "jurisdiction"]
    order = ["modified_at", "file_id", "line", "wage"]
    steps = revisions.where("wage is not null and year is not null").withColumn("day", F.to_date("modified_at"))
    steps = steps.withColumn("before", F.lag("wage").over(Window.partitionBy(*pair, "day").orderBy(*order)))
    at, changed = F.struct(*order), F.col("before") != F.col("wage")
    days = steps.groupBy(*pair, "day").agg(
        F.min_by(F.struct("wage", "file_id"), at).alias("first"), F.max_by("wage", at).alias("wage"),
        F.count_if(changed).alias("changes"), F.max_by("file_id", F.when(changed, at)).alias("last_file_id"))
    # What is stored comes before the first day.
    days = days.unionByName(stored.select(*pair, "wage"), allowMissingColumns=True)
    days = days.withColumn("before", F.lag("wage").over(Window.partitionBy(*pair).orderBy(F.col("day").asc_nulls_first())))
    opens = F.col("day").isNotNull() & ~F.col("before").eqNullSafe(F.col("first.wage"))
    file_id = F.coalesce("last_file_id", F.when(opens, F.col("first.file_id")))
    original = F.max(F.when(F.col("day").isNull(), F.col("wage")))
    return days.groupBy(*pair).agg(
        original.alias("original_wage"), F.coalesce(F.max_by("wage", "day"), original).alias("wage"),
        F.sum(F.coalesce("changes", F.lit(0)) + opens.cast("int")).alias("changes"),
        F.max_by(file_id, F.when(file_id.isNotNull(), F.col("day"))).alias("last_file_id"))


def _long(spark: SparkSession, source_dir: str) -> DataFrame:
    return long_wages(FeedTables(spark, source_dir).wage_sheet)


def wage_sheet_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per year and sheet column with the wage as an integer."""
    return _long(spark, source_dir)


def wage_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year wage change for the state and every jurisdiction."""
    return yoy_growth(_long(spark, source_dir))


def wage_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jurisdictions ranked by wage within each year."""
    return rank_by_year(_long(spark, source_dir))


def county_to_state_wage_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jurisdiction wage relative to the statewide wage of the year."""
    return ratio_to_state(_long(spark, source_dir))


def state_wage_vs_county_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statewide wage against the unweighted mean of the jurisdictions."""
    return state_vs_mean(_long(spark, source_dir))
