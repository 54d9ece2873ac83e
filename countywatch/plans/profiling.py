"""Data-quality profiles of the raw feeds.

Each profile is one or two aggregations over the raw rows (exact copies
counted unless stated), so it scales with a single shuffle of small partial
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywatch.functions import text as tx
from countywatch.operators.joins import broadcast_if_small
from countywatch.operators.quality import null_counts
from countywatch.plans.warehouse import DEFAULT_RULES, Rules, jurisdictions
from countywatch.sources.tables import FeedTables


def feed_counties(tables: FeedTables) -> DataFrame:
    """(feed, county) for every row of both feeds."""
    return (tables.air_actions.select(F.lit("air").alias("feed"), "county")
            .unionByName(tables.water_actions.select(F.lit("water").alias("feed"), "county")))


def feed_rows_with_zip(tables: FeedTables) -> DataFrame:
    """(feed, county, city_state_zip) for every row of both feeds."""
    cols = ["county", "city_state_zip"]
    return (tables.air_actions.select(F.lit("air").alias("feed"), *cols)
            .unionByName(tables.water_actions.select(F.lit("water").alias("feed"), *cols)))


def name_variants(tables: FeedTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw spellings per county key, with the most common spelling."""
    rows = feed_counties(tables).where(F.col("county").isNotNull())
    per_spelling = (rows.groupBy(rules.county_key(F.col("county")).alias("county_key"), "county")
                    .agg(F.count(F.lit(1)).alias("n")))
    return per_spelling.groupBy("county_key").agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.sum("n").cast("long").alias("rows"),
        F.min_by("county", F.struct((-F.col("n")).alias("m"), F.col("county"))).alias("most_common"))


def unmatched_names(tables: FeedTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw county values whose key matches no wage-sheet jurisdiction."""
    keys = (jurisdictions(tables.wage_sheet, rules)
            .select(rules.county_key(tx.jurisdiction_name("jurisdiction", rules.county_word)).alias("k"))
            .distinct())
    per_value = (feed_counties(tables).where(F.col("county").isNotNull())
                 .groupBy("feed", "county").agg(F.count(F.lit(1)).alias("rows")))
    keyed = per_value.withColumn("k", rules.county_key(F.col("county")))
    return keyed.join(broadcast_if_small(keys), "k", "left_anti").select(
        "feed", "county", F.col("rows").cast("long"))


def zip_outcome(csz: Column) -> Column:
    """Class of a town/state/ZIP text by its shape."""
    parts = tx.split_parts(csz, ",")
    third = tx.strip(tx.part(parts, 2))
    return (F.when(csz.isNull(), "null")
            .when(F.size(parts) < 3, "short")
            .when(F.size(parts) > 3, "long")
            .when(third.rlike(r"^[0-9]{5}\z"), "plain")
            .when(third.rlike(r"^[0-9]{5}-[0-9]{4}\z"), "plus4")
            .when(F.substring_index(third, "-", 1).rlike(r"^[0-9]+(\.[0-9]+)?\z"), "numeric_other")
            .otherwise("invalid"))


def zip_outcomes(tables: FeedTables) -> DataFrame:
    rows = feed_rows_with_zip(tables)
    zip_code = tx.clean_zip(tx.part(tx.split_parts("city_state_zip", ","), 2))
    return rows.groupBy("feed", zip_outcome(F.col("city_state_zip")).alias("outcome")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(zip_code == 0).cast("long").alias("zero_zip"))


def duplicate_counts(df: DataFrame, feed: str) -> DataFrame:
    """Rows, distinct rows and exact copies per snapshot of one feed."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("fetch_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows")).select(
        F.lit(feed).alias("feed"), "fetch_id", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"))


def date_class(c: Column) -> Column:
    """Form of a date text: null, iso_timestamp, iso_date, us_date or other."""
    return (F.when(c.isNull(), "null")
            .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"), "iso_timestamp")
            .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), "iso_date")
            .when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), "us_date")
            .otherwise("other"))


def date_quality(tables: FeedTables) -> DataFrame:
    air = tables.air_actions.select(F.lit("air").alias("feed"), F.lit("achieved_date").alias("column_name"),
                                    F.col("achieved_date").alias("value"))
    water = (tables.water_actions.select("enforcement_action_issued", "case_closed")
             .unpivot([], ["enforcement_action_issued", "case_closed"], "column_name", "value")
             .select(F.lit("water").alias("feed"), "column_name", "value"))
    return (air.unionByName(water)
            .groupBy("feed", "column_name", date_class(F.col("value")).alias("class"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows")))


def county_conflicts(air: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Facilities whose rows name two or more county keys."""
    keys = (air.where(F.col("ai").isNotNull() & F.col("county").isNotNull())
            .select("ai", rules.county_key(F.col("county")).alias("k")).distinct())
    g = keys.groupBy("ai").agg(F.array_sort(F.collect_list("k")).alias("county_keys"))
    return g.select("ai", F.size("county_keys").cast("int").alias("counties"), "county_keys").where(
        F.col("counties") >= 2)


def zip_consistency(tables: FeedTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """ZIP codes that the feeds place in two or more counties."""
    rows = feed_rows_with_zip(tables).where(F.col("county").isNotNull()).select(
        tx.clean_zip(tx.part(tx.split_parts("city_state_zip", ","), 2)).alias("zip"),
        rules.county_key(F.col("county")).alias("k"))
    per_key = rows.where(F.col("zip") != 0).groupBy("zip", "k").agg(F.count(F.lit(1)).alias("n"))
    g = per_key.groupBy("zip").agg(F.count(F.lit(1)).cast("int").alias("counties"),
                                   F.sum("n").cast("long").alias("rows"))
    return g.where(F.col("counties") >= 2)


# ---------------------------------------------------------------- entry points

def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every column of the raw air feed."""
    return null_counts(FeedTables(spark, source_dir).air_actions)


def county_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw county spellings grouped under their matching key."""
    return name_variants(FeedTables(spark, source_dir))


def unmatched_county_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw county values matching no wage-sheet jurisdiction."""
    return unmatched_names(FeedTables(spark, source_dir))


def zip_cleaning_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How town/state/ZIP text breaks down and how often the ZIP becomes 0."""
    return zip_outcomes(FeedTables(spark, source_dir))


def duplicate_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicate records per landed snapshot of each feed."""
    t = FeedTables(spark, source_dir)
    return duplicate_counts(t.air_actions, "air").unionByName(duplicate_counts(t.water_actions, "water"))


def date_text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date text of each feed's date columns classed by form."""
    return date_quality(FeedTables(spark, source_dir))


def facility_county_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air facilities reported in more than one county."""
    return county_conflicts(FeedTables(spark, source_dir).air_actions)


def zip_county_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """ZIP codes placed in more than one county."""
    return zip_consistency(FeedTables(spark, source_dir))
