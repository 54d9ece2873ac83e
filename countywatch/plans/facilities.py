"""Facility-level reports over the raw air feed (and the water feed).

An *action* is a distinct combination of facility and action fields, so
exact copies and repeats carried by later snapshots count once. Distinct
rows are found with a hash aggregate on the full combination (spreading a
busy facility's actions over all tasks) before any per-facility aggregate,
which then runs with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywatch.functions import text as tx
from countywatch.operators.graph import connected_components, star_edges, with_component_size
from countywatch.operators.history import version_openings, versions
from countywatch.operators.joins import broadcast_if_small, materialize
from countywatch.plans.warehouse import DEFAULT_RULES, Rules
from countywatch.sources.tables import FeedTables


def year_in_range(c: Column, lo: int = 1900, hi: int = 2100) -> Column:
    y = tx.leading_year(c)
    return F.when(y.between(lo, hi), y)


def actions_per_key(air: DataFrame) -> DataFrame:
    """Distinct actions per ai_combined with the span of years they cover."""
    acts = air.select(tx.facility_key("ai", "facility_name").alias("ai_combined"),
                      "action_description", "achieved_date").distinct()
    return acts.groupBy("ai_combined").agg(
        F.count(F.lit(1)).cast("long").alias("actions"),
        F.min(tx.leading_year("achieved_date")).alias("first_year"),
        F.max(tx.leading_year("achieved_date")).alias("last_year"))


def county_actions(air: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (ai, action_description, achieved_date, county_key) with a county."""
    return (air.where(F.col("county").isNotNull())
            .select("ai", "action_description", "achieved_date",
                    rules.county_key(F.col("county")).alias("county_key"))
            .distinct())


def top_per_county(air: DataFrame, k: int = 5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Top ``k`` facilities by distinct actions in each county key.

    ``row_number() <= k`` lets Spark cut every group to k rows inside each
    map task before the shuffle (window group limit).
    """
    acts = county_actions(air.where(F.col("ai").isNotNull()), rules)
    per_fac = acts.groupBy("county_key", "ai").agg(F.count(F.lit(1)).cast("long").alias("actions"))
    w = Window.partitionBy("county_key").orderBy(F.col("actions").desc(), F.col("ai").asc())
    ranked = per_fac.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("county_key", "rank", "ai", "actions")


def repeat_offenders(air: DataFrame, min_years: int = 3) -> DataFrame:
    """Facilities with actions in at least ``min_years`` distinct years."""
    acts = (air.where(F.col("ai").isNotNull())
            .select("ai", "action_description", "achieved_date", year_in_range(F.col("achieved_date")).alias("y"))
            .where(F.col("y").isNotNull()).distinct())
    g = acts.groupBy("ai").agg(
        F.count_distinct("y").cast("int").alias("years"),
        F.count(F.lit(1)).cast("long").alias("actions"),
        F.min("y").alias("first_year"), F.max("y").alias("last_year"))
    return g.where(F.col("years") >= min_years)


def by_code_year(air: DataFrame) -> DataFrame:
    acts = air.select("ai", "facility_name", "action_description", "achieved_date").distinct()
    return acts.groupBy(tx.action_code("action_description").alias("code"),
                        tx.leading_year("achieved_date").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("actions"))


def code_share(air: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each county's distinct air actions per action code, and the code's
    share of the county's actions."""
    acts = (air.where(F.col("county").isNotNull())
            .select("ai", "facility_name", "action_description", "achieved_date",
                    rules.county_key(F.col("county")).alias("county_key")).distinct())
    per_code = acts.groupBy("county_key", tx.action_code("action_description").alias("code")).agg(
        F.count(F.lit(1)).cast("long").alias("actions"))
    totals = per_code.groupBy("county_key").agg(F.sum("actions").alias("_total"))
    return per_code.join(totals, "county_key").select(
        "county_key", "code", "actions", (F.col("actions") / F.col("_total")).alias("share"))


def monthly_counts(air: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    acts = county_actions(air, rules).withColumn("d", tx.leading_date("achieved_date")).where(
        F.col("d").isNotNull())
    return acts.groupBy("county_key", F.trunc("d", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("actions"))


def rolling_counts(air: DataFrame, months: int = 12, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trailing ``months``-month sums per county over its dense month range."""
    monthly = monthly_counts(air, rules)
    spans = monthly.groupBy("county_key").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    grid = spans.select("county_key", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    dense = grid.join(monthly, ["county_key", "month"], "left").withColumn(
        "actions", F.coalesce("actions", F.lit(0)).cast("long"))
    w = Window.partitionBy("county_key").orderBy("month").rowsBetween(-(months - 1), 0)
    return dense.select("county_key", "month", "actions", F.sum("actions").over(w).cast("long").alias("trailing_12"))


def first_last(air: DataFrame) -> DataFrame:
    rows = air.where(F.col("ai").isNotNull())
    d = tx.leading_date("achieved_date")
    return rows.groupBy("ai").agg(
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.min("fetch_id").alias("first_fetch_id"),
        F.count_distinct("facility_name").cast("int").alias("names"),
        F.count(F.lit(1)).cast("long").alias("rows"))


def in_both_feeds(air: DataFrame, water: DataFrame) -> DataFrame:
    air_acts = (air.where(F.col("ai").isNotNull()).select("ai", "action_description", "achieved_date")
                .distinct().groupBy("ai").agg(F.count(F.lit(1)).cast("long").alias("air_actions")))
    water_ids = water.where(F.col("ai_id").isNotNull()).select(F.col("ai_id").alias("ai"), CASE_COL)
    water_cases = water_ids.groupBy("ai").agg(F.count_distinct(CASE_COL).cast("long").alias("water_cases"))
    return air_acts.join(water_cases, "ai")


CASE_COL = "enforcement_action_no"


def document_ids(air: DataFrame) -> DataFrame:
    url = F.col("documents.url")
    rows = air.where(url.isNotNull() & url.rlike("ID=[0-9]+")).select(
        F.regexp_extract(url, "ID=([0-9]+)", 1).try_cast("long").alias("doc_id"), "ai", "fetch_id", "pos")
    return rows.groupBy("doc_id").agg(
        F.min_by("ai", F.struct("fetch_id", "pos")).alias("ai"),
        F.count(F.lit(1)).cast("long").alias("rows"))


def approx_facilities(air: DataFrame, rsd: float = 0.01, exact_below: int = 1000,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct facilities per county key from a HyperLogLog++ sketch.

    With ``rsd=0.01`` a 5% error is five standard errors. Keys whose
    estimate is under ``exact_below`` are recounted exactly (a small
    distinct over only their rows), so small counts carry no error.
    """
    rows = air.where(F.col("ai").isNotNull() & F.col("county").isNotNull()).select(
        rules.county_key(F.col("county")).alias("county_key"), "ai")
    est = materialize(rows.groupBy("county_key").agg(
        F.approx_count_distinct("ai", rsd).cast("double").alias("estimated_facilities")))
    small = broadcast_if_small(est.where(F.col("estimated_facilities") < exact_below).select("county_key"))
    exact = (rows.join(small, "county_key").distinct().groupBy("county_key")
             .agg(F.count(F.lit(1)).cast("double").alias("exact")))
    return est.join(exact, "county_key", "left").select(
        "county_key", F.coalesce("exact", "estimated_facilities").alias("estimated_facilities"))


HISTORY_ATTRS = ["facility_name", "county_key", "addressinfo"]


def history_rows(air: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return air.where(F.col("ai").isNotNull()).select(
        "ai", "fetch_id", "pos", "facility_name", rules.county_key(F.col("county")).alias("county_key"),
        "addressinfo")


def facility_versions(air: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Type-2 history of facility name, county key and address."""
    opened = version_openings(history_rows(air, rules), "ai", HISTORY_ATTRS)
    return versions(opened, "ai", HISTORY_ATTRS)


def site_groups(air: DataFrame) -> DataFrame:
    """Facilities linked through shared sites (address + ZIP), as components."""
    zip_code = tx.clean_zip(tx.part(tx.split_parts("city_state_zip", ","), 2))
    rows = air.where(F.col("ai").isNotNull()).select(
        F.col("ai").alias("node"), tx.site_key("addressinfo", zip_code).alias("site"))
    edges = star_edges(rows, "site", "node")
    comps = connected_components(rows.select("node"), edges)
    return with_component_size(comps).select(F.col("node").alias("ai"), "component", "size")


# Legal-form words dropped from facility names before matching.
LEGAL_FORMS = ["inc", "incorporated", "llc", "l l c", "co", "corp", "corporation", "company", "ltd",
               "limited", "lp", "llp", "plc"]


def name_match_key(c: Column) -> Column:
    """Lower-case name with punctuation and legal-form words removed."""
    words = tx.squeeze(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", " "))
    pattern = r"\b(" + "|".join(w.replace(" ", r"\s") for w in LEGAL_FORMS) + r")\b"
    return tx.squeeze(F.regexp_replace(words, pattern, " "))


def entity_clusters(air: DataFrame, water: DataFrame) -> DataFrame:
    """Resolve facility records of both feeds into entities.

    Two records are linked when they share a normalised name in the same
    ZIP, or the same site (address + ZIP) with the same leading name word.
    Links are star edges per blocking key and entities are the connected
    components, so no pairs within a key are ever produced.
    """
    def records(df: DataFrame, feed: str, id_col: str, name_col: str, addr_col: str) -> DataFrame:
        return df.where(F.col(id_col).isNotNull()).select(
            F.concat(F.lit(feed + ":"), F.col(id_col)).alias("node"),
            F.lit(feed).alias("feed"), F.col(id_col).alias("facility_id"),
            F.col(name_col).alias("facility_name"), F.col(addr_col).alias("address"), "city_state_zip")

    # Snapshots repeat most records, so the texts are normalised once for each different one, and stored.
    recs = (records(air, "air", "ai", "facility_name", "addressinfo")
            .unionByName(records(water, "water", "ai_id", "ai_name", "address"))).distinct()
    zip_code = tx.clean_zip(tx.part(tx.split_parts("city_state_zip", ","), 2))
    recs = recs.select("node", "feed", "facility_id", "facility_name", name_match_key(F.col("facility_name")).alias("nkey"),
                       zip_code.alias("zip"), "address")
    usable = (F.col("nkey") != "") & (F.col("zip") != 0)
    site = tx.site_key("address", "zip")
    recs = materialize(recs.select(
        "node", "feed", "facility_id", "facility_name",
        F.when(usable, F.concat_ws("|", F.lit("n"), "nkey", F.col("zip").cast("string"))).alias("k1"),
        F.when(site.isNotNull() & (F.col("nkey") != ""),
               F.concat_ws("|", F.lit("s"), site, F.split("nkey", " ")[0])).alias("k2")))
    keys = recs.select("node", F.explode(F.array("k1", "k2")).alias("k"))
    edges = star_edges(keys, "k", "node")
    comps = with_component_size(connected_components(recs.select("node"), edges))
    names = recs.groupBy("node", "feed", "facility_id").agg(
        F.min("facility_name").alias("facility_name"),
        F.count_distinct("facility_name").cast("int").alias("name_variants"))
    return names.join(comps, "node").select(
        F.col("component").alias("entity_id"), "feed", "facility_id", "facility_name", "name_variants",
        F.col("size").alias("entity_size"))


# ---------------------------------------------------------------- entry points

def _air(spark: SparkSession, source_dir: str) -> DataFrame:
    return FeedTables(spark, source_dir).air_actions


def actions_per_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct air action per facility key, with its year span."""
    return actions_per_key(_air(spark, source_dir))


def top_facilities_per_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five facilities by distinct actions in each county."""
    return top_per_county(_air(spark, source_dir))


def repeat_offender_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities with actions in three or more different years."""
    return repeat_offenders(_air(spark, source_dir))


def actions_by_code_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct air actions per action code and year."""
    return by_code_year(_air(spark, source_dir))


def action_code_share_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix of air action codes in each county's distinct actions."""
    return code_share(_air(spark, source_dir))


def monthly_actions_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly distinct air actions per county key."""
    return monthly_counts(_air(spark, source_dir))


def rolling_12_month_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month action counts per county key."""
    return rolling_counts(_air(spark, source_dir))


def first_last_action_per_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and latest action dates, first landing and name count per facility."""
    return first_last(_air(spark, source_dir))


def facilities_in_both_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities present in both feeds with their volume in each."""
    t = FeedTables(spark, source_dir)
    return in_both_feeds(t.air_actions, t.water_actions)


def document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document ids from air links, tied to the facility that first carried each."""
    return document_ids(_air(spark, source_dir))


def approx_distinct_facilities_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct facilities per county key (within 5%, exact when small)."""
    return approx_facilities(_air(spark, source_dir))


def facility_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned history of each facility's name, county and address."""
    return facility_versions(_air(spark, source_dir))


def co_located_facility_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities sharing a site directly or through a chain, as components."""
    return site_groups(_air(spark, source_dir))


def facility_name_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility records of both feeds resolved into entities."""
    t = FeedTables(spark, source_dir)
    return entity_clusters(t.air_actions, t.water_actions)
