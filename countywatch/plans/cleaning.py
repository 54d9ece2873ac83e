"""Cleaning of landed feed records.

One narrow projection per feed, no shuffle: split the combined
town/state/ZIP text, normalise the ZIP, build the facility key and flatten
the nested document link. Row count is unchanged; exact copies stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countywatch.functions import text as tx
from countywatch.operators.reshape import split_column
from countywatch.sources.tables import FeedTables


def address_parts(df: DataFrame, column: str = "city_state_zip") -> list:
    """city, state (untrimmed parts 1 and 2) and the cleaned ZIP of part 3."""
    parts = tx.split_parts(column, ",")
    return [tx.part(parts, 0).alias("city"),
            tx.part(parts, 1).alias("state"),
            tx.clean_zip(tx.part(parts, 2)).alias("zip")]


def clean_air(air: DataFrame) -> DataFrame:
    """Cleaned air records: raw fields plus city, state, zip, ai_combined and
    the document link as JSON text."""
    return air.select(
        "fetch_id", "pos", "county", "action_description", "achieved_date", "addressinfo",
        tx.documents_text("documents").alias("documents"),
        *address_parts(air),
        tx.facility_key("ai", "facility_name").alias("ai_combined"),
    )


def clean_water(water: DataFrame) -> DataFrame:
    """Cleaned water records: raw fields plus city, state, zip and ai_combined."""
    return water.select(
        "fetch_id", "pos", "county", "upload_id", "address", "program", "enforcement_action",
        "enforcement_action_no", "enforcement_action_issued", "case_closed", "media",
        *address_parts(water),
        tx.facility_key("ai_id", "ai_name").alias("ai_combined"),
    )


def clean_air_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed air record, cleaned."""
    return clean_air(FeedTables(spark, source_dir).air_actions)


def clean_water_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed water record, cleaned."""
    return clean_water(FeedTables(spark, source_dir).water_actions)


def split_city_state_zip_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air records with city_state_zip split into numbered columns
    city_state_zip_1..N, N being what the widest value needs."""
    air = FeedTables(spark, source_dir).air_actions.select("fetch_id", "pos", "ai", "city_state_zip")
    return split_column(air, "city_state_zip", ",")
