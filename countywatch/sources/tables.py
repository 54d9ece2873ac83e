"""The raw feed tables, read with declared schemas.

A source folder holds one Parquet table (a file or a folder of part files)
per name. Reading with an explicit schema keeps the types stable whatever the
writer inferred, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("url", T.StringType())])

AIR_ACTIONS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("ai", T.StringType()),
    T.StructField("facility_name", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("action_description", T.StringType()),
    T.StructField("achieved_date", T.StringType()),
    T.StructField("addressinfo", T.StringType()),
    T.StructField("city_state_zip", T.StringType()),
    T.StructField("documents", DOCUMENT),
])

WATER_ACTIONS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("ai_id", T.StringType()),
    T.StructField("ai_name", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("upload_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city_state_zip", T.StringType()),
    T.StructField("program", T.StringType()),
    T.StructField("enforcement_action", T.StringType()),
    T.StructField("enforcement_action_no", T.StringType()),
    T.StructField("enforcement_action_issued", T.StringType()),
    T.StructField("case_closed", T.StringType()),
    T.StructField("media", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("body", T.StringType()),
])

FETCH_LOG = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

FETCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

WAGE_SHEET = T.StructType([
    T.StructField("date_created", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("jurisdiction", T.StringType()),
    T.StructField("wage", T.StringType()),
])

SCHEMAS = {
    "air_actions": AIR_ACTIONS,
    "water_actions": WATER_ACTIONS,
    "landed_files": LANDED_FILES,
    "fetch_log": FETCH_LOG,
    "fetch_pages": FETCH_PAGES,
    "wage_sheet": WAGE_SHEET,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one feed table from ``source_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The tables that a warehouse load reads, from whatever source."""

    air_actions: DataFrame
    water_actions: DataFrame
    wage_sheet: DataFrame


@dataclass(frozen=True)
class FeedTables:
    """Lazily read raw tables of one source folder."""

    spark: SparkSession
    source_dir: str

    @property
    def air_actions(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "air_actions")

    @property
    def water_actions(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "water_actions")

    @property
    def landed_files(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "landed_files")

    @property
    def fetch_log(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "fetch_log")

    @property
    def fetch_pages(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "fetch_pages")

    @property
    def wage_sheet(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "wage_sheet")
