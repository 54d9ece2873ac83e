"""File round trips, wide-sheet reshaping and catalog registration."""

from __future__ import annotations

import json
import os

from pyspark.sql import types as T

from countywatch.operators import reshape
from countywatch.plans.warehouse import Warehouse


def test_split_name_and_combine(spark):
    df = spark.createDataFrame([("Oakton,EL,21001,USA", "1", "Mill"), ("Elm,EL", None, "Pier")],
                               "city_state_zip string, ai string, name string")
    split = reshape.split_column(df, "city_state_zip", ",")
    assert split.columns == ["ai", "name", "city_state_zip_1", "city_state_zip_2", "city_state_zip_3",
                             "city_state_zip_4"]
    named = reshape.name_split_parts(split, "city_state_zip")
    assert named.columns == ["ai", "name", "city", "state", "zip", "city_state_zip_4"]
    combined = reshape.combine_columns(named, "ai", "name", "ai_combined", " - ")
    assert [r["ai_combined"] for r in combined.collect()] == ["1 - Mill", "nan - Pier"]


def test_create_and_register_tables(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.create_tables()
    spark.createDataFrame([(1, "Alder", "EL")], "county_id int, county_name string, state string").write.mode(
        "append").parquet(wh.path("counties"))
    wh.create_tables()
    assert wh.read("counties").count() == 1
    wh.register("cw_test")
    assert spark.sql("SELECT county_name FROM cw_test.counties").collect()[0][0] == "Alder"
    assert spark.sql("SELECT count(*) FROM cw_test.air").collect()[0][0] == 0
    wh.create_tables(("counties",), replace=True)
    assert wh.read("counties").count() == 0
