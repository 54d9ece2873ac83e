"""Streaming jobs over small landing folders: results equal the batch plans,
and a stop and restart neither loses nor repeats a snapshot."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from countywatch.plans import warehouse
from countywatch.plans.warehouse import Warehouse
from countywatch.sources.tables import FeedTables
from tests import fixtures as fx


def land(spark, rows_df, folder, name):
    rows_df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def split_landing(spark, table, folder, cut):
    """Land ``table`` as two snapshot files: fetch_id <= cut, then the rest."""
    land(spark, table.where(F.col("fetch_id") <= cut), folder, "a")
    land(spark, table.where(F.col("fetch_id") > cut), folder, "b")


def test_first_facts_of_an_empty_table_are_not_copied_before(spark, scratch_dir, monkeypatch):
    tables = FeedTables(spark, fx.write_tables(spark, os.path.join(scratch_dir, "src")))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.load_counties(tables)
    wh.ensure_fact_tables()
    rows = warehouse.load_air(tables.air_actions, wh.lookup(), keep_order=True)
    copied = []
    monkeypatch.setattr(warehouse, "materialize", lambda df: copied.append(df) or df)
    wh.fold_facts("air", rows)
    assert wh.read("air").count() == rows.count() == 5
    assert not copied
