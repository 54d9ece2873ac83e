"""Loading from real folders and addresses, and the stored facts' shards, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import pickle
from pathlib import Path

from pyspark.sql import functions as F

from countywatch.plans import jobs
from countywatch.plans.warehouse import AIR_COLUMNS, FACT_SHARDS, TABLE_SCHEMAS, POSITION, Warehouse
from countywatch.sources.tables import AIR_ACTIONS, SCHEMAS, WATER_ACTIONS
from tests import fixtures as fx
from tests.conftest import as_rows


def _bodies(rows, schema):
    """The feed's JSON array of the given table rows."""
    names = schema.fieldNames()
    return json.dumps([{k: v for k, v in zip(names, row) if k not in ("fetch_id", "pos")} for row in rows])


def _wage_csv():
    years = {}
    for _, year, name, wage in fx.WAGES:
        years.setdefault(year, {})[name] = wage
    names = list(years["2021"])
    lines = [["Date created", "Year", *names], *[["01/15/2025", y, *[w[n] for n in names]] for y, w in years.items()]]
    return "".join(",".join(f'"{v}"' for v in line) + "\n" for line in lines)


def _write(root, files):
    for name, body in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body, encoding="utf-8")


def test_warehouse_from_a_folder(spark, scratch_dir):
    _write(scratch_dir, {
        "raw/a/b/air_enforcement.json": _bodies(fx.AIR, AIR_ACTIONS), "raw/b/water_enforcement.json": _bodies(fx.WATER, WATER_ACTIONS),
        "raw/c/d/e/average_wage_per_job.csv": _wage_csv(), "raw/z/average_wage_per_job.csv": "Date created,ELMORA\n1,2\n",
        "raw/z/air_enforcement.json": "<html>busy</html>", "raw/z/notes.txt": "x"})
    for _ in range(2):
        got = jobs.load_raw_folder(spark, f"{scratch_dir}/raw", f"{scratch_dir}/wh")
        assert as_rows(got) == sorted(fx.OVERVIEW, key=repr)
    bad = spark.read.parquet(f"{scratch_dir}/wh/quarantine").collect()
    assert sorted(r["reason"] for r in bad) == ["no_year_column", "not_a_json_array"]


def test_feeds_are_fetched_and_loaded_in_one_run(spark, scratch_dir):
    _write(scratch_dir, {"air": _bodies(fx.AIR[:3], AIR_ACTIONS), "air2": _bodies(fx.AIR[3:], AIR_ACTIONS),
                         "again": _bodies(fx.AIR, AIR_ACTIONS), "water": _bodies(fx.WATER, WATER_ACTIONS), "bad": "[{"})
    asked = [(1, "air_enforcement", 10, "air"), (1, "air_enforcement", 11, "air2"), (2, "water_enforcement", 12, "water"),
             (3, "air_enforcement", 13, "missing"), (4, "air_enforcement", 14, "bad"), (5, "air_enforcement", 15, "again"),
             (6, "water_enforcement", None, None)]
    addresses = spark.createDataFrame([(a, b, c, d and f"file://{scratch_dir}/{d}") for a, b, c, d in asked],
                                      "fetch_id long, feed string, page_id long, url string")
    wages = spark.createDataFrame([*fx.WAGES, ("01/15/2025", "2020", "ELMORA", None)], SCHEMAS["wage_sheet"])
    want = [("air_enforcement", 1, "landed", 7, 5), ("air_enforcement", 3, "failed", 0, 0),
            ("air_enforcement", 4, "quarantined", 0, 0), ("air_enforcement", 5, "landed", 7, 0),
            ("water_enforcement", 2, "landed", 4, 4), ("water_enforcement", 6, "failed", 0, 0)]
    for _ in range(2):
        assert as_rows(jobs.fetch_and_load_feeds(spark, addresses, wages, f"{scratch_dir}/wh")) == want
    assert as_rows(Warehouse(spark, f"{scratch_dir}/wh").read("overview")) == sorted(fx.OVERVIEW, key=repr)


def _facts(spark, keys, fetch_id):
    schema = TABLE_SCHEMAS["air"].fields + POSITION
    rows = [(k, str(fetch_id), *[None] * (len(AIR_COLUMNS) - 2), fetch_id, 0) for k in keys]
    return spark.createDataFrame(rows, type(AIR_ACTIONS)(schema))


def test_a_late_snapshot_rewrites_only_its_shards(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    keys = [f"k{i}" for i in range(400)]
    wh.fold_facts("air", _facts(spark, keys, 10))

    def files():
        return {p for p in Path(wh.root, "air").rglob("*.parquet")}

    first = files()
    assert len(first) == FACT_SHARDS
    wh.fold_facts("air", _facts(spark, ["k3", "new1", "new2"], 5))   # k3 came late
    written = {p.parent.name: p for p in files() - first}
    assert 1 <= len(written) <= 3 and first <= files()
    wh.fold_facts("air", _facts(spark, ["new3", "k3", "k4"], 20))    # nothing is late here
    wh.fold_facts("air", _facts(spark, ["k4", "new3", "new4"], 2))
    wh.register("folded")
    assert spark.sql("SELECT count(*), count(fetch_id) FROM folded.air").first() == (404, 404)
    got = {r["ai_combined"]: r["fetch_id"] for r in wh.stored("air").collect()}
    assert wh.stored("air").count() == len(got) == 404
    assert {k: n for k, n in got.items() if n != 10} == {"k3": 5, "new1": 5, "new2": 5, "k4": 2, "new3": 2, "new4": 2}


def test_appended_facts_keep_their_county_after_the_dimension_grew(spark, scratch_dir):
    late = dt.datetime(2025, 6, 1)
    fetches = [*fx.FETCHES, (7, "air_enforcement", "file:///air", late, 200, None, 1)]
    wh_dir = f"{scratch_dir}/wh"
    jobs.load_air(spark, fx.write_tables(spark, f"{scratch_dir}/one", fetches=fetches), wh_dir)
    # A county whose name sorts first gets the last id, as stored ids never change.
    batch = [(7, i, f"9{i}", "Quarry", county, "1A - Notice", "2025-02-01", "r", "A,EL,1", None)
             for i, county in enumerate(["Aaron", "Alder", "Cedar", "St. Brice's"])]
    src = fx.write_tables(spark, f"{scratch_dir}/two", air=[*fx.AIR, *batch], fetches=fetches)
    added = jobs.append_new_air_facts(spark, src, wh_dir)
    names = Warehouse(spark, wh_dir).read("counties").select("county_id", "county_name")
    assert as_rows(added.join(names, "county_id").select("ai_combined", "county_name")) == [
        ("90 - Quarry", "Aaron"), ("91 - Quarry", "Alder"), ("92 - Quarry", "Cedar"), ("93 - Quarry", "St. Brice's")]
    assert names.where("county_name = 'Aaron'").first()["county_id"] == names.agg(F.max("county_id")).first()[0]
