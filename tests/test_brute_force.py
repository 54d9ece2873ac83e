"""Queries without an SQL statement, checked against plain-Python versions
or exact round trips on the sf0.01 tables."""

from __future__ import annotations

import json
import os

import numpy as np

from countywatch.functions import text as tx
from countywatch.plans import cleaning, fetches, reports, warehouse
from countywatch.plans import warehouse_sql as W
from countywatch.sources.tables import FeedTables
from tests.conftest import as_rows, duck_rows


def test_forecast_matches_least_squares(spark, sf_dir):
    counts = {}
    fetched = FeedTables(spark, sf_dir).fetch_log.where("status = 200").collect()
    latest = max(r["requested_at"] for r in fetched).year - 1  # the last fetched year is not over
    for county, year, n, _ in duck_rows(sf_dir, W.ENFORCEMENT_SUMMARY_SQL):
        if 1900 <= year <= latest:
            counts.setdefault(county, {})[year] = n
    got = {r["county"]: r for r in reports.county_action_forecast(spark, sf_dir).collect()}
    assert set(got) == set(counts)
    for county, by_year in counts.items():
        years = list(range(min(by_year), latest + 1))
        ys = [by_year.get(y, 0) for y in years]
        if len(years) > 1:
            slope, intercept = np.polyfit(years, ys, 1)
            want = max(intercept + slope * (latest + 2), 0.0)
        else:
            want = float(ys[0])
        r = got[county]
        assert r["forecast_year"] == latest + 2 and r["history_years"] == len(years)
        assert abs(r["forecast"] - want) < 1e-6 * max(1.0, abs(want)) + 1e-6
        assert r["last_count"] == ys[-1]


def test_daily_fetch_and_clean(spark, sf_dir, scratch_dir):
    t = FeedTables(spark, sf_dir)
    out = os.path.join(scratch_dir, "daily")
    report = {r["feed"]: r for r in fetches.daily_fetch_and_clean(spark, sf_dir, out).collect()}
    log = t.fetch_log.collect()
    for feed, table, key in (("air_enforcement", t.air_actions, ("ai", "facility_name")),
                             ("water_enforcement", t.water_actions, ("ai_id", "ai_name"))):
        current = max(r["fetch_id"] for r in log if r["feed"] == feed and r["status"] == 200)
        rows = table.where(f"fetch_id = {current}").collect()
        facilities = {f"{r[key[0]] or 'nan'} - {r[key[1]] or 'nan'}" for r in rows}
        assert (report[feed]["fetch_id"], report[feed]["rows"], report[feed]["facilities"]) == (
            current, len(rows), len(facilities))
        raw = spark.read.json(os.path.join(out, "raw", feed))
        assert raw.count() == len(rows)
        cleaned = spark.read.option("header", True).csv(os.path.join(out, "clean", f"{feed}_cleaned"))
        assert cleaned.count() == len(rows) and "ai_combined" in cleaned.columns


def test_wide_split_matches_python(spark, sf_dir):
    df = cleaning.split_city_state_zip_wide(spark, sf_dir)
    rows = FeedTables(spark, sf_dir).air_actions.select("fetch_id", "pos", "ai", "city_state_zip").collect()
    width = max(len(r["city_state_zip"].split(",")) for r in rows if r["city_state_zip"] is not None)
    assert df.columns == ["fetch_id", "pos", "ai"] + [f"city_state_zip_{i + 1}" for i in range(width)]
    want = []
    for r in rows:
        parts = r["city_state_zip"].split(",") if r["city_state_zip"] is not None else []
        want.append((r["fetch_id"], r["pos"], r["ai"], *[parts[i] if i < len(parts) else None
                                                          for i in range(width)]))
    assert as_rows(df) == sorted(want, key=repr)


def test_envelope_equals_first_page_of_sql_overview(spark, sf_dir):
    want = sorted(duck_rows(sf_dir, W.OVERVIEW_SQL), key=lambda r: (r[0].encode(), r[1]))[:1000]
    row = reports.overview_envelope(spark, sf_dir).collect()
    assert len(row) == 1 and row[0]["count"] == len(want)
    assert [tuple(i) for i in row[0]["items"]] == want


def test_constraints_on_tables_match_python(spark, sf_dir):
    got = {r["rule"]: r["violations"] for r in warehouse.warehouse_constraints(spark, sf_dir).collect()}
    air_rows = FeedTables(spark, sf_dir).air_actions.select(tx.facility_key("ai", "facility_name")).collect()
    water_rows = FeedTables(spark, sf_dir).water_actions.select(tx.facility_key("ai_id", "ai_name")).collect()
    air_facts = warehouse.air_facts(spark, sf_dir).collect()
    water_facts = warehouse.water_facts(spark, sf_dir).collect()
    dim = warehouse.county_dimension(spark, sf_dir).collect()

    def too_long(r, cols, n):
        return any(r[c] is not None and len(r[c]) > n for c in cols)

    want = {
        "county_name_length": sum(len(r["county_name"]) > 50 for r in dim),
        "state_enum": sum(r["state"] not in ("EL", "N/A") for r in dim),
        "air_city_length": sum(r["city"] is not None and len(r["city"]) > 50 for r in air_facts),
        "air_text_length": sum(too_long(r, warehouse.AIR_TEXT, 255) for r in air_facts),
        "water_text_length": sum(too_long(r, warehouse.WATER_TEXT, 255) for r in water_facts),
        "air_key_repeat": len(air_rows) - len({r[0] for r in air_rows}),
        "water_key_repeat": len(water_rows) - len({r[0] for r in water_rows}),
        "air_fk": 0, "water_fk": 0, "wage_fk": 0,
    }
    assert got == want
