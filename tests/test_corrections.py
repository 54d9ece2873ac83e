"""Corrections of stored data: retracted snapshots, wage revisions and records saved from unusable fetches.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from countywatch.plans import jobs, reports, wages
from countywatch.plans.warehouse import ConstraintViolation, Warehouse
from countywatch.sources.salvage import leading_objects, salvage
from countywatch.sources.tables import FETCH_LOG, FETCH_PAGES, FeedTables
from tests import fixtures as fx
from tests.conftest import as_rows

# The facility of the fixture's first record again, in a later and smaller snapshot.
AGAIN = (3, 0, "1", "Mill", "Cedar", "2B - Order", "2022-05-01", "1 Main St", "Oakton,EL,21001", None)


def test_a_retracted_snapshot_leaves_what_the_others_give(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    src = fx.write_tables(spark, f"{scratch_dir}/src", air=[*fx.AIR, AGAIN])
    changes = {r["ai_combined"]: r for r in jobs.retract_air_snapshot(spark, src, wh.root).collect()}
    assert {k: r["effect"] for k, r in changes.items()} == {
        "1 - Mill": "replaced", "2 - Pier": "removed", "3 - Kiln": "removed", "4 - Yard": "removed", "5 - Depot": "removed"}
    assert (changes["1 - Mill"]["fetch_id"], changes["1 - Mill"]["achieved_date"]) == (3, "2022-05-01")
    assert changes["2 - Pier"]["zip_code"] is None
    rest = fx.write_tables(spark, f"{scratch_dir}/rest", air=[AGAIN])
    without = Warehouse(spark, f"{scratch_dir}/without")
    reports.refresh(spark, FeedTables(spark, rest), without)
    assert as_rows(wh.read("air").drop("county_id")) == as_rows(without.read("air").drop("county_id"))
    assert as_rows(wh.read("counties")) == sorted(fx.COUNTIES, key=repr)
    counts = {(r[0].lower(), r[1]): r[2] for r in as_rows(wh.released().read("overview")) if r[2]}
    assert counts == {(r[0].lower(), r[1]): r[2] for r in as_rows(without.read("overview")) if r[2]}
    # Another retraction finds nothing more to change.
    assert jobs.retract_air_snapshot(spark, src, wh.root, fetch_id=1).count() == 0


def test_an_empty_feed_has_no_snapshot_to_retract(spark, scratch_dir):
    src = fx.write_tables(spark, f"{scratch_dir}/src", air=[])
    assert jobs.retract_air_snapshot(spark, src).count() == 0


def test_a_fact_that_breaks_a_rule_stops_the_load_before_it_is_stored(spark, scratch_dir):
    long = (3, 1, "7", "Quay", "Cedar", "x" * 256, "2022-05-01", "7 Rd", f"{'y' * 51},EL,21001", None)
    src = fx.write_tables(spark, f"{scratch_dir}/src", air=[*fx.AIR, long])
    with pytest.raises(ConstraintViolation, match="air: air_city_length=1, air_text_length=1"):
        jobs.load_air(spark, src, f"{scratch_dir}/wh")
    assert not Warehouse(spark, f"{scratch_dir}/wh").exists("air")


def test_revisions_equal_applying_them_one_by_one(spark, scratch_dir):
    rng = random.Random(5)
    places = ["Alder County", "Cedar County", "ELMORA", "New County"]
    stored = {(2020 + i % 2, place): rng.choice([None, 1, 2]) for i, place in enumerate(places[:3])}
    start = dt.datetime(2025, 1, 1)
    revisions = [(start + dt.timedelta(hours=rng.randrange(0, 80, 8)), file_id, line, rng.choice([2020, 2021]), rng.choice(places),
                  rng.choice([None, 1, 2, 3])) for file_id in range(60) for line in (1, 2)]
    revisions.append((start, 99, 1, None, "ELMORA", 5))  # a year that could not be read
    want = {pair: [wage, wage, 0, None] for pair, wage in stored.items()}
    for _, file_id, _, year, place, wage in sorted(revisions, key=lambda r: r[:3]):
        if wage is None or year is None:
            continue
        row = want.setdefault((year, place), [None, None, 0, None])
        if row[1] != wage:
            row[1:] = [wage, row[2] + 1, file_id]
    revised = wages.revise(
        spark.createDataFrame([(*pair, wage) for pair, wage in stored.items()], "year int, jurisdiction string, wage int"),
        spark.createDataFrame(revisions, "modified_at timestamp, file_id long, line int, year int, jurisdiction string, wage int"))
    assert as_rows(revised) == sorted([(*pair, *row) for pair, row in want.items()], key=repr)


def test_applying_wage_files_again_leaves_the_wages(spark, scratch_dir):
    body = 'Date created,Year,ELMORA,"Alder County"\n01/15/2025,2021,"50,500",\n01/15/2025,2023,"55,000","57,000"\n'
    path = "landing/wages/2025-02-01/batch-1/average_wage_per_job.csv"
    src = fx.write_tables(spark, f"{scratch_dir}/src", landed=[(4, path, dt.datetime(2025, 2, 1), len(body), body)])
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    revised = {r[:2]: r[2:] for r in as_rows(jobs.apply_wage_revisions(spark, src, wh.root)) if r[4]}
    assert revised == {(2021, "ELMORA"): (50_000, 50_500, 1, 4), (2023, "ELMORA"): (None, 55_000, 1, 4),
                       (2023, "Alder County"): (None, 57_000, 1, 4)}
    before = as_rows(wh.read("sheet_wages"))
    assert len(before) == len(fx.WAGES) + 2
    assert not [r for r in as_rows(jobs.apply_wage_revisions(spark, src, wh.root)) if r[4]]
    assert as_rows(wh.read("sheet_wages")) == before


@pytest.mark.parametrize("text,found", [
    ('[{"a":1},{"b":[{"c":"]}"}]}]', ['{"a":1}', '{"b":[{"c":"]}"}]}']),
    (' \n[ {"a":1} , {"b":2', ['{"a":1}']),
    ('[{"a":1}][{"b":2}]', ['{"a":1}']),
    ('[{"a":1} {"b":2}]', ['{"a":1}']),
    ('[{"a":1},3,{"b":2}]', ['{"a":1}']),
    ('[{"a":NaN}]', []), ("[{'a':1}]", []), ("[]", []), ("", []), (None, []), ("<html>", []), ('{"error":"busy"}', []),
    ('[{"a":' + "[" * 100_000, []),
])
def test_leading_objects(text, found):
    assert leading_objects(text) == found


def test_salvaged_records_tell_whether_a_landed_fetch_has_their_action(spark):
    when = dt.datetime(2025, 1, 1)
    air, water = "air_enforcement", "water_enforcement"
    log = [(i, feed, "u", when, status, None, 1) for i, feed, status in (
        (1, air, 200), (2, air, 200), (3, water, 200), (4, water, 200), (5, air, 503))]
    pages = [
        (10, 1, '[{"ai":"1","action_description":"A"},{"ai":"2","action_description":"B","achieved_date":"2024-01-01"}]'),
        (20, 2, '[{"ai":1,"action_description":"A","extra":0},{"ai":"2","action_description":"B"},{"ai":"3"'),
        (20, 2, '[{"ai":1,"action_description":"A","extra":0},{"ai":"2","action_description":"B"},{"ai":"3"'),
        (21, 2, '[{"ai":"2","action_description":"B","achieved_date":"2024-01-01","media":"Soil"}]'),
        (30, 3, '[{"enforcement_action_no":"C-1"},{"enforcement_action_no":null}]'),
        (40, 4, '[{"enforcement_action_no":"C-1"},{"ai_id":"7"},{"enforcement_action_no":"C-2"}]<html>'),
        (50, 5, '[{"ai":"1"}'),
    ]
    got = salvage(spark.createDataFrame(pages, FETCH_PAGES), spark.createDataFrame(log, FETCH_LOG))
    assert as_rows(got.select("page_id", "position", "ai", "enforcement_action_no", "media", "known")) == sorted([
        (20, 0, "1", None, None, True), (20, 1, "2", None, None, False), (21, 0, "2", None, None, True),
        (40, 0, None, "C-1", None, True), (40, 1, None, None, None, False), (40, 2, None, "C-2", None, False)], key=repr)
