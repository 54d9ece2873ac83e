"""Stored merges of water snapshots against a plain replay in Python, on made-up cases."""

from __future__ import annotations

import random

from countywatch.plans import facilities, jobs, water_cases
from countywatch.sources.tables import FeedTables
from tests import fixtures as fx
from tests.conftest import as_rows


def _water(seed: int, snapshots: range) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for fetch_id in snapshots:
        for pos in range(rng.randint(1, 12)):
            case = rng.choice([None, *[f"C-{i}" for i in range(8)]])
            values = [rng.choice([None, "a", "b"]) for _ in range(2)]
            rows.append((fetch_id, pos, "10", "Dock", rng.choice(["Alder", "Cedar"]), "u", "q", "A,EL,1", values[0],
                         "Notice", case, "2021-01-05", values[1], None))
    return rows + rng.sample(rows, 5)  # landed twice


def _replayed(rows: list[tuple], stored: dict) -> list[tuple]:
    out = []
    for fetch_id in sorted({r[0] for r in rows}):
        last = {r[10]: (r[2], *r[8:10], *r[11:14]) for r in sorted((r for r in rows if r[0] == fetch_id), key=lambda r: r[1]) if r[10]}
        counts = [sum(c not in stored for c in last), sum(c in stored and stored[c] != v for c, v in last.items())]
        stored |= last
        out.append((fetch_id, *counts, len(last) - sum(counts), len(stored)))
    return out


def test_changes_equal_merging_one_snapshot_after_the_other(spark, scratch_dir):
    first, second = _water(1, range(1, 15)), _water(2, range(15, 25))
    stored: dict = {}
    wh = f"{scratch_dir}/wh"
    for name, rows in (("a", first), ("b", second)):
        src = fx.write_tables(spark, f"{scratch_dir}/{name}", water=rows)
        assert as_rows(jobs.merge_water_snapshots(spark, src, wh)) == sorted(_replayed(rows, stored), key=repr)
    both = fx.write_tables(spark, f"{scratch_dir}/both", water=first + second)
    current = as_rows(water_cases.upsert_water_case_status(spark, both))
    assert as_rows(jobs.store_water_case_status(spark, both, wh)) == current
    assert as_rows(jobs.store_water_case_status(spark, both)) == current
    # A replay of everything inserts and updates nothing.
    assert {r[1:4] for r in as_rows(jobs.merge_water_snapshots(spark, both, wh))} == {(0, 0, 0)}


def test_stored_history_equals_the_computed_one(spark, scratch_dir):
    air = [(f, p, str(p % 3), f"name {(f + p) % 2}", "Alder", "1A", "2021", "r", "A,EL,1", None) for f in range(1, 6) for p in range(5)]
    src = fx.write_tables(spark, f"{scratch_dir}/src", air=air)
    want = as_rows(facilities.facility_history(spark, src))
    assert as_rows(jobs.store_facility_history(spark, src)) == want
    merged = jobs.merge_newest_snapshot(spark, src)
    assert as_rows(merged.drop("change")) == want
    assert {r["change"] for r in merged.collect()} >= {"opened", "closed", "kept"}
    assert FeedTables(spark, src).air_actions.count() == len(air)
