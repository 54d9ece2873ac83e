"""Releases: readers see facts, wages and report change together, and stored totals equal a full count."""

from __future__ import annotations

import pytest

from countywatch.plans import reports
from countywatch.plans.warehouse import FACT_SHARDS, Warehouse
from countywatch.sources.tables import FeedTables
from tests import fixtures as fx
from tests.conftest import as_rows

# Made up for the tests: one new facility, and an earlier record of a stored one, which came late.
NEW = (3, 0, "9", "Forge", "Cedar", "1A - Notice", "2024-01-01", "9 Rd", "Elm,EL,21009", None)
LATE = (0, 0, "1", "Mill", "Cedar", "1A - Notice", "2019-05-05", "1 Main St", "Oakton,EL,21001", None)


class Stopped(Exception):
    """The job was stopped on purpose."""


class StoppingWarehouse(Warehouse):
    """A warehouse whose job stops before its n-th write."""

    writes_left = 1_000

    def _new_version(self, name, replaces=None):
        if self.writes_left == 0:
            raise Stopped(name)
        self.writes_left -= 1
        return super()._new_version(name, replaces)


def _seen(warehouse):
    tables = warehouse.released()
    return {name: as_rows(tables.read(name)) for name in ("counties", "air", "water", "county_wages", "overview")}


def test_a_stop_before_any_write_leaves_the_last_release(spark, scratch_dir):
    wh_dir = f"{scratch_dir}/wh"
    wh = StoppingWarehouse(spark, wh_dir)
    assert wh.released() is None
    reports.refresh(spark, FeedTables(spark, fx.write_tables(spark, f"{scratch_dir}/one")), wh)
    before = _seen(wh)
    assert before["overview"] == sorted(fx.OVERVIEW, key=repr)
    grown = fx.write_tables(spark, f"{scratch_dir}/two", air=[*fx.AIR, NEW, LATE])
    stops = 0
    while True:
        wh.writes_left = stops
        try:
            reports.refresh(spark, FeedTables(spark, grown), wh)
            break
        except Stopped:
            stops += 1
            assert _seen(wh) == before
            assert as_rows(reports.overview_with_fallback(wh)) == before["overview"]
    # A stopped run's writes stay, so the next one continues after them.
    assert stops >= 1
    after = _seen(wh)
    assert after["overview"] == as_rows(reports.overview(spark, grown)) != before["overview"]
    assert {r[0] for r in after["air"]} - {r[0] for r in before["air"]} == {"9 - Forge"}
    with pytest.raises(ValueError, match="only be read"):
        wh.released().replace("overview", wh.read("overview"))


def test_totals_follow_new_and_replaced_facts_and_read_only_changed_folders(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    reports.refresh(spark, FeedTables(spark, fx.write_tables(spark, f"{scratch_dir}/one")), wh)
    read = []
    facts_at = Warehouse.facts_at
    for step, air in enumerate(([*fx.AIR, NEW], [*fx.AIR, NEW, LATE], [*fx.AIR, NEW, LATE])):
        tables = FeedTables(spark, fx.write_tables(spark, f"{scratch_dir}/{step}", air=air))
        wh.load(tables)
        now, released = wh.as_of_now(), wh.released()
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "facts_at", lambda self, name, places: read.append((step, name, len(places)))
                          or facts_at(self, name, places))
            totals = as_rows(reports.fact_totals(now, released))
        assert totals == as_rows(reports.fact_totals(now, None))
        assert as_rows(reports.materialize_report(wh)) == as_rows(reports.overview(spark, tables.source_dir))
    # The new facility came in a version that only adds; the late record replaced one shard, of two versions.
    assert [r for r in read if r[0] == 0] == [(0, "air", FACT_SHARDS)]
    assert [r for r in read if r[0] == 1] == [(1, "air", FACT_SHARDS), (1, "air", 2)]
    assert not [r for r in read if r[0] == 2]
