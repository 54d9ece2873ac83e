"""The reports over the copy of the tables with nulls, repeated rows and
repeated keys: they run, and the loads stop where a rule says they must."""

from __future__ import annotations

import os

import pytest

from countywatch.plans import  reports, warehouse


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_facts_stay_unique_per_key_with_repeated_rows(spark, odd_dir):
    air = warehouse.air_facts(spark, odd_dir)
    assert air.count() == air.select("ai_combined").distinct().count()


def test_null_wage_stops_the_wage_load(spark, odd_dir):
    with pytest.raises(Exception, match="wage is null"):
        warehouse.county_wage_table(spark, odd_dir).collect()
