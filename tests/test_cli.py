"""The command-line entry runs a report and a refresh."""

from __future__ import annotations

import os

import pytest

from countywatch import cli
from tests import fixtures as fx
from tests.conftest import as_rows


def test_report_and_refresh_commands(spark, scratch_dir):
    src = fx.write_tables(spark, os.path.join(scratch_dir, "src"))
    out = os.path.join(scratch_dir, "overview")
    assert cli.main(["report", "--source", src, "--name", "overview", "--out", out]) == 0
    assert as_rows(spark.read.parquet(out)) == sorted(fx.OVERVIEW, key=repr)
    csv_out = os.path.join(scratch_dir, "summary.csv")
    assert cli.main(["report", "--source", src, "--name", "enforcement_summary", "--out", csv_out,
                     "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(csv_out).count() == len(fx.SUMMARY)
    assert cli.main(["refresh", "--source", src, "--warehouse", os.path.join(scratch_dir, "wh")]) == 0


def test_report_filters(spark, scratch_dir):
    src = fx.write_tables(spark, os.path.join(scratch_dir, "filtered_src"))
    out = os.path.join(scratch_dir, "filtered")
    assert cli.main(["report", "--source", src, "--name", "enforcement_summary", "--out", out,
                     "--county", "alder", "--year", "2021", "--feed", "air", "--limit", "1"]) == 0
    assert as_rows(spark.read.parquet(out)) == [("Alder", 2021, 1, "air")]  # the other fact of that year is water
    with pytest.raises(SystemExit):
        cli.main(["report", "--source", src, "--name", "null_profile", "--out", out, "--year", "2021"])


def test_retract_tells_what_became_of_the_facts(spark, scratch_dir, capsys):
    again = (3, 0, "1", "Mill", "Cedar", "2B - Order", "2022-05-01", "1 Main St", "Oakton,EL,21001", None)  # made up
    src = fx.write_tables(spark, f"{scratch_dir}/src", air=[*fx.AIR, again])
    assert cli.main(["retract", "--source", src, "--warehouse", f"{scratch_dir}/wh", "--snapshot", "1"]) == 0
    assert capsys.readouterr().out.splitlines() == ["removed: 4 facts", "replaced: 1 facts"]
