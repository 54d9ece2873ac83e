"""Properties: input partitioning changes nothing, counts add up, plans keep
dimension joins broadcast and Python off the report paths, and the text rules
agree with plain-Python versions on generated strings."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countywatch.functions import text as tx
from countywatch.plans import facilities, reports, warehouse
from countywatch.sources.tables import SCHEMAS, FeedTables
from tests.conftest import as_rows


def test_input_partitioning_changes_nothing(spark, small_dir, scratch_dir):
    split = os.path.join(scratch_dir, "split")
    for name in SCHEMAS:
        (spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(7)
         .write.parquet(os.path.join(split, f"{name}.parquet")))
    for query in (reports.overview, reports.enforcement_summary, warehouse.air_facts, facilities.facility_history):
        assert as_rows(query(spark, split)) == as_rows(query(spark, small_dir))


def test_overview_counts_sum_to_dated_facts(spark, sf_dir):
    frames = warehouse.build_frames(FeedTables(spark, sf_dir))
    air = frames.air.where(F.col("county_id").isNotNull() & tx.leading_year("achieved_date").isNotNull()).count()
    water = frames.water.where(F.col("county_id").isNotNull() & tx.leading_year("case_closed").isNotNull()).count()
    total = reports.overview(spark, sf_dir).agg(F.sum("total_enforcements")).first()[0]
    assert total == air + water


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_dimension_joins_broadcast_and_no_python(spark, sf_dir):
    for query in (reports.overview, reports.enforcement_summary, warehouse.air_facts, reports.list_wages):
        plan = plan_text(query(spark, sf_dir))
        assert "BroadcastHashJoin" in plan
        assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas", plan)


def py_strip(s):
    return s.strip() if s is not None else None


def py_key(s):
    return py_strip(py_strip(s).lower().replace("county", "")) if s is not None else None


def py_zip(csz):
    if csz is None:
        return 0
    parts = csz.split(",")
    if len(parts) < 3:
        return 0
    head = parts[2].strip().split("-", 1)[0]
    return int(head.split(".")[0]) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", head) else 0


def py_year(s):
    return int(s[:4]) if s is not None and re.match(r"[0-9]{4}", s) else None


ALPHABET = st.sampled_from(list("0123456789-., \tabcCOUNTYcounty'’") + ["County", "city", "EL"])
TEXT = st.one_of(st.none(), st.lists(ALPHABET, max_size=14).map("".join))


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=30, max_size=60))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(tx.strip("v"), tx.county_key("v"), tx.clean_zip(tx.part(tx.split_parts("v", ","), 2)),
                     tx.leading_year("v")).collect()
    for v, r in zip(values, rows):
        assert tuple(r) == (py_strip(v), py_key(v), py_zip(v), py_year(v)), v
