"""Approximate aggregates within their stated error, the closure model's
held-out accuracy, and the HTTP fetch on file:// URLs."""

from __future__ import annotations

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countywatch.functions import text as tx
from countywatch.plans import facilities, water_cases
from countywatch.sources.tables import FeedTables


def test_distinct_facilities_small_exact_large_within_5_percent(spark):
    # Made-up air rows: one county with 3 facilities, one with 40,000.
    small = spark.createDataFrame([(f"s{i % 3}", "Alder") for i in range(50)], "ai string, county string")
    large = spark.range(200_000).select((F.col("id") % 40_000).cast("string").alias("ai"),
                                        F.lit("Harbor County").alias("county"))
    got = {r["county_key"]: r["estimated_facilities"]
           for r in facilities.approx_facilities(small.unionByName(large)).collect()}
    assert got["alder"] == 3.0
    assert abs(got["harbor"] - 40_000) <= 0.05 * 40_000


def test_distinct_facilities_on_tables(spark, sf_dir):
    air = FeedTables(spark, sf_dir).air_actions
    exact = {r[0]: r[1] for r in air.where("ai IS NOT NULL AND county IS NOT NULL")
             .select(tx.county_key("county").alias("k"), "ai").distinct().groupBy("k").count().collect()}
    got = {r[0]: r[1] for r in facilities.approx_distinct_facilities_by_county(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_error(spark, sf_dir):
    latest = water_cases.latest_cases(FeedTables(spark, sf_dir).water_actions)
    durations = {}
    for r in water_cases.case_durations(latest).select("program", "days").collect():
        durations.setdefault(r["program"], []).append(r["days"])
    rows = water_cases.approx_case_duration_quantiles(spark, sf_dir).collect()
    assert {r["program"] for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[r["program"]])
        n = len(values)
        assert r["cases"] == n
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_closure_model_auc_on_held_out_cases(spark, sf_dir):
    latest = water_cases.latest_cases(FeedTables(spark, sf_dir).water_actions)
    scored = water_cases.case_closure_classifier(spark, sf_dir)
    labels = water_cases.closure_examples(latest).where("issue_year = 2023").select(water_cases.CASE, "label")
    joined = scored.join(labels, water_cases.CASE)
    assert joined.count() == scored.count() == labels.count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_closures_are_scored_in_a_session_that_has_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made-up cases: those of one program close within a month, those of the other stay open.
    cases = [(f"{program}-{year}-{i}", program, "Notice", "Soil", "Alder", f"{year}-03-01", closed and f"{year}-03-{i + 10}")
             for year in (2020, 2021, 2023) for i in range(9) for program, closed in (("Fast", True), ("Slow", None))]
    latest = spark.createDataFrame(cases, f"{water_cases.CASE} string, program string, enforcement_action string, media string, "
                                          "county string, enforcement_action_issued string, case_closed string")
    scores = {r[0]: r[1] for r in water_cases.score_closures(latest).collect()}
    assert len(scores) == 18
    assert all((p > 0.5) == case.startswith("Fast") for case, p in scores.items())
