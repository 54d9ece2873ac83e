"""Reusable operators on hand-made frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from countywatch.operators.dedup import first_per_key, last_per_key
from countywatch.operators.keys import key_lookup, number_rows, only_new_keys, resolve
from countywatch.operators.quality import null_counts
from tests.conftest import as_rows


def test_number_rows_single_task_and_distributed_agree(spark):
    df = spark.range(3000).select(F.format_string("k%06d", (F.col("id") * 7919) % 3000).alias("name"))
    small = as_rows(number_rows(df, "name", "id", 10))
    ranged = as_rows(number_rows(df, "name", "id", 10, single_task_rows=5))
    assert small == ranged
    assert small[0] == ("k000000", 11) and small[-1] == ("k002999", 3010)


def test_first_and_last_per_key_with_a_hot_key(spark):
    # One key holds most rows, spread over many input partitions.
    hot = spark.range(20000).select(F.lit("hot").alias("k"), (F.col("id") % 97).alias("f"),
                                    F.col("id").alias("p"), F.col("id").cast("string").alias("v"))
    cold = spark.createDataFrame([("cold", 5, 1, "a"), ("cold", 5, 0, "b"), ("cold", 4, 9, "c")],
                                 "k string, f long, p long, v string")
    df = hot.repartition(16).unionByName(cold)
    assert as_rows(first_per_key(df, ["k"], ["f", "p"], ["v"])) == [("cold", "c"), ("hot", "0")]
    assert as_rows(last_per_key(df, ["k"], ["f", "p"], ["v"])) == [("cold", "a"), ("hot", "19981")]


def test_lookup_takes_largest_id_and_never_multiplies_rows(spark):
    dim = spark.createDataFrame([(1, "Harbor"), (2, "HARBOR"), (3, "harbor county"), (4, "Cedar")],
                                "county_id int, county_name string")
    lookup = key_lookup(dim, F.lower(F.regexp_replace("county_name", " county", "")), "county_id")
    facts = spark.createDataFrame([("a", "harbor"), ("b", "cedar"), ("c", None), ("d", "elm")], "f string, k string")
    got = as_rows(resolve(facts, F.col("k"), lookup, "county_id"))
    assert got == [("a", "harbor", 3), ("b", "cedar", 4), ("c", None, None), ("d", "elm", None)]
    assert as_rows(resolve(facts, F.col("k"), lookup, "county_id", required=True)) == [
        ("a", "harbor", 3), ("b", "cedar", 4)]


def test_only_new_keys_keeps_column_order(spark):
    batch = spark.createDataFrame([(1, "x", 10), (2, "y", 20)], "v int, name string, key int")
    stored = spark.createDataFrame([(10,)], "key int")
    out = only_new_keys(batch, stored, ["key"])
    assert out.columns == ["v", "name", "key"] and as_rows(out) == [(2, "y", 20)]


def test_null_counts_struct_and_nan(spark):
    df = spark.createDataFrame([(None, {"url": None}, float("nan")), ("a", None, 1.0)],
                               "s string, d struct<url:string>, x double")
    assert as_rows(null_counts(df)) == [("d", 1), ("s", 1), ("x", 1)]
