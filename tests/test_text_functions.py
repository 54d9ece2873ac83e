"""Column expressions on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countywatch.functions import text as tx


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_tabs_and_spaces(spark):
    assert one_column(spark, [" Harbor ", "Harbor\t", "\tA b\n", None, ""], tx.strip) == [
        "Harbor", "Harbor", "A b", None, ""]


def test_county_key(spark):
    got = one_column(spark, ["  Marlow County", "Harbor City", "HARBOR", "harbor county ", "St. Brice’s",
                             "St. Brice's County", "Countyville", None], tx.county_key)
    assert got == ["marlow", "harbor city", "harbor", "harbor", "st. brice’s", "st. brice's", "ville", None]


def test_county_key_can_drop_city(spark):
    got = one_column(spark, ["Harbor City", "Harbor"], lambda c: tx.county_key(c, ("county", "city")))
    assert got == ["harbor", "harbor"]


def test_jurisdiction_name(spark):
    assert one_column(spark, ["Harbor County", "Harbor City", "St. Brice's County"], tx.jurisdiction_name) == [
        "Harbor", "Harbor City", "St. Brice's"]


def test_leading_year(spark):
    got = one_column(spark, ["2021-03-01T00:00:00.000", "0000-01-01", "2204-05-01", "03/04/2021", "unknown",
                             "", None, "202"], tx.leading_year)
    assert got == [2021, 0, 2204, None, None, None, None, None]


def test_leading_date(spark):
    got = one_column(spark, ["2021-03-01T00:00:00.000", "2021-02-30", "0000-01-01", "2021-3-1", "03/04/2021",
                             "2024-02-29junk", None], tx.leading_date)
    assert got == [dt.date(2021, 3, 1), None, None, None, None, dt.date(2024, 2, 29), None]


@pytest.mark.parametrize("text,zip_code", [
    ("Oakton,EL,30612-1234", 30612), ("Oakton,EL, 30612", 30612), ("Oakton,EL,30612.0", 30612),
    ("Oakton,EL,08033", 8033), ("Oakton,EL,none", 0), ("Oakton,EL,3O612", 0), ("Oakton,EL", 0),
    (None, 0), ("Oakton,EL,30612  ", 30612), ("Oakton,EL,30612,USA", 30612), ("a,b,", 0), ("a,b,-5", 0),
    ("a,b,12d", 0), ("a,b,1.2.3", 0),
])
def test_clean_zip(spark, text, zip_code):
    got = one_column(spark, [text], lambda c: tx.clean_zip(tx.part(tx.split_parts(c, ","), 2)))
    assert got == [zip_code]


def test_split_keeps_parts_untrimmed(spark):
    df = spark.createDataFrame([("Ash, EL, 1",), ("Elm",), (None,)], "v string")
    parts = tx.split_parts("v", ",")
    rows = df.select(tx.part(parts, 0), tx.part(parts, 1)).collect()
    assert [tuple(r) for r in rows] == [("Ash", " EL"), ("Elm", None), (None, None)]


def test_facility_key_writes_nan_for_missing_parts(spark):
    df = spark.createDataFrame([("1", "Mill"), (None, "Mill"), ("2", None)], "a string, b string")
    assert [r[0] for r in df.select(tx.facility_key("a", "b")).collect()] == ["1 - Mill", "nan - Mill", "2 - nan"]


def test_documents_text(spark):
    df = spark.createDataFrame([({"url": "https://x.org/a?ID=1"},), ({"url": None},), (None,)],
                               "d struct<url:string>")
    assert [r[0] for r in df.select(tx.documents_text("d")).collect()] == [
        '{"url":"https://x.org/a?ID=1"}', "{}", None]


def test_grouped_int(spark):
    assert one_column(spark, ["55,389", " 47631 ", None], tx.grouped_int) == [55389, 47631, None]
    assert one_column(spark, ["12x"], lambda c: tx.grouped_int(c, strict=False)) == [None]
    with pytest.raises(Exception, match="not an integer"):
        one_column(spark, ["12x"], tx.grouped_int)


def test_state_flag_is_case_sensitive(spark):
    got = one_column(spark, ["Outside of Elmora", "outside of elmora", "Alder"],
                     lambda c: tx.state_flag(c, "Outside of Elmora", "EL"))
    assert got == ["N/A", "EL", "EL"]


def test_action_code(spark):
    got = one_column(spark, ["1A - Notice of Violation Issued", " 2C ", "5F - a - b", None], tx.action_code)
    assert got == ["1A", "2C", "5F", None]
