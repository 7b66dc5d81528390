"""Incident jobs: DuckDB equivalent SQL at sf0.01 plus small exact cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tidepool.functions.text import parse_report_time
from tidepool.operators.incidents import clean_records, share_by_period, with_year


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_share_keeps_null_method_in_denominator(spark):
    df = spark.createDataFrame(
        [("2010", "GUN"), ("2010", None), ("2011", "KNIFE"), (None, "GUN"), ("2012", "gun")],
        "year string, method string",
    )
    got = [tuple(r) for r in share_by_period(df, "year").collect()]
    assert got == [("2010", "GUN", 0.5)]


def test_year_is_first_digit_run(spark):
    df = spark.createDataFrame(
        [("2013-05-01T10:00:00.000Z",), ("8/31/2013 2:22:00 PM",), ("unknown",), ("",), (None,)],
        "report_dat string",
    )
    got = [r.year for r in with_year(df).collect()]
    assert got == ["2013", "8", "", "", None]


def test_clean_keeps_empty_strings_and_repeats(spark):
    rows = [(1, "", "A", "GUN", "x", 1), (1, "", "A", "GUN", "x", 1), (2, "d", None, "GUN", "x", 1)]
    df = spark.createDataFrame(
        rows, "ccn long, report_dat string, offense string, method string, end_date string, district int"
    )
    assert clean_records(df).count() == 2
    assert clean_records(df).where(F.col("report_dat") == "").count() == 2


def test_report_times_in_two_layouts(spark):
    valid = {"2013-05-01T14:22:00.000Z": "2013-05-01 14:22:00", "5/1/2013 2:22:00 PM": "2013-05-01 14:22:00",
             "12/31/2012 12:00:09 AM": "2012-12-31 00:00:09", "05/01/2013 02:22:00 PM": "2013-05-01 14:22:00"}
    invalid = ["", None, "unknown", "2013-02-30T00:00:00.000Z", "2013-05-01T24:00:00.000Z", "2013-05-01", "13/1/2013 2:22:00 PM",
               "5/1/2013 0:22:00 AM", "5/1/2013 13:22:00 PM", "5/1/2013 2:60:00 PM", " 5/1/2013 2:22:00 PM", "5/1/2013 2:22:00 pm"]
    texts = spark.createDataFrame([(t,) for t in [*valid, *invalid]], "text string")
    got = {r.text: r.time for r in texts.select("text", parse_report_time("text").cast("string").alias("time")).collect()}
    assert got == valid | dict.fromkeys(invalid)
