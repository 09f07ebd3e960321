"""Parsing, coercion and name functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heatwatch.functions import (
    coerce_number,
    hours_between,
    parse_mdy_hm,
    report_file_name,
    safe_record_name,
    site_from_file_name,
)

GOOD = [
    "5/1/2021 13:05",
    "05/01/2021 13:05",
    "5-1-2021 13:05",
    "5.1.2021 13:05",
    "5/1/21 13:05",
    "5/1/2021 1:05 PM",
    "  5/1/2021 13:05 ",
]
BAD = ["2/30/2021 0:00", "5/1/2021", "5/1/2021 0:00:30", "2021-05-01 13:05", "", "5/1-2021 13:05",
       "5/1/2021 24:00", "5/1/2021 13:60", "5/1/2021 0:05 AM", "5/1/2021 13:05 PM", "##########", None,
       # Text already shaped like the parser's internal field layout must not parse.
       "5/1/2021/13/05/", "5/1/2021/13/05", "5/1/0000 0:00", "5/1/2021 1:05 pm"]


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    return [r.p for r in df.select(parse_mdy_hm(F.col("t")).alias("p")).collect()]


def test_accepted_timestamp_forms(spark):
    assert _parse(spark, GOOD) == [dt.datetime(2021, 5, 1, 13, 5)] * len(GOOD)
    assert _parse(spark, ["5/1/2021 12:05 AM", "5/1/2021 12:05 PM"]) == [
        dt.datetime(2021, 5, 1, 0, 5),
        dt.datetime(2021, 5, 1, 12, 5),
    ]
    assert _parse(spark, ["5/1/99 0:00", "5/1/68 0:00", "5/1/69 0:00"]) == [
        dt.datetime(1999, 5, 1), dt.datetime(2068, 5, 1), dt.datetime(1969, 5, 1)
    ]


def test_rejected_timestamp_forms(spark):
    assert _parse(spark, BAD) == [None] * len(BAD)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_clock_change_hour_kept_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert _parse(spark, ["3/14/2021 2:30"]) == [dt.datetime(2021, 3, 14, 2, 30)]
        df = spark.createDataFrame(
            [(dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 3, 30))],
            "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        )
        assert df.select(hours_between(F.col("a"), F.col("b"))).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_value_coercion(spark):
    texts = ["20", "20.0", "2e1", " 20 ", "-9999", "NA", "NaN", "Inf", "77F", "25C", "", "  ", "1e999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.v for r in df.select(coerce_number(F.col("t")).alias("v")).collect()]
    assert got == [20.0, 20.0, 20.0, 20.0, -9999.0] + [None] * 9


def test_names(spark):
    df = spark.createDataFrame(
        [("Water Temp.Top@LMP00002", "Water Temp.Top@LMP00002.EntireRecord.csv")], "r STRING, f STRING"
    )
    row = df.select(
        safe_record_name(F.col("r")).alias("safe"),
        report_file_name(F.col("r"), 25.0).alias("report"),
        site_from_file_name(F.col("f")).alias("site"),
    ).first()
    assert row.safe == "Water_Temp.Top_LMP00002"
    assert row.report == "Water_Temp.Top_LMP00002_Metrics_Annual25.xlsx"
    assert row.site == "LMP00002"
