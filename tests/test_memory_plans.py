"""Steps over all points or lines of a table work on sorted rows, which can spill, and not on hash tables."""

from __future__ import annotations

import datetime as dt

from heatwatch.operators.quality import series_arrival_audit
from heatwatch.plans.sensor_checks import check_readings
from heatwatch.sources import current_points

POINTS = "record_name STRING, date_time TIMESTAMP_NTZ, value DOUBLE, ingested_at TIMESTAMP_NTZ"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_arrivals_are_judged_in_sorted_rows(spark):
    noon, later = dt.datetime(2021, 6, 1, 12), dt.datetime(2021, 6, 3)
    nan = float("nan")
    # Made-up points: a repeat, a time with several values, and rows without a time.
    times = [(noon, 1.0, noon), (noon, 1.0, noon), (noon, None, later), (noon, nan, later), (noon, 1.0, later)]
    times += [(later, nan, later), (later, nan, later), (None, 2.0, noon), (None, 3.0, noon), (None, 2.0, noon)]
    audit = series_arrival_audit(spark.createDataFrame([("r", *row) for row in times], POINTS))
    assert physical_plan(audit).count("HashAggregate(") == 2  # of records alone
    assert [tuple(r) for r in audit.collect()] == [("r", 10, 3, 3, 1, 3)]


def test_current_points_sort_by_a_hash_first(spark):
    plan = physical_plan(current_points(spark.createDataFrame([], POINTS)))
    assert "SortAggregate(" in plan and "Sort [date_time" not in plan


def test_repeated_times_of_a_file_are_found_in_sorted_rows(spark):
    # Made-up lines of one file; the last line of a time counts.
    lines = [("T.Top@S1.EntireRecord.csv", 2, "6/1/2021 0:00", "99"), ("T.Top@S1.EntireRecord.csv", 3, "6/1/2021 0:00", "50")]
    checked = check_readings(spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, timestamp STRING, value STRING"))
    assert "HashAggregate(" not in physical_plan(checked)
    assert [(r.line_no, r.value, r.failed_check) for r in checked.collect()] == [(3, 50.0, "range")]
