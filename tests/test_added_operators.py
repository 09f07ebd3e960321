"""Hand-made cases for gap-limited warm runs and coverage-weighted summaries (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from heatwatch.operators.coverage import coverage_weighted_summary
from heatwatch.operators.daily import gap_limited_warm_runs, warm_runs
from heatwatch.operators.hourly import hourly_metrics


def _daily(spark, rows):
    return spark.createDataFrame(
        [(s, y, dt.date.fromisoformat(d), h) for s, y, d, h in rows],
        "site STRING, Year BIGINT, Date DATE, daily_HDH DOUBLE",
    )


def test_gap_limited_runs_end_at_long_gaps(spark):
    daily = _daily(
        spark,
        [
            # A: warm on 1, 2, (3 missing) 4, (5 and 6 missing) 7, 8, 9 -> runs 3 and 3.
            ("A", 2021, "2021-06-01", 1.0),
            ("A", 2021, "2021-06-02", 2.0),
            ("A", 2021, "2021-06-04", 0.5),
            ("A", 2021, "2021-06-07", 1.0),
            ("A", 2021, "2021-06-08", 1.0),
            ("A", 2021, "2021-06-09", 1.0),
            # A in 2022: a cool day splits two warm days; a zero-HDH day is not warm.
            ("A", 2022, "2022-06-01", 1.0),
            ("A", 2022, "2022-06-02", 0.0),
            ("A", 2022, "2022-06-03", 1.0),
            # B: no warm day at all -> 0.
            ("B", 2021, "2021-07-01", 0.0),
            ("B", 2021, "2021-07-02", 0.0),
            # C: one warm day only.
            ("C", 2021, "2021-07-01", 3.0),
        ],
    )
    got = {(r.site, r.Year): r.longest_run for r in gap_limited_warm_runs(daily, 1).collect()}
    assert got == {("A", 2021): 3, ("A", 2022): 1, ("B", 2021): 0, ("C", 2021): 1}
    # Without the gap rule the 2021 run of A bridges every gap.
    plain = {(r.site, r.Year): r.longest_run for r in warm_runs(daily, ("site", "Year")).collect()}
    assert plain[("A", 2021)] == 6
    # A larger allowance joins the runs.
    wide = {(r.site, r.Year): r.longest_run for r in gap_limited_warm_runs(daily, 2).collect()}
    assert wide[("A", 2021)] == 6


def test_coverage_weighted_summary(spark):
    hours = [dt.datetime(2021, 6, 1, h) for h in range(5)]
    temps = [26.0, 27.0, 25.0, 24.0, 26.0]
    rows = [("A", h, t, 1) for h, t in zip(hours, temps)]
    hourly = spark.createDataFrame(rows, "site STRING, Hour TIMESTAMP_NTZ, hourly_temp DOUBLE, n_readings BIGINT")
    got = coverage_weighted_summary(hourly_metrics(hourly, 25.0), low_pct=50.0).collect()
    assert len(got) == 1
    r = got[0]
    # 25.0 exactly is not hot, so the hours 0-1 and 4 form two events.
    assert (r.site, r.Year, r.Number_warming_events, r.observed_hours) == ("A", 2021, 2, 5)
    assert abs(r.Total_HDH - 4.0) < 1e-12
    assert abs(r.coverage_pct - 5 * 100.0 / 3672) < 1e-12
    assert abs(r.HDH_per_observed_hour - 0.8) < 1e-12
    assert r.low_coverage is True
