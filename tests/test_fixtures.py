"""Golden and edge-case fixtures for the metrics pipeline (inputs are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from heatwatch.plans.csv_job import csv_metrics
from heatwatch.plans.pipeline import site_metrics
from heatwatch.sources.csv_export import export_raw_data, read_export_csv
from heatwatch.sources import current_points, current_readings, keep_missing_points
from tests.fixtures import F1_CSV, HEADER, export_file_name, lines_of, write_csv


def r6(v):
    return None if v is None else round(v + 1e-9, 6)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def f1(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("f1"))
    write_csv(folder, export_file_name("S1"), F1_CSV)
    return csv_metrics(spark, folder)


def test_f1_raw_and_hourly(f1):
    assert f1.raw_data.count() == 16
    temps = [r.hourly_temp for r in f1.hourly_data.orderBy("Hour").collect()]
    assert temps == [25, 27, 26, 23, 20, 28, 27, 29, 26, 27, 22, 21]
    assert f1.hourly_data.columns == [
        "site", "Hour", "hourly_temp", "Year", "HDH_hour", "CDH_hour", "above_thresh", "Date"
    ]
    at = f1.hourly_data.where(F.col("hourly_temp") == 25).first()
    assert (at.HDH_hour, at.CDH_hour, at.above_thresh) == (0.0, 0.0, False)


def test_f1_daily(f1):
    rows = [
        (r.Year, r.Date, r.daily_HDH, r.daily_CDH, r.max_temp, r.min_temp, r6(r.mean_temp), r6(r.pct_time_above))
        for r in f1.daily_data.orderBy("Date").collect()
    ]
    assert rows == [
        (2021, d("2021-05-01"), 3, -2, 27, 23, 25.25, 50),
        (2021, d("2021-05-02"), 0, -5, 20, 20, 20, 0),
        (2021, d("2021-09-30"), 9, 0, 29, 27, 28, 100),
        (2022, d("2022-05-01"), 1, 0, 26, 26, 26, 100),
        (2022, d("2022-05-03"), 2, -3, 27, 22, 24.5, 50),
        (2023, d("2023-07-01"), 0, -4, 21, 21, 21, 0),
    ]


def test_f1_events_in_output_order(f1):
    rows = [
        (r.Year, r.event_id, r.event_start, r.event_end, r.duration_hours, r6(r.duration_days),
         r.Total_HDH, r.max_temp, r.mean_temp)
        for r in f1.warming_events.collect()
    ]
    assert rows == [
        (2021, 2, ts("2021-09-30 10:00"), ts("2021-09-30 23:00"), 3, 0.125, 9, 29, 28),
        (2021, 1, ts("2021-05-01 01:00"), ts("2021-05-01 02:00"), 2, 0.083333, 3, 27, 26.5),
        (2022, 1, ts("2022-05-01 00:00"), ts("2022-05-03 00:00"), 2, 0.083333, 3, 27, 26.5),
    ]


SUMMARY_EXPECTED = {
    # column: (site, 2021, 2022, 2023)
    "date_start": (d("2021-05-01"), d("2021-05-01"), d("2022-05-01"), d("2023-07-01")),
    "date_end": (d("2023-07-01"), d("2021-09-30"), d("2022-05-03"), d("2023-07-01")),
    "Total_HDH": (15, 12, 3, 0),
    "Total_CDH": (-14, -7, -3, -4),
    "Mean_HDH_daily": (2.5, 4, 1.5, 0),
    "Mean_CDH_daily": (-2.333333, -2.333333, -1.5, -4),
    "Max_HDH_daily": (9, 9, 2, 0),
    "mean_temp": (24.125, 24.416667, 25.25, 21),
    "max_temp": (29, 29, 27, 21),
    "min_temp": (20, 20, 22, 21),
    "Duration_warmest_period_days": (3, 1, 2, 0),
    "Number_warming_events": (3, 2, 1, 0),
    "Mean_warming_event_duration_days": (0.097222, 0.104167, 0.083333, 0),
    "SE_warming_event_duration_days": (0.013889, 0.020833, 0, 0),
    "n_days": (6, 3, 2, 1),
    "Site_pct_time_above": (58.333333, 62.5, 66.666667, 0),
}


def _cmp(v):
    return v if isinstance(v, dt.date) else r6(float(v))


def test_f1_site_and_annual_summary(f1):
    site = f1.site_summary.collect()
    assert len(site) == 1
    annual = f1.site_summary_annual.collect()
    assert [r.Year for r in annual] == [2021, 2022, 2023]
    assert f1.site_summary_annual.columns[:2] == ["Year", "site"]
    for col, (s, *years) in SUMMARY_EXPECTED.items():
        assert _cmp(site[0][col]) == _cmp(s), col
        assert [_cmp(r[col]) for r in annual] == [_cmp(y) for y in years], col


def _single_site(spark, tmp_path, text):
    folder = str(tmp_path)
    write_csv(folder, export_file_name("S1"), text)
    return csv_metrics(spark, folder)


def test_f2_one_event_and_none(spark, tmp_path):
    only_2022 = HEADER + "\n".join(ln for ln in lines_of(F1_CSV) if "/2022" in ln) + "\n"
    m = _single_site(spark, tmp_path / "a", only_2022)
    s = m.site_summary.first()
    a = m.site_summary_annual.first()
    assert s.Number_warming_events == 1 and s.SE_warming_event_duration_days is None
    assert a.Number_warming_events == 1 and a.SE_warming_event_duration_days == 0
    only_2023 = HEADER + "\n".join(ln for ln in lines_of(F1_CSV) if "/2023" in ln) + "\n"
    m = _single_site(spark, tmp_path / "b", only_2023)
    assert m.warming_events.count() == 0
    for r in (m.site_summary.first(), m.site_summary_annual.first()):
        assert r.Number_warming_events == 0
        assert r.Mean_warming_event_duration_days == 0
        assert r.SE_warming_event_duration_days == 0
        assert r.Duration_warmest_period_days == 0


def test_f3_time_zone_days_are_utc(spark):
    readings = spark.createDataFrame(
        [("S1", ts("2021-09-30 19:00"), 26.0), ("S1", ts("2021-09-30 20:00"), 28.0)],
        "site STRING, date_time TIMESTAMP_NTZ, value DOUBLE",
    )
    m = site_metrics(readings, tz="America/New_York")
    dates = [r.Date for r in m.hourly_data.orderBy("Hour").collect()]
    assert dates == [d("2021-09-30"), d("2021-10-01")]
    daily = m.daily_data.collect()
    assert len(daily) == 1 and daily[0].daily_HDH == 1
    assert m.site_summary.first().Total_HDH == 1
    ev = m.warming_events.collect()
    assert len(ev) == 1 and ev[0].duration_hours == 2 and ev[0].Total_HDH == 4


def test_f5_missing_values_dropped_before_hourly(spark):
    points = spark.createDataFrame(
        [
            ("Water Temp.Top@S1", ts("2021-06-01 00:00"), 26.0, ts("2021-06-01 01:00")),
            ("Water Temp.Top@S1", ts("2021-06-01 00:30"), None, ts("2021-06-01 01:00")),
            ("Water Temp.Top@S1", ts("2021-06-01 01:00"), None, ts("2021-06-01 02:00")),
            ("Water Temp.Top@S1", ts("2021-06-01 02:00"), 27.0, ts("2021-06-01 03:00")),
            ("Water Temp.Top@S1", None, 30.0, ts("2021-06-01 03:00")),
        ],
        "record_name STRING, date_time TIMESTAMP_NTZ, value DOUBLE, ingested_at TIMESTAMP_NTZ",
    )
    records = spark.createDataFrame([("Water Temp.Top@S1", "S1")], "record_name STRING, site STRING")
    assert keep_missing_points(points, records).count() == 4
    m = site_metrics(current_readings(points, records))
    assert m.hourly_data.count() == 2
    ev = m.warming_events.collect()
    assert len(ev) == 1 and ev[0].duration_hours == 2 and ev[0].Total_HDH == 3


def test_f6_nothing_in_season(spark, tmp_path):
    m = _single_site(spark, tmp_path, HEADER + "1/15/2021 0:00,30,,,\n")
    assert m.raw_data.count() == 1
    for name, df in m.tables().items():
        assert df.count() == 0, name
    assert "Total_HDH" in m.site_summary.columns


def test_f7_sites_and_files_in_one_scan(spark, tmp_path, f1):
    folder = str(tmp_path / "many")
    write_csv(folder, export_file_name("S1"), F1_CSV)
    shuffled = lines_of(F1_CSV)
    random.Random(7).shuffle(shuffled)
    write_csv(folder, export_file_name("S2", "Bottom"), HEADER + "\n".join(shuffled) + "\n")
    m = csv_metrics(spark, folder)
    one = {tuple(r)[1:] for r in f1.site_summary_annual.drop("site").collect()}
    for site in ("S1", "S2"):
        got = {tuple(r)[1:] for r in m.site_summary_annual.where(F.col("site") == site).drop("site").collect()}
        assert got == one


def test_columns_are_bound_by_name(spark, tmp_path):
    """Made-up files: the two needed columns only, another order with an extra column, and a short row."""
    folder = str(tmp_path / "layouts")
    write_csv(folder, export_file_name("S1"), "timestamp,value\n5/1/2021 0:00,20\n5/1/2021 1:00,21\n")
    write_csv(folder, export_file_name("S2"), 'battery,value,timestamp\n"3,1",22,5/1/2021 2:00\n,23,5/1/2021 3:00\n')
    write_csv(folder, export_file_name("S3"), HEADER + "5/1/2021 4:00,24\n")
    raw = export_raw_data(read_export_csv(spark, folder))
    got = {(r.site, r.date_time.hour, r.value, r.battery) for r in raw.collect()}
    assert got == {("S1", 0, 20.0, None), ("S1", 1, 21.0, None), ("S2", 2, 22.0, "3,1"), ("S2", 3, 23.0, None), ("S3", 4, 24.0, None)}
    assert {"grade", "approval", "comment", "battery"} <= set(raw.columns)
    named = export_raw_data(read_export_csv(spark, folder, site="Pier"))
    assert [r.site for r in named.select("site").distinct().collect()] == ["Pier"]
    write_csv(folder, export_file_name("S4"), "time,value\n5/1/2021 0:00,20\n")
    with pytest.raises(ValueError, match="S4"):
        read_export_csv(spark, folder)


def test_current_value_ties_prefer_largest_valid(spark):
    t0, t1 = ts("2021-06-01 00:00"), ts("2021-06-02 00:00")
    points = spark.createDataFrame(
        [
            ("r", t0, 20.0, t0),
            ("r", t0, 21.0, t1),
            ("r", t0, None, t1),
            ("r", t0, float("nan"), t1),
            ("r", t0, 22.0, t1),
            ("r", t1, 25.0, t0),
            ("r", t1, None, t1),
            ("r", None, 30.0, t1),
        ],
        "record_name STRING, date_time TIMESTAMP_NTZ, value DOUBLE, ingested_at TIMESTAMP_NTZ",
    )
    cur = {r.date_time: r.value for r in current_points(points).collect()}
    assert cur == {t0: 22.0}
    with_missing = {r.date_time: r.value for r in current_points(points, keep_invalid=True).collect()}
    assert with_missing[t0] == 22.0 and with_missing[t1] is None


def test_results_do_not_depend_on_session_zone(spark, f1):
    before = sorted(tuple(r) for r in f1.hourly_data.collect())
    events = sorted(tuple(r) for r in f1.warming_events.collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(tuple(r) for r in f1.hourly_data.collect()) == before
        assert sorted(tuple(r) for r in f1.warming_events.collect()) == events
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
