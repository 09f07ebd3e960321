"""Invariants of the metrics over generated series (values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heatwatch.operators.daily import warm_runs
from heatwatch.plans.pipeline import site_metrics

START = dt.datetime(2021, 5, 1)

# Readings as (site, hours after May 1 of a year offset, minute, value in sixteenths of a degree).
reading = st.tuples(
    st.sampled_from(["A", "B"]),
    st.integers(0, 2),
    st.integers(0, 24 * 160),
    st.sampled_from([0, 15, 30, 45]),
    st.integers(16 * 18, 16 * 32),
)


def _frame(spark, rows, partitions=2):
    data = [
        (s, START.replace(year=2021 + y) + dt.timedelta(hours=h, minutes=m), v / 16.0)
        for s, y, h, m, v in rows
    ]
    return spark.createDataFrame(data, "site STRING, date_time TIMESTAMP_NTZ, value DOUBLE").repartition(partitions)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=120))
def test_invariants(spark, rows):
    m = site_metrics(_frame(spark, rows))
    hourly = m.hourly_data
    bad = hourly.where(F.abs(F.col("HDH_hour") + F.col("CDH_hour") - (F.col("hourly_temp") - 25)) > 1e-9)
    assert bad.count() == 0

    def total(df, col):
        return {r[0]: r[1] for r in df.groupBy("site").agg(F.sum(col)).collect()}

    from_hours = total(hourly, "HDH_hour")
    for df, col in [
        (m.daily_data, "daily_HDH"),
        (m.site_summary_annual, "Total_HDH"),
        (m.site_summary, "Total_HDH"),
    ]:
        got = total(df, col)
        assert set(got) == set(from_hours)
        assert all(abs(got[s] - from_hours[s]) < 1e-6 for s in got)
    ev = m.warming_events.groupBy("site", "Year").agg(
        F.sum("duration_hours").alias("h"), F.count(F.lit(1)).alias("n"), F.max("event_id").alias("mx")
    )
    hot = hourly.where("above_thresh").groupBy("site", "Year").agg(F.count(F.lit(1)).alias("h"))
    assert sorted((r.site, r.Year, r.h) for r in ev.collect()) == sorted(tuple(r) for r in hot.collect())
    assert all(r.n == r.mx for r in ev.collect())
    whole = {r.site: r.longest_run for r in warm_runs(m.daily_data, ("site",)).collect()}
    for r in warm_runs(m.daily_data, ("site", "Year")).collect():
        assert r.longest_run <= whole[r.site]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=80), st.integers(1, 5))
def test_order_partitions_and_other_sites_do_not_matter(spark, rows, parts):
    one = sorted(map(tuple, site_metrics(_frame(spark, rows, 1)).site_summary_annual.collect()))
    many = sorted(map(tuple, site_metrics(_frame(spark, list(reversed(rows)), parts)).site_summary_annual.collect()))
    assert one == many
    only_a = [r for r in rows if r[0] == "A"]
    if only_a:
        alone = site_metrics(_frame(spark, only_a)).site_summary_annual.where(F.col("site") == "A")
        mixed = site_metrics(_frame(spark, rows)).site_summary_annual.where(F.col("site") == "A")
        assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, mixed.collect()))
