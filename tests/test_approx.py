"""Approximate jobs against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from heatwatch.plans import jobs
from heatwatch.plans.reference_sql import HOURLY_METRICS_SQL
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, duck(d)


def test_approx_observed_hours_within_error(spark, tables):
    d, con = tables
    exact = dict(
        con.execute(
            """SELECT record_name, count(DISTINCT date_trunc('hour', date_time)) FROM series_points
               WHERE date_time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY record_name"""
        ).fetchall()
    )
    got = {r.record_name: r.approx_hours for r in jobs.approx_observed_hours(spark, d).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        bound = 0.05 * n if n > 100 else 5
        assert abs(got[name] - n) <= bound, (name, got[name], n)


def test_approx_quantiles_within_rank_error(spark, tables):
    d, con = tables
    groups = defaultdict(list)
    for site, year, t in con.execute(
        f"SELECT site, Year, hourly_temp FROM ({HOURLY_METRICS_SQL})"
    ).fetchall():
        groups[(site, year)].append(t)
    rows = jobs.approx_hourly_temp_quantiles(spark, d).collect()
    assert {(r.site, r.Year) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r.site, r.Year)])
        n = len(values)
        assert r.n_hours == n
        assert r.p10 <= r.p50 <= r.p90
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = bisect.bisect_left(values, p - 1e-9)
            hi = bisect.bisect_right(values, p + 1e-9)
            assert hi > lo, ("not a value of the group", r.site, r.Year, q, p)
            # Ranks lo+1..hi hold this value; one of them must lie near q*n.
            target = q * n
            nearest = min(max(target, lo + 1), hi)
            assert abs(nearest - target) <= 0.01 * n + 1, (r.site, r.Year, q, p, lo, hi, n)
