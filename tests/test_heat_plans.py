"""Plans over the hours of the stored series, against DuckDB SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations
from statistics import median

import pytest

from heatwatch.plans import gap_filling, heat_trend, regional_heat, stored_quantiles
from tests.compare import assert_same, duck

PLANS = [
    (gap_filling.gap_filled_annual_summary, gap_filling.GAP_FILLED_ANNUAL_SUMMARY_SQL),
    (regional_heat.regional_heat_periods, regional_heat.REGIONAL_HEAT_PERIODS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(("plan", "sql"), PLANS, ids=lambda x: getattr(x, "__name__", ""))
def test_plan_matches_sql(spark, data_root, plan, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_same(plan(spark, folder), duck(folder), sql)


def expected_trend(years):
    pairs = [((b[1] - a[1]) / (b[0] - a[0])) for a, b in combinations(sorted(years), 2)]
    if not pairs:
        return None, 0, None
    s = sum((p > 0) - (p < 0) for p in pairs)
    n, heats = len(years), [h for _, h in years]
    ties = sum(t * (t - 1) * (2 * t + 5) for t in (heats.count(h) for h in set(heats)))
    v = (n * (n - 1) * (2 * n + 5) - ties) / 18
    return median(pairs), s, 1 if s == 0 else math.erfc((abs(s) - 1) / math.sqrt(v) / math.sqrt(2))


def test_trends_of_stored_and_made_up_years(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stored = {}
    for site, year, heat in duck(folder).execute(heat_trend.ANNUAL_HEAT_SQL).fetchall():
        stored.setdefault(site, []).append((year, heat))
    made = {"rising": [(y, y * 1.5) for y in range(1990, 2030)], "flat": [(1, 2.0), (2, 2.0), (5, 2.0)], "one": [(3, 1.0)]}
    made["ties"] = [(y, float(y // 2 % 5)) for y in range(12)]
    annual = spark.createDataFrame([(s, y, h) for s, years in made.items() for y, h in years], "site STRING, Year BIGINT, heat DOUBLE")
    for given, rows in ((stored, heat_trend.annual_heat_trend(spark, folder)), (made, heat_trend.trend(annual))):
        rows = {r.site: r for r in rows.collect()}
        assert rows.keys() == given.keys()
        for site, years in given.items():
            slope, s, p = expected_trend(years)
            assert (rows[site].n_years, rows[site].S) == (len(years), s)
            assert rows[site].slope == (slope if slope is None else pytest.approx(slope, abs=1e-9))
            assert rows[site].p_value == (p if p is None else pytest.approx(p, abs=1e-12))


def test_quantiles_of_spans_are_within_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = stored_quantiles.multi_year_temp_quantiles(spark, folder).toPandas()
    quantiles = rows.melt(["site", "from_year", "to_year", "hours"], ["p10", "p50", "p90"], "p", "value")
    con = duck(folder)
    con.register("quantiles", quantiles)
    ranks = con.execute(stored_quantiles.TEMPERATURE_RANKS_SQL).df()
    assert len(ranks) == len(quantiles) > 0 and (ranks.hours == ranks.n).all()
    p = ranks.p.str[1:].astype(float) / 100
    assert (ranks.upto >= p - 0.01).all() and (ranks.below <= p + 0.01).all()


def test_periods_may_pass_from_site_to_site(spark):
    """Two sites at every moment, though neither pair lasts; and a moment without overlap ends a period."""
    start = dt.datetime(2021, 7, 1)
    spans = [(0, 5), (0, 3), (3, 8), (5, 9), (9, 12), (10, 11)]
    rows = [("bay", start + dt.timedelta(hours=a), start + dt.timedelta(hours=b)) for a, b in spans]
    got = regional_heat.shared_periods(spark.createDataFrame(rows, "region STRING, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ"), "region")
    hour = lambda t: (t - start).total_seconds() / 3600
    assert sorted((r.n, hour(r.period_start), hour(r.period_end)) for r in got.collect()) == [(2, 0, 8), (2, 10, 11)]
