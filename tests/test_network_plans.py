"""Plans over the whole network against DuckDB SQL, and heatwaves of a made-up series."""

from __future__ import annotations

import datetime as dt

import pytest

from heatwatch.plans import heatwaves, logger_agreement, network_summary, season_revisions, sensor_checks
from tests.compare import assert_same, duck

PLANS = [
    (heatwaves.heatwave_days, heatwaves.HEATWAVE_DAYS_SQL),
    (logger_agreement.logger_agreement, logger_agreement.LOGGER_AGREEMENT_SQL),
    (network_summary.network_annual_summary, network_summary.NETWORK_ANNUAL_SUMMARY_SQL),
    (season_revisions.season_close_revisions, season_revisions.SEASON_CLOSE_REVISIONS_SQL),
    (sensor_checks.export_sensor_checks, sensor_checks.EXPORT_SENSOR_CHECKS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(("plan", "sql"), PLANS, ids=lambda x: getattr(x, "__name__", ""))
def test_plan_matches_sql(spark, data_root, plan, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_same(plan(spark, folder), duck(folder), sql)


def test_spells_two_days_apart_are_one_heatwave(spark):
    start = dt.date(2021, 6, 1)
    unusual = [1] * 5 + [0] * 2 + [1] * 5 + [0] * 3 + [1] * 5 + [0] * 2 + [1] * 4
    days = spark.createDataFrame(
        [("S1", start + dt.timedelta(days=i), bool(u)) for i, u in enumerate(unusual)], "site STRING, Date DATE, unusual BOOLEAN"
    )
    got = {(r.Date - start).days: r.heatwave_id for r in heatwaves.heatwave_dates(days).collect()}
    assert got == dict.fromkeys(range(12), 1) | dict.fromkeys(range(15, 20), 2)
