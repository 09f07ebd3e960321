"""The metrics pipeline: canonical readings to the six report tables.

``site_metrics`` declares one lazy plan per table. Every table after the
hourly one branches off it (daily rows, warm-day runs, events, the share of
hot hours). Spark reuses an exchange across branches only when their plans
are equal after column pruning, which they often are not, so without help the
raw readings would be read and shuffled once per branch. Given a ``store``
folder, the hourly table is written there first and every branch reads it
back: the raw readings are then read once, and a lost executor costs a re-read
of the written hourly files rather than a rerun from raw data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from heatwatch.operators import events as ev
from heatwatch.operators import summary as sm
from heatwatch.operators.daily import daily_metrics
from heatwatch.operators.hourly import hourly_means, hourly_metrics
from heatwatch.session import write_and_read
from heatwatch.settings import DEFAULT_THRESHOLD, DEFAULT_TZ, SEASON_MONTHS


@dataclass(frozen=True)
class SiteMetrics:
    """The six tables of one metrics run, all lazy."""

    raw_data: DataFrame
    hourly_data: DataFrame
    daily_data: DataFrame
    warming_events: DataFrame
    site_summary: DataFrame
    site_summary_annual: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The report tables by name (``raw_data`` is kept out of reports)."""
        return {
            "hourly_data": self.hourly_data,
            "daily_data": self.daily_data,
            "warming_events": self.warming_events,
            "site_summary": self.site_summary,
            "site_summary_annual": self.site_summary_annual,
        }


def site_metrics(
    readings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    months: tuple[int, ...] = SEASON_MONTHS,
    tz: str = DEFAULT_TZ,
    raw_data: DataFrame | None = None,
    store: str | None = None,
) -> SiteMetrics:
    """Compute all six metric tables for every site in ``readings``.

    ``readings`` are canonical (site, date_time, value) rows with missing values
    already removed; ``raw_data`` is the uncleaned input to pass through, and
    defaults to the readings. With ``store`` (a fresh folder every executor
    can read), the hourly table is written there once, eagerly, and the other
    tables are built from the written copy. Outside UTC, daily rows whose UTC date leaves the
    season are dropped, while events and percentages keep those hours.
    """
    hourly = hourly_metrics(hourly_means(readings, months), threshold, tz)
    if store is not None:
        hourly = write_and_read(hourly, f"{store}/hourly_data")
    utc = tz is None or tz.upper() == "UTC"
    daily = daily_metrics(hourly, None if utc else months)
    events = ev.warming_events(hourly)
    return SiteMetrics(
        raw_data=readings if raw_data is None else raw_data,
        hourly_data=hourly,
        daily_data=daily,
        warming_events=ev.order_warming_events(events),
        site_summary=sm.site_summary(hourly, daily, events),
        site_summary_annual=sm.annual_summary(hourly, daily, events).orderBy("site", "Year"),
    )
