"""Season filter, hourly resampling and hourly degree-hours.

Readings are averaged to clock hours with an unweighted mean: repeated
readings and readings of several loggers at one site all count, and hours
without readings get no row. The aggregation is partial on the map side, so
only one row per (site, hour) and input partition crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.functions import exact_mean, floor_hour, utc_date
from heatwatch.settings import DEFAULT_THRESHOLD, SEASON_MONTHS


def as_threshold(threshold: float | Column) -> Column:
    """A threshold given as a number or as a per-row column."""
    return threshold if isinstance(threshold, Column) else F.lit(float(threshold))


def season_filter(
    df: DataFrame, months: tuple[int, ...] = SEASON_MONTHS, ts_col: str = "date_time"
) -> DataFrame:
    """Keep rows whose wall-clock month is in the season (May-September by default)."""
    return df.where(F.month(F.col(ts_col)).isin(*months))


def hourly_means(
    readings: DataFrame,
    months: tuple[int, ...] = SEASON_MONTHS,
    keys: tuple[str, ...] = ("site",),
) -> DataFrame:
    """Unweighted mean of in-season readings per key and clock hour.

    Returns ``*keys, Hour, hourly_temp, n_readings``. Extra ``keys`` (such as a
    site's zone or threshold, which are functions of the site) ride along.
    """
    return (
        season_filter(readings, months)
        .groupBy(*keys, floor_hour(F.col("date_time")).alias("Hour"))
        .agg(exact_mean(F.col("value")).alias("hourly_temp"), F.count(F.lit(1)).alias("n_readings"))
    )


def hourly_metrics(
    hourly: DataFrame,
    threshold: float | Column = DEFAULT_THRESHOLD,
    tz: str | Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Degree-hours and the above-threshold flag for each hourly mean.

    ``HDH_hour`` is the excess over the threshold (never negative), ``CDH_hour``
    the signed shortfall (never positive); an hour exactly at the threshold is
    not hot and adds to neither. ``Year`` is the hour's wall-clock year and
    ``Date`` the UTC calendar date of the hour's start when clocks run in ``tz``.
    """
    t = F.col("hourly_temp")
    th = as_threshold(threshold)
    zone = None if tz is None or (isinstance(tz, str) and tz.upper() == "UTC") else tz
    return hourly.select(
        "site",
        "Hour",
        "hourly_temp",
        F.year("Hour").cast("long").alias("Year"),
        F.greatest(t - th, F.lit(0.0)).alias("HDH_hour"),
        F.least(t - th, F.lit(0.0)).alias("CDH_hour"),
        (t > th).alias("above_thresh"),
        utc_date(F.col("Hour"), zone).alias("Date"),
        *keep,
    )


def threshold_series(hourly_m: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Chart data: each hour's temperature, the same value only where hot, and the threshold."""
    return hourly_m.select(
        "site",
        "Hour",
        "hourly_temp",
        F.when(F.col("above_thresh"), F.col("hourly_temp")).alias("hot_temp"),
        F.lit(float(threshold)).alias("threshold"),
    )
