"""Daily roll-up of hourly metrics, warm-day runs and day-level windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def daily_metrics(hourly_m: DataFrame, months: tuple[int, ...] | None = None) -> DataFrame:
    """Per site, Year and Date: degree-hour sums, hourly extremes and mean, percent hot.

    The percentage counts observed hours only. With ``months``, days whose
    (UTC) date falls outside those months are dropped afterwards; that only
    matters when clocks run in a zone other than UTC.
    """
    daily = hourly_m.groupBy("site", "Year", "Date").agg(
        F.sum("HDH_hour").alias("daily_HDH"),
        F.sum("CDH_hour").alias("daily_CDH"),
        F.max("hourly_temp").alias("max_temp"),
        F.min("hourly_temp").alias("min_temp"),
        F.avg("hourly_temp").alias("mean_temp"),
        (F.avg(F.col("above_thresh").cast("double")) * 100.0).alias("pct_time_above"),
    )
    if months is not None:
        daily = daily.where(F.month("Date").isin(*months))
    return daily


def warm_runs(daily: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Longest run of consecutive daily rows with positive HDH per key; 0 without warm days.

    Rows, not calendar days, are consecutive: missing days (and, for a
    whole-record key, winters) do not break a run. A run id is the running
    count of non-warm rows; warm rows sharing it form one run. Both aggregates
    group by supersets of the window key, so the window's partitioning is reused.
    """
    order = ["Date"] if "Year" in keys else ["Year", "Date"]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    warm = F.col("daily_HDH") > 0
    return (
        daily.select(*keys, *[c for c in order if c not in keys], warm.alias("_warm"))
        .withColumn("_run", F.sum((~F.col("_warm")).cast("long")).over(w))
        .groupBy(*keys, "_run")
        .agg(F.count_if("_warm").alias("_len"))
        .groupBy(*keys)
        .agg(F.max("_len").cast("long").alias("longest_run"))
    )


def gap_limited_warm_runs(daily: DataFrame, max_missing_days: int = 1) -> DataFrame:
    """Longest run of warm days per site and year, where a longer gap ends a run.

    Consecutive daily rows with positive HDH form a run as in ``warm_runs``,
    except that more than ``max_missing_days`` missing dates between two
    observed days start a new run. Site-years without warm days get 0. The
    window and both aggregates share the (site, Year) partitioning.
    """
    w = Window.partitionBy("site", "Year").orderBy("Date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    warm = F.col("_warm")
    gap = F.date_diff(F.col("Date"), F.lag("Date").over(w)) - 1
    start = warm & (
        ~F.coalesce(F.lag(warm).over(w), F.lit(False))
        | F.coalesce(gap > max_missing_days, F.lit(False))
    )
    return (
        daily.select("site", "Year", "Date", (F.col("daily_HDH") > 0).alias("_warm"))
        .withColumn("_start", start)
        .withColumn("_run", F.sum(F.col("_start").cast("long")).over(running))
        .groupBy("site", "Year", "_run")
        .agg(F.count_if("_warm").alias("_len"))
        .groupBy("site", "Year")
        .agg(F.max("_len").cast("long").alias("longest_run"))
    )


def cumulative_hdh(daily: DataFrame) -> DataFrame:
    """Season-to-date HDH: running total of daily HDH within each site-year."""
    w = Window.partitionBy("site", "Year").orderBy("Date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "site", "Year", "Date", "daily_HDH", F.sum("daily_HDH").over(w).alias("cum_HDH")
    )


def rolling_mean_temp(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily mean temperature over observed dates of a site.

    The window is a range over the day number, so missing days shrink it
    rather than stretching it; windows cross years.
    """
    w = Window.partitionBy("site").orderBy(F.col("_day")).rangeBetween(-(days - 1), 0)
    return (
        daily.withColumn("_day", F.unix_date("Date"))
        .select(
            "site",
            "Date",
            "mean_temp",
            F.avg("mean_temp").over(w).alias("mean_7d"),
            F.count(F.lit(1)).over(w).alias("days_in_window"),
        )
    )


def first_last_hot_day(hourly_m: DataFrame) -> DataFrame:
    """Per site and year with a hot hour: first and last hot date, hot-day count, first hot hour."""
    return (
        hourly_m.where("above_thresh")
        .groupBy("site", "Year")
        .agg(
            F.min("Date").alias("first_hot_date"),
            F.max("Date").alias("last_hot_date"),
            F.count_distinct("Date").alias("hot_days"),
            F.min("Hour").alias("first_hot_hour"),
        )
    )
