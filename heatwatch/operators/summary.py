"""Heat summaries at whole-record (site) and annual (site, Year) grain.

Both grains share one builder; they differ only in their keys and in the
standard error of a single event, which the whole-record summary leaves NULL
(a sample deviation of one value is undefined) and the annual summary reports
as 0. Every input is already one row per day, hour or event, so the joins
here are between small aggregated tables keyed the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.operators.daily import warm_runs
from heatwatch.operators.events import label_runs

SITE_KEYS = ("site",)
ANNUAL_KEYS = ("site", "Year")


def pct_above(hourly_m: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Observed hours, hot hours and percent hot per key, weighted by hours."""
    return (
        hourly_m.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.count_if("above_thresh").alias("hot_hours"),
        )
        .withColumn("pct_time_above", F.col("hot_hours") * 100.0 / F.col("hours"))
    )


def observed_years(daily: DataFrame) -> DataFrame:
    """Years with daily data per site, and how many days each has."""
    return daily.groupBy("site", "Year").agg(F.count(F.lit(1)).alias("n_days"))


def _event_aggregates(events: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg("duration_days").alias("mean_days"),
        (F.stddev_samp("duration_days") / F.sqrt(F.count(F.lit(1)))).alias("se_days"),
    )


def _zero_filled(single_se_zero: bool) -> list[Column]:
    """Event columns zero-filled: keys without events (count NULL or 0) get count, mean and SE 0.

    A single event's SE is NULL unless ``single_se_zero``.
    """
    none = F.coalesce(F.col("n_events"), F.lit(0)) == 0
    se = F.coalesce("se_days", F.lit(0.0)) if single_se_zero else F.when(none, F.lit(0.0)).otherwise(
        F.col("se_days")
    )
    return [
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("mean_days", F.lit(0.0)).alias("mean_days"),
        se.alias("se_days"),
    ]


def run_stats(
    hourly_m: DataFrame, flag: Column, keys: tuple[str, ...], single_se_zero: bool
) -> DataFrame:
    """Count, mean duration in days and SE of the runs where ``flag`` holds, per key.

    Every key with hours gets a row, in one pass over the hours: runs are
    numbered by one window per site-year, and grouping by (site, Year, run)
    yields each run's flagged hours. The numbering rows before a site-year's
    first run, and the unflagged hours after each run, form groups with zero
    flagged hours; they carry no run but keep the key present, so no second
    branch has to list the keys.
    """
    labelled = label_runs(hourly_m, flag)
    per_run = labelled.groupBy("site", "Year", "event_id").agg(F.count_if("_in").alias("_hours"))
    days = F.when(F.col("_hours") > 0, F.col("_hours") / 24.0)
    stats = per_run.groupBy(*keys).agg(
        F.count(days).alias("n_events"),
        F.avg(days).alias("mean_days"),
        (F.stddev_samp(days) / F.sqrt(F.count(days))).alias("se_days"),
    )
    return stats.select(*keys, *_zero_filled(single_se_zero))


def day_stats(daily: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Whole-grain roll-up of daily rows."""
    return daily.groupBy(*keys).agg(
        F.min("Date").alias("date_start"),
        F.max("Date").alias("date_end"),
        F.sum("daily_HDH").alias("Total_HDH"),
        F.sum("daily_CDH").alias("Total_CDH"),
        F.avg("daily_HDH").alias("Mean_HDH_daily"),
        F.avg("daily_CDH").alias("Mean_CDH_daily"),
        F.max("daily_HDH").alias("Max_HDH_daily"),
        F.avg("mean_temp").alias("mean_temp"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        F.count(F.lit(1)).alias("n_days"),
    )


def heat_summary(
    hourly_m: DataFrame, daily: DataFrame, events: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """The heat summary at the grain of ``keys``: ``("site",)`` or ``("site", "Year")``.

    Means and extremes of temperature come from daily rows (a mean of daily
    means); the percentage of hot hours comes from hourly rows, never from days.
    """
    annual = "Year" in keys
    days = day_stats(daily, keys)
    runs = warm_runs(daily, keys)
    # Every key with days is a summary row, so event statistics join straight
    # onto the day roll-up and are zero-filled there, without a separate branch
    # that lists the keys.
    stats = _event_aggregates(events, keys)
    pct = pct_above(hourly_m, keys).select(*keys, F.col("pct_time_above").alias("Site_pct_time_above"))
    k = list(keys)
    joined = days.join(runs, k, "left").join(stats, k, "left").join(pct, k, "left")
    n_events, mean_days, se_days = _zero_filled(annual)
    return joined.select(
        *(["Year", "site"] if annual else ["site"]),
        "date_start",
        "date_end",
        "Total_HDH",
        "Total_CDH",
        "Mean_HDH_daily",
        "Mean_CDH_daily",
        "Max_HDH_daily",
        "mean_temp",
        "max_temp",
        "min_temp",
        F.coalesce("longest_run", F.lit(0)).cast("long").alias("Duration_warmest_period_days"),
        n_events.alias("Number_warming_events"),
        mean_days.alias("Mean_warming_event_duration_days"),
        se_days.alias("SE_warming_event_duration_days"),
        "n_days",
        "Site_pct_time_above",
    )


def site_summary(hourly_m: DataFrame, daily: DataFrame, events: DataFrame) -> DataFrame:
    """Whole-record heat summary, one row per site with in-season data."""
    return heat_summary(hourly_m, daily, events, SITE_KEYS)


def annual_summary(hourly_m: DataFrame, daily: DataFrame, events: DataFrame) -> DataFrame:
    """Annual heat summary, one row per site and observed year, unordered."""
    return heat_summary(hourly_m, daily, events, ANNUAL_KEYS)
