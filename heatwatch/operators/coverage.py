"""Coverage of the season by each record's observed hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions import floor_hour, hours_between
from heatwatch.operators.events import label_runs
from heatwatch.operators.hourly import season_filter
from heatwatch.settings import SEASON_HOURS, SEASON_MONTHS


def record_hours(readings: DataFrame) -> DataFrame:
    """Distinct clock hours with a reading per record."""
    return readings.select("record_name", floor_hour(F.col("date_time")).alias("Hour")).distinct()


def season_coverage(readings: DataFrame, months: tuple[int, ...] = SEASON_MONTHS) -> DataFrame:
    """Per record and year: observed in-season hours, share of the season and longest gap."""
    hours = record_hours(season_filter(readings, months)).withColumn(
        "Year", F.year("Hour").cast("long")
    )
    w = Window.partitionBy("record_name", "Year").orderBy("Hour")
    gaps = hours.withColumn("_gap", hours_between(F.lag("Hour").over(w), F.col("Hour")))
    return gaps.groupBy("record_name", "Year").agg(
        F.count(F.lit(1)).alias("observed_hours"),
        (F.count(F.lit(1)) * 100.0 / SEASON_HOURS).alias("coverage_pct"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap_hours"),
    )


def approx_observed_hours(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct observed clock hours per record.

    A fixed-size sketch per record replaces a distinct over all hours, so the
    cost stays flat however long the record is.
    """
    return readings.groupBy("record_name").agg(
        F.approx_count_distinct(floor_hour(F.col("date_time")), rsd).alias("approx_hours")
    )


def coverage_weighted_summary(hourly_m: DataFrame, low_pct: float = 50.0) -> DataFrame:
    """Annual HDH and event count per site with the observed share of the season beside them.

    ``observed_hours`` counts hours with a mean, ``coverage_pct`` relates them
    to the season's hours, ``HDH_per_observed_hour`` normalises the total, and
    ``low_coverage`` flags years observed for less than ``low_pct`` percent.
    Events are numbered by one window per site-year; the aggregate groups by
    the same keys, so it needs no second shuffle.
    """
    labelled = label_runs(hourly_m, F.col("above_thresh"))
    per_year = labelled.groupBy("site", "Year").agg(
        F.sum("HDH_hour").alias("Total_HDH"),
        F.coalesce(F.max("event_id"), F.lit(0)).cast("long").alias("Number_warming_events"),
        F.count(F.lit(1)).alias("observed_hours"),
    )
    coverage = F.col("observed_hours") * 100.0 / SEASON_HOURS
    return per_year.select(
        "site",
        "Year",
        "Total_HDH",
        "Number_warming_events",
        "observed_hours",
        coverage.alias("coverage_pct"),
        (F.col("Total_HDH") / F.col("observed_hours")).alias("HDH_per_observed_hour"),
        (coverage < F.lit(float(low_pct))).alias("low_coverage"),
    )
