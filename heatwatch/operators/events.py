"""Warming and cooling events: runs of consecutive observed hours on one side of the threshold.

Runs are defined by adjacent *rows*, not adjacent clock hours: the previous
observed hour of a site-year counts however far back it lies, so gaps do not
end an event, and ``duration_hours`` counts rows. One window sort per
site-year serves both the onset test and the running event number; a
site-year holds at most one season of hours, so window partitions stay small
however many sites or readings the network has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions import hours_between

EVENT_KEYS = ("site", "Year")


def label_runs(
    hourly_m: DataFrame,
    flag: Column,
    keys: tuple[str, ...] = EVENT_KEYS,
    max_gap_hours: int | None = None,
) -> DataFrame:
    """Number the runs of hours where ``flag`` holds, 1.. by start within each key.

    Adds ``_in`` (the flag) and ``event_id`` (the running count of onsets) to
    every hour. An onset is a flagged hour whose previous observed hour is
    absent or not flagged, or, with ``max_gap_hours``, lies more than that many
    hours back.
    """
    w = Window.partitionBy(*keys).orderBy("Hour")
    flagged = hourly_m.withColumn("_in", F.coalesce(flag, F.lit(False)))
    onset = F.col("_in") & ~F.coalesce(F.lag("_in", 1).over(w), F.lit(False))
    if max_gap_hours is not None:
        gap = hours_between(F.lag("Hour", 1).over(w), F.col("Hour"))
        onset = onset | (F.col("_in") & F.coalesce(gap > max_gap_hours, F.lit(False)))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("_onset", onset).withColumn(
        "event_id", F.sum(F.col("_onset").cast("long")).over(running)
    )


def event_hours(hourly_m: DataFrame, max_gap_hours: int | None = None) -> DataFrame:
    """Hot hours labelled with the warming event they belong to."""
    labelled = label_runs(hourly_m, F.col("above_thresh"), max_gap_hours=max_gap_hours)
    return labelled.where("_in").drop("_in", "_onset")


def event_onsets(hourly_m: DataFrame) -> DataFrame:
    """The first hour of every warming event: site, Year, Hour and event_id."""
    labelled = label_runs(hourly_m, F.col("above_thresh"))
    return labelled.where("_onset").select("site", "Year", "Hour", "event_id")


def summarize_warming_events(hours: DataFrame) -> DataFrame:
    """One row per (site, Year, event_id) of labelled hot hours."""
    return (
        hours.groupBy("site", "Year", "event_id")
        .agg(
            F.min("Hour").alias("event_start"),
            F.max("Hour").alias("event_end"),
            F.count(F.lit(1)).alias("duration_hours"),
            F.sum("HDH_hour").alias("Total_HDH"),
            F.max("hourly_temp").alias("max_temp"),
            F.avg("hourly_temp").alias("mean_temp"),
        )
        .select(
            "Year",
            "event_id",
            "site",
            "event_start",
            "event_end",
            "duration_hours",
            (F.col("duration_hours") / 24.0).alias("duration_days"),
            "Total_HDH",
            "max_temp",
            "mean_temp",
        )
    )


def order_warming_events(events: DataFrame) -> DataFrame:
    """Each year's events by falling HDH; ties stay chronological."""
    return events.orderBy("site", "Year", F.desc("Total_HDH"), "event_id")


def warming_events(hourly_m: DataFrame, max_gap_hours: int | None = None) -> DataFrame:
    """Warming events per site and year, unordered (see ``order_warming_events``)."""
    return summarize_warming_events(event_hours(hourly_m, max_gap_hours))


def cooling_events(hourly_m: DataFrame, threshold: float | Column) -> DataFrame:
    """Runs of consecutive observed hours strictly below the threshold.

    The mirror of warming events; an hour exactly at the threshold is neither
    warm nor cool and ends a run.
    """
    th = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    labelled = label_runs(hourly_m, F.col("hourly_temp") < th).where("_in")
    return (
        labelled.groupBy("site", "Year", "event_id")
        .agg(
            F.min("Hour").alias("event_start"),
            F.max("Hour").alias("event_end"),
            F.count(F.lit(1)).alias("duration_hours"),
            F.sum("CDH_hour").alias("Total_CDH"),
            F.min("hourly_temp").alias("min_temp"),
            F.avg("hourly_temp").alias("mean_temp"),
        )
        .select(
            "Year",
            "event_id",
            "site",
            "event_start",
            "event_end",
            "duration_hours",
            (F.col("duration_hours") / 24.0).alias("duration_days"),
            "Total_CDH",
            "min_temp",
            "mean_temp",
        )
    )


def events_across_gaps(events: DataFrame) -> DataFrame:
    """Events whose clock span is longer than their number of hot hours."""
    span = hours_between(F.col("event_start"), F.col("event_end")) + 1
    return (
        events.withColumn("span_hours", span)
        .where(F.col("span_hours") > F.col("duration_hours"))
        .select(
            "site",
            "Year",
            "event_id",
            "duration_hours",
            "span_hours",
            (F.col("span_hours") - F.col("duration_hours")).alias("missing_hours"),
        )
    )


def top_events(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` events with the largest HDH over all sites and years, ranked 1..k.

    The limit is the feature: a global top-k runs as per-partition top-k plus a
    merge of at most ``k`` rows per partition, without a full sort.
    """
    order = [F.desc("Total_HDH"), F.asc("site"), F.asc("Year"), F.asc("event_id")]
    top = events.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "site",
        "Year",
        "event_id",
        "event_start",
        "duration_hours",
        "Total_HDH",
    )


# Event duration classes in hours: label, lowest and highest duration.
DURATION_CLASSES = (
    ("1", 1, 1),
    ("2-3", 2, 3),
    ("4-6", 4, 6),
    ("7-12", 7, 12),
    ("13-24", 13, 24),
    ("25+", 25, None),
)


def duration_histogram(events: DataFrame) -> DataFrame:
    """Events per site and duration class, with their summed HDH."""
    d = F.col("duration_hours")
    cls = None
    for label, lo, hi in DURATION_CLASSES:
        cond = d >= lo if hi is None else d.between(lo, hi)
        cls = F.when(cond, F.lit(label)) if cls is None else cls.when(cond, F.lit(label))
    return (
        events.withColumn("duration_class", cls)
        .groupBy("site", "duration_class")
        .agg(F.count(F.lit(1)).alias("n_events"), F.sum("Total_HDH").alias("Total_HDH"))
    )
