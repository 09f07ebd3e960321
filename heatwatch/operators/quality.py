"""Data-quality checks on raw export lines and stored series points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions import (
    label_from_record_name,
    minutes_between,
    record_name_from_file_name,
    site_from_record_name,
    wall_clock_micros,
)
from heatwatch.settings import SEASON_MONTHS

# Value that loggers write for "no reading"; it parses as a number and is kept.
SENTINEL_VALUE = -9999.0

# Arrivals more than this long after the observation count as late.
DAY_MICROS = 86_400_000_000


def file_site_tags(lines: DataFrame) -> DataFrame:
    """Per export file: record name, site, label and line count, derived from the file name."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    record = record_name_from_file_name(F.col("file_name"))
    return per_file.select(
        "file_name",
        record.alias("record_name"),
        site_from_record_name(record).alias("site"),
        label_from_record_name(record).alias("label"),
        "lines",
    )


def export_quality_profile(parsed: DataFrame, months: tuple[int, ...] = SEASON_MONTHS) -> DataFrame:
    """Per export file, counts of lines by validity class (repeats included)."""
    good_time = F.col("date_time").isNotNull()
    good = good_time & F.col("value_num").isNotNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~good_time).alias("bad_time"),
        F.count_if(good_time & F.col("value_num").isNull()).alias("bad_value"),
        F.count_if(good & (F.col("value_num") == SENTINEL_VALUE)).alias("sentinel"),
        F.count_if(good & ~F.month("date_time").isin(*months)).alias("out_of_season"),
        F.count_if(good).alias("good"),
    )


def conflicting_repeats(readings: DataFrame) -> DataFrame:
    """Times listed on two or more lines of one file, and whether their values disagree."""
    return (
        readings.groupBy("file_name", "date_time")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_lines") >= 2)
        .withColumn("conflict", F.col("n_values") > 1)
    )


def quarantine_reasons(parsed: DataFrame) -> DataFrame:
    """Rejected export lines with the reason: 'bad_timestamp', else 'bad_value'."""
    reason = F.when(F.col("date_time").isNull(), "bad_timestamp").when(
        F.col("value_num").isNull(), "bad_value"
    )
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "timestamp", "value", "reason")
    )


def series_arrival_audit(points: DataFrame) -> DataFrame:
    """Per record: rows, rows without time, late arrivals, corrected times and exact repeats.

    Points are hash-partitioned and sorted once by record and time. Equal rows and
    equal values then stand beside each other, so each row is judged by the one
    before it, and a task holds one sort buffer, which can spill, and no hash
    tables. A time counts as corrected where its second value begins. The hash
    leads the sort because it compares fast.
    """
    late = (wall_clock_micros(F.col("ingested_at")) - wall_clock_micros(F.col("date_time"))) > DAY_MICROS
    pair = F.xxhash64("record_name", "date_time")
    arrivals = Window.partitionBy("_pair", "record_name", "date_time").orderBy("value", "ingested_at")
    before = F.lag(F.struct("value", "ingested_at")).over(arrivals)
    judged = (
        points.repartition("record_name", "date_time")
        .withColumn("_pair", pair)
        .withColumns({"_before": before, "_first": F.first(F.struct("value")).over(arrivals.rowsBetween(Window.unboundedPreceding, 0))})
    )
    follows = F.col("_before").isNotNull()
    same_value = F.col("value").eqNullSafe(F.col("_before.value"))
    second = follows & ~same_value & F.col("_before.value").eqNullSafe(F.col("_first.value"))
    return judged.groupBy("record_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date_time").isNull()).alias("null_time"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("date_time").isNotNull() & second).alias("corrected_times"),
        F.count_if(follows & same_value & F.col("ingested_at").eqNullSafe(F.col("_before.ingested_at"))).alias("exact_repeats"),
    )


def reference_integrity(
    sites: DataFrame, records: DataFrame, points: DataFrame, lines: DataFrame
) -> DataFrame:
    """Names that point nowhere, with the number of rows that refer to each.

    Referring tables are aggregated to one row per name before the anti-join,
    so only distinct names are matched against the dimension tables.
    """
    record_site = (
        records.groupBy(F.col("site").alias("name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(sites.select(F.col("site").alias("name")), "name", "left_anti")
        .select(F.lit("record_site").alias("kind"), "name", "rows")
    )
    known = records.select(F.col("record_name").alias("name"))
    series_record = (
        points.groupBy(F.col("record_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(known, "name", "left_anti")
        .select(F.lit("series_record").alias("kind"), "name", "rows")
    )
    export_record = (
        lines.groupBy(record_name_from_file_name(F.col("file_name")).alias("name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(known, "name", "left_anti")
        .select(F.lit("export_record").alias("kind"), "name", "rows")
    )
    return record_site.unionByName(series_record).unionByName(export_record)


def sampling_interval_profile(points: DataFrame, records: DataFrame) -> DataFrame:
    """Each record's most frequent spacing in minutes (ties: smaller) against its nominal interval.

    Distinct times are sorted per record and month, however long the record
    is. The spacing across each month's edge comes from the months' first and
    last times.
    """
    times = points.where(F.col("date_time").isNotNull()).select("record_name", "date_time").distinct()
    month = F.year("date_time") * 12 + F.month("date_time")
    in_month = times.withColumn("_month", month)
    w = Window.partitionBy("record_name", "_month").orderBy("date_time")
    edges = in_month.groupBy("record_name", "_month").agg(
        F.min("date_time").alias("_first"), F.max("date_time").alias("_last")
    )
    before = F.lag("_last").over(Window.partitionBy("record_name").orderBy("_month"))
    spacings = (
        in_month.select("record_name", minutes_between(F.lag("date_time").over(w), F.col("date_time")).alias("spacing"))
        .unionByName(edges.select("record_name", minutes_between(before, F.col("_first")).alias("spacing")))
        .where(F.col("spacing").isNotNull())
    )
    counts = spacings.groupBy("record_name", "spacing").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("record_name").agg(
        F.max(F.struct(F.col("_n"), (-F.col("spacing")).alias("_neg"))).alias("_best"),
        F.sum("_n").alias("n_spacings"),
    )
    return best.join(records.select("record_name", "interval_min"), "record_name", "left").select(
        "record_name",
        (-F.col("_best._neg")).alias("mode_minutes"),
        "n_spacings",
        F.col("interval_min").cast("long").alias("interval_min"),
        ((-F.col("_best._neg")) == F.col("interval_min")).alias("matches"),
    )
