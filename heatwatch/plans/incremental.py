"""Incremental maintenance of stored tables: ingest, upsert and partial recompute.

The stored tables are plain Parquet folders partitioned so that a change
rewrites only the partitions it touches. A rewrite first cuts the lineage
with ``checkpoint()`` (the merged rows then no longer depend on the files
being replaced) and then overwrites exactly the touched partitions with
dynamic partition overwrite. Rerunning a step with the same input gives the
same table, so a retried step cannot double-count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.operators import events as ev
from heatwatch.operators.daily import daily_metrics
from heatwatch.operators.hourly import hourly_means, hourly_metrics, season_filter
from heatwatch.operators.quality import quarantine_reasons
from heatwatch.session import path_exists, run_dir, shared_dir, write_and_read
from heatwatch.sources import current_points, current_readings, parse_export_lines
from heatwatch.settings import DEFAULT_THRESHOLD, SEASON_MONTHS


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


# ---------------------------------------------------------------- export ingest


def ingest_exports(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Validate export lines; write valid readings and a quarantine of rejected lines.

    Valid lines become canonical readings (site, date_time, value); each
    rejected line keeps its file, line number and raw text with a reason.
    The parsed lines are written once, and both outputs are made from them.
    """
    parsed = write_and_read(
        parse_export_lines(lines, carry=("file_name", "line_no", "timestamp", "value")), run_dir(lines.sparkSession, "parsed-exports")
    )
    paths = {"readings": f"{out_dir}/readings", "quarantine": f"{out_dir}/quarantine"}
    valid = parsed.where(F.col("date_time").isNotNull() & F.col("value_num").isNotNull())
    valid.select("site", "date_time", F.col("value_num").alias("value")).write.mode("overwrite").parquet(paths["readings"])
    quarantine_reasons(parsed).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


# ---------------------------------------------------------------- current points


# A stored month is cut into this many folders by record, and a change rewrites those of its records.
RECORD_BUCKETS = 16

_FOLDERS = ["p_year", "p_month", "p_bucket"]


def _with_folders(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "p_year": F.year("date_time"),
            "p_month": F.month("date_time"),
            "p_bucket": F.pmod(F.xxhash64("record_name"), F.lit(RECORD_BUCKETS)).cast("int"),
        }
    )


def upsert_points(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Upsert one batch of points into the current table at ``table``.

    The table holds one row per (record_name, date_time) in folders by the
    observation's year and month and a bucket of records. Only folders that
    the batch touches are read (partition pruning through the semi-join) and
    rewritten. Small folders are written by one task each; adaptive execution
    splits large ones over several.
    """
    incoming = _with_folders(batch.where(F.col("date_time").isNotNull()))
    cols = ["record_name", "date_time", "value", "ingested_at"]
    if path_exists(spark, table):
        touched = incoming.select(*_FOLDERS).distinct()
        existing = spark.read.parquet(table).join(touched, _FOLDERS, "left_semi")
        merged = existing.select(*cols).unionByName(incoming.select(*cols))
    else:
        merged = incoming.select(*cols)
    shared_dir(spark)
    current = _with_folders(current_points(merged, keep_invalid=True)).checkpoint()
    overwrite_partitions(current.hint("rebalance", *_FOLDERS), table, _FOLDERS)


def merge_point_batches(spark: SparkSession, points: DataFrame, out_dir: str) -> DataFrame:
    """Apply all points to a current table in batches by year of arrival, oldest first.

    Rows without an observation time are set aside in their own table. The
    batch boundaries come from a one-row aggregate (first and last arrival
    year), so the driver only ever sees two numbers.
    """
    table = f"{out_dir}/current"
    points.where(F.col("date_time").isNull()).write.mode("overwrite").parquet(f"{out_dir}/no_time")
    bounds = points.agg(
        F.min(F.year("ingested_at")).alias("lo"), F.max(F.year("ingested_at")).alias("hi")
    ).first()
    if bounds is not None and bounds["lo"] is not None:
        for year in range(bounds["lo"], bounds["hi"] + 1):
            # A range of arrival times reaches the scan, where a sorted table skips all other files.
            arrived = F.col("ingested_at").between(F.lit(dt.datetime(year, 1, 1)), F.lit(dt.datetime(year, 12, 31, 23, 59, 59, 999999)))
            upsert_points(spark, points.where(arrived), table)
    if not path_exists(spark, table):
        return spark.createDataFrame(
            [], "record_name STRING, date_time TIMESTAMP_NTZ, value DOUBLE, ingested_at TIMESTAMP_NTZ"
        )
    return spark.read.parquet(table).select("record_name", "date_time", "value", "ingested_at")


# ---------------------------------------------------------------- annual recompute


def annual_core(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per site and year with daily rows: total HDH, warming events and observed days."""
    hourly = hourly_metrics(hourly_means(readings), threshold)
    days = daily_metrics(hourly).groupBy("site", "Year").agg(
        F.sum("daily_HDH").alias("Total_HDH"), F.count(F.lit(1)).alias("n_days")
    )
    events = (
        ev.event_hours(hourly)
        .groupBy("site", "Year")
        .agg(F.max("event_id").alias("Number_warming_events"))
    )
    return days.join(events, ["site", "Year"], "left").select(
        "site",
        "Year",
        "Total_HDH",
        F.coalesce("Number_warming_events", F.lit(0)).cast("long").alias("Number_warming_events"),
        "n_days",
    )


def touched_site_years(
    arrivals: DataFrame, records: DataFrame, months: tuple[int, ...] = SEASON_MONTHS
) -> DataFrame:
    """Distinct (site, Year) of in-season arrivals, including arrivals without a valid value."""
    return (
        season_filter(arrivals.where(F.col("date_time").isNotNull()), months)
        .join(records.select("record_name", "site"), "record_name")
        .select("site", F.year("date_time").cast("long").alias("Year"))
        .distinct()
    )


def table_versions(spark: SparkSession, table: str) -> list[str]:
    """Complete versions of a versioned table, oldest first; an interrupted write leaves none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/version-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(str(status.getPath().getParent()) for status in found)


def write_version(df: DataFrame, table: str) -> None:
    """Write ``df`` as the next version of ``table``; readers see it once it is complete."""
    n = len(table_versions(df.sparkSession, table)) + 1
    df.write.mode("overwrite").parquet(f"{table}/version-{n:06d}")


def build_annual(spark: SparkSession, points: DataFrame, records: DataFrame, table: str) -> None:
    """Write the annual table of ``points`` from scratch."""
    write_version(annual_core(current_readings(points, records)), table)


def apply_arrivals(
    spark: SparkSession,
    all_points: DataFrame,
    arrivals: DataFrame,
    records: DataFrame,
    table: str,
) -> None:
    """Recompute the site-years that ``arrivals`` touch and upsert them into ``table``.

    ``all_points`` holds every point now known (earlier loads and the
    arrivals). They are scanned once, and only those of touched site-years are
    moved and recomputed; stored rows of untouched site-years are kept, and a site-year that lost
    all its readings disappears. The annual table holds one row per
    site-year; the merged table is written whole as a new version, and the one
    before stays readable until it is complete.
    """
    touched = touched_site_years(arrivals, records)
    affected = (
        all_points.join(records.select("record_name", "site"), "record_name")
        .withColumn("Year", F.year("date_time").cast("long"))
        .join(touched, ["site", "Year"], "left_semi")
        .drop("site", "Year")
    )
    fresh = annual_core(current_readings(affected, records))
    kept = spark.read.parquet(table_versions(spark, table)[-1]).join(touched, ["site", "Year"], "left_anti")
    write_version(kept.unionByName(fresh), table)


def read_annual(spark: SparkSession, table: str) -> DataFrame:
    """The stored annual table in its column order."""
    return spark.read.parquet(table_versions(spark, table)[-1]).select(
        "site", F.col("Year").cast("long").alias("Year"), "Total_HDH", "Number_warming_events", "n_days"
    )
