"""One report per record: its metric tables under its own report name, never pooled with the site's other loggers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions import report_file_name
from heatwatch.plans.incremental import table_versions, write_version
from heatwatch.plans.jobs import stored_readings
from heatwatch.plans.pipeline import site_metrics
from heatwatch.plans.reference_sql import READINGS_CTE
from heatwatch.plans.report import glossary_rows
from heatwatch.session import run_dir
from heatwatch.settings import DEFAULT_THRESHOLD
from heatwatch.sources import read_table

TABLES = ("hourly_data", "daily_data", "warming_events", "site_summary", "site_summary_annual", "metric_glossary")


def _glossary(threshold: float) -> Column:
    rows = [F.struct(F.lit(m).alias("Metric"), F.lit(d).alias("Description")) for m, d in glossary_rows(threshold)]
    return F.inline(F.array(*rows))


def write_record_reports(readings: DataFrame, records: DataFrame, out_dir: str, threshold: float = DEFAULT_THRESHOLD) -> None:
    """Write the report tables of every record in ``records`` (record_name, site) below ``out_dir``.

    ``readings`` has record_name, date_time and value. Each table has a folder
    for each run and report name; records whose report names coincide share it
    and stay apart by record_name. An index says which run holds a record's
    report. It is written last, as a whole, so readers see all old or all new
    reports, and a crash leaves the old ones. A record without readings loses its
    report; records that are not in ``records`` keep theirs.
    """
    spark, run = readings.sparkSession, f"run-{uuid.uuid4().hex[:12]}"
    alone = readings.select(F.col("record_name").alias("site"), "date_time", "value")
    tables = site_metrics(alone, threshold, store=run_dir(spark, "record-reports")).tables()
    named = records.select("record_name", "site", report_file_name(F.col("record_name"), threshold, "").alias("report_name")).distinct()
    written = {name: table.withColumnRenamed("site", "record_name").join(named, "record_name") for name, table in tables.items()}
    reported = tables["site_summary"].select(F.col("site").alias("record_name")).join(named, "record_name")
    written["metric_glossary"] = reported.select("record_name", "site", "report_name", _glossary(threshold))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name, table in written.items():
        # A record has at most one row an hour, so one task writes its folder. The number of
        # tasks is fixed: opening a folder's file takes longer than writing a few rows, so
        # Spark must not merge tasks by their size.
        ordered = table.repartition(tasks, "report_name").sortWithinPartitions("report_name", "record_name")
        ordered.write.partitionBy("report_name").parquet(f"{out_dir}/{name}/run={run}")

    index = f"{out_dir}/index"
    current = spark.read.option("basePath", f"{out_dir}/site_summary").parquet(f"{out_dir}/site_summary/run={run}").select("record_name", "run")
    versions = table_versions(spark, index)
    if versions:
        current = current.unionByName(spark.read.parquet(versions[-1]).join(named, "record_name", "left_anti"))
    write_version(current, index)


def read_record_reports(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A report table of all records, from each record's latest report."""
    index = spark.read.parquet(table_versions(spark, f"{out_dir}/index")[-1])
    return spark.read.parquet(f"{out_dir}/{table}").join(index, ["run", "record_name"], "left_semi").drop("run")


def record_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a report for every stored record and return the annual figures, read back."""
    out = run_dir(spark, "reports")
    write_record_reports(stored_readings(spark, tables_dir), read_table(spark, tables_dir, "records"), out)
    return read_record_reports(spark, out, "site_summary_annual").select(
        "record_name",
        "Year",
        "report_name",
        "site",
        "Total_HDH",
        "Number_warming_events",
        "Mean_warming_event_duration_days",
        "n_days",
        "Site_pct_time_above",
    )


RECORD_REPORTS_SQL = f"""
WITH {READINGS_CTE},
h AS (SELECT record_name, site, date_trunc('hour', date_time) AS Hour, year(date_time) AS Year, round(avg(value), 9) AS t
      FROM readings WHERE month(date_time) BETWEEN 5 AND 9 GROUP BY ALL),
o AS (SELECT *, t > 25 AND NOT coalesce(lag(t) OVER (PARTITION BY record_name, Year ORDER BY Hour) > 25, false) AS onset FROM h)
SELECT record_name, Year, regexp_replace(record_name, '[:@ ]', '_', 'g') || '_Metrics_Annual25' AS report_name, site,
       sum(greatest(t - 25, 0)) AS Total_HDH, count(*) FILTER (onset) AS Number_warming_events,
       coalesce(count(*) FILTER (t > 25) / nullif(count(*) FILTER (onset), 0) / 24, 0) AS Mean_warming_event_duration_days,
       count(DISTINCT CAST(Hour AS DATE)) AS n_days, 100.0 * count(*) FILTER (t > 25) / count(*) AS Site_pct_time_above
FROM o GROUP BY record_name, Year, site
"""
