"""The CSV job: export files to the six metric tables and a written report."""

from __future__ import annotations

from pyspark.sql import SparkSession

from heatwatch.plans.pipeline import SiteMetrics, site_metrics
from heatwatch.plans.report import metric_glossary, read_report, write_report
from heatwatch.session import run_dir
from heatwatch.settings import DEFAULT_THRESHOLD, DEFAULT_TZ, SEASON_MONTHS
from heatwatch.sources.csv_export import export_raw_data, read_export_csv


def csv_metrics(
    spark: SparkSession,
    csv_path: str,
    threshold: float = DEFAULT_THRESHOLD,
    months: tuple[int, ...] = SEASON_MONTHS,
    tz: str = DEFAULT_TZ,
    site: str | None = None,
    store: str | None = None,
) -> SiteMetrics:
    """Metric tables of every site whose export files lie under ``csv_path``.

    ``site`` names the site of all files when their names do not.
    """
    scan = read_export_csv(spark, csv_path, site)
    readings = export_raw_data(scan, pass_through=False).select("site", "date_time", "value")
    return site_metrics(readings, threshold, months, tz, raw_data=export_raw_data(scan), store=store)


def run_csv_job(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    tz: str = DEFAULT_TZ,
    site: str | None = None,
) -> dict:
    """Read all exports, compute the metrics and write the report tables to ``out_dir``.

    Returns the written tables, read back; each is overwritten whole.
    """
    metrics = csv_metrics(spark, csv_path, threshold, tz=tz, site=site, store=run_dir(spark, "csv-job"))
    paths = write_report(metrics, metric_glossary(spark, threshold), out_dir)
    return read_report(spark, paths)
