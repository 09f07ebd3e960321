"""Report tables: metric glossary, file names and the overwrite-whole-table writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions import report_file_name, safe_record_name
from heatwatch.plans.pipeline import SiteMetrics
from heatwatch.settings import DEFAULT_THRESHOLD


def glossary_rows(threshold: float = DEFAULT_THRESHOLD) -> list[tuple[str, str]]:
    """One (Metric, Description) row for each figure of the heat summaries."""
    t = f"{threshold:.1f}°C"
    return [
        ("Total_HDH", f"Sum over all observed hours of the degrees by which the hourly mean exceeds {t}"),
        ("Total_CDH", f"Sum over all observed hours of the degrees by which the hourly mean stays below {t}, as a negative number"),
        ("Mean_HDH_daily", f"Mean over observed days of the day's degree-hours above {t}"),
        ("Mean_CDH_daily", f"Mean over observed days of the day's degree-hours below {t}, as a negative number"),
        ("Max_HDH_daily", f"Degree-hours above {t} of the hottest day"),
        ("Duration_warmest_period_days", f"Most observed days in a row that each have an hour above {t}"),
        ("Number_warming_events", f"Runs of observed hours in a row above {t}"),
        ("Mean_warming_event_duration_days", f"Mean length of the runs above {t}, as hours divided by 24"),
        ("SE_warming_event_duration_days", f"Standard error of the lengths of the runs above {t}, in days"),
        ("n_days", f"Observed days in the season, whether or not they rise above {t}"),
        ("Site_pct_time_above", f"Percentage of observed hours above {t}"),
    ]


def metric_glossary(spark: SparkSession, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The glossary as a DataFrame, written beside the metric tables."""
    return spark.createDataFrame(glossary_rows(threshold), "Metric STRING, Description STRING")


def report_file_names(records: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per record: its file-safe name and the annual report's file name."""
    rn = F.col("record_name")
    return records.select(
        "record_name",
        safe_record_name(rn).alias("safe_record"),
        report_file_name(rn, threshold).alias("report_name"),
    )


# Sort order of each report table inside its files.
_TABLE_ORDER = {
    "hourly_data": ("site", "Hour"),
    "daily_data": ("site", "Year", "Date"),
    "warming_events": ("site", "Year"),
    "site_summary": ("site",),
    "site_summary_annual": ("site", "Year"),
    "metric_glossary": (),
}


def write_report(
    metrics: SiteMetrics,
    glossary: DataFrame,
    out_dir: str,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Write the five metric tables and the glossary, one location each.

    Each table is overwritten whole (never by partition), so sites that had
    rows in an earlier run but none now leave nothing stale behind. Rows are
    sorted within partitions for readers, without a global sort. Build
    ``metrics`` with a ``store``: all tables then start from its written hourly
    table, and the readings are scanned once.
    """
    tables = dict(metrics.tables())
    tables["metric_glossary"] = glossary
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        order = _TABLE_ORDER[name]
        out = df.sortWithinPartitions(*order) if order else df
        writer = out.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.format(fmt).save(path)
        paths[name] = path
    return paths


def read_report(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read written report tables back."""
    if fmt == "csv":
        return {n: spark.read.option("header", True).csv(p) for n, p in paths.items()}
    return {n: spark.read.format(fmt).load(p) for n, p in paths.items()}


def report_row_counts(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per written table with its row count as read back."""
    counts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in read_report(spark, paths, fmt).items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
