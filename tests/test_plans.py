"""Physical plans stay JVM-side, partitioned and free of Cartesian products."""

from __future__ import annotations

import datetime as dt

from heatwatch.operators.hourly import hourly_means
from heatwatch.operators.quality import export_quality_profile
from heatwatch.plans.csv_job import csv_metrics
from heatwatch.plans.pipeline import site_metrics
from heatwatch.sources import clean_export_readings, current_readings, parse_export_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plans_have_no_python_or_cartesian(spark):
    points = spark.createDataFrame(
        [("r", dt.datetime(2021, 6, 1, h), 20.0 + h, dt.datetime(2021, 6, 2)) for h in range(24)],
        "record_name STRING, date_time TIMESTAMP_NTZ, value DOUBLE, ingested_at TIMESTAMP_NTZ",
    )
    records = spark.createDataFrame([("r", "S")], "record_name STRING, site STRING")
    m = site_metrics(current_readings(points, records))
    for name, df in m.tables().items():
        plan = _plan(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, (name, banned)
        for line in plan.splitlines():
            if "Window [" in line:
                assert "[site" in line.split("], [", 1)[-1] or "site#" in line, (name, line)


def _scanned_columns(df) -> set[str]:
    """Column names of the file scan, from its output list (``ReadSchema`` text is truncated)."""
    line = next(ln for ln in _plan(df).splitlines() if "FileScan" in ln)
    inside = line.split("[", 1)[1].split("]", 1)[0]
    return {c.split("#")[0] for c in inside.split(",")}


def test_export_scan_reads_only_needed_columns(spark, tmp_path):
    path = str(tmp_path / "lines")
    # A made-up export line with a long field note.
    spark.createDataFrame(
        [("Water Temp.Top@S.EntireRecord.csv", 2, "5/1/2021 0:00", "20", "A", None, "x" * 5000)],
        "file_name STRING, line_no BIGINT, timestamp STRING, value STRING, grade STRING, approval STRING, comment STRING",
    ).write.parquet(path)
    lines = spark.read.parquet(path)
    assert _scanned_columns(clean_export_readings(lines)) == {"file_name", "timestamp", "value"}
    assert _scanned_columns(hourly_means(clean_export_readings(lines))) == {"file_name", "timestamp", "value"}
    profile = export_quality_profile(parse_export_lines(lines, carry=("file_name",)))
    assert _scanned_columns(profile) == {"file_name", "timestamp", "value"}


def test_csv_metrics_scan_skips_pass_through_columns(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # A made-up export file.
    (folder / "Water Temp.Top@S.EntireRecord.csv").write_text(
        "timestamp,value,grade,approval,comment\n5/1/2021 0:00,26,A,Approved,note\n"
    )
    m = csv_metrics(spark, str(folder))
    assert not {"grade", "approval", "comment"} & _scanned_columns(m.hourly_data)
    assert "comment" in _scanned_columns(m.raw_data)
