"""Report tables: written tables read back equal, and a rerun leaves no stale rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heatwatch.plans.pipeline import site_metrics
from heatwatch.plans.report import glossary_rows, metric_glossary, read_report, report_row_counts, write_report


def _readings(spark, sites):
    rows = []
    for s in sites:
        for h in range(30):
            rows.append((s, dt.datetime(2021, 7, 1) + dt.timedelta(hours=h), 24.0 + (h % 5)))
    return spark.createDataFrame(rows, "site STRING, date_time TIMESTAMP_NTZ, value DOUBLE")


def test_glossary_names_threshold():
    rows = glossary_rows(25.0)
    assert len(rows) == 11
    assert all("25.0" in desc for _, desc in rows)


def test_roundtrip_and_no_stale_rows(spark, tmp_path):
    out = str(tmp_path / "report")
    wide = site_metrics(_readings(spark, ["A", "B"]))
    paths = write_report(wide, metric_glossary(spark), out)
    back = read_report(spark, paths)
    for name, df in wide.tables().items():
        assert sorted(map(tuple, back[name].collect())) == sorted(map(tuple, df.collect())), name
    narrow = site_metrics(_readings(spark, ["A"]))
    write_report(narrow, metric_glossary(spark), out)
    counts = {r.table: r.rows for r in report_row_counts(spark, paths).collect()}
    assert counts["site_summary"] == 1
    assert counts["metric_glossary"] == 11
    sites = read_report(spark, paths)["hourly_data"].select("site").distinct().collect()
    assert [r.site for r in sites] == ["A"]
    assert read_report(spark, paths)["site_summary"].where(F.col("site") == "B").count() == 0
