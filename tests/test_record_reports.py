"""Reports per record, and export files with different columns."""

from __future__ import annotations

import datetime as dt

import pytest

from heatwatch.plans.record_reports import RECORD_REPORTS_SQL, TABLES, read_record_reports, record_reports, write_record_reports
from heatwatch.sources.csv_export import export_layouts, export_raw_data, read_export_csv
from tests.compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_annual_figures_match_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(record_reports(spark, folder), duck(folder), RECORD_REPORTS_SQL)


def test_reports_are_replaced_as_a_whole(spark, tmp_path):
    """Two records share a report name; in the second run one record is silent and one is not asked for."""
    out = str(tmp_path / "reports")
    records = spark.createDataFrame([("T.a b@S", "S"), ("T.a@b@S", "S"), ("T.c@S", "S")], "record_name STRING, site STRING")

    def readings(names, temp):
        rows = [(n, dt.datetime(2021, 7, 1, h), temp) for n in names for h in range(3)]
        return spark.createDataFrame(rows, "record_name STRING, date_time TIMESTAMP_NTZ, value DOUBLE")

    def totals():
        return {r.record_name: (r.report_name, r.Total_HDH) for r in read_record_reports(spark, out, "site_summary").collect()}

    write_record_reports(readings(["T.a b@S", "T.a@b@S", "T.c@S"], 26.0), records, out)
    shared = "T.a_b_S_Metrics_Annual25"
    assert totals() == {"T.a b@S": (shared, 3.0), "T.a@b@S": (shared, 3.0), "T.c@S": ("T.c_S_Metrics_Annual25", 3.0)}
    write_record_reports(readings(["T.a b@S"], 27.0), records.where("record_name != 'T.c@S'"), out)
    assert totals() == {"T.a b@S": (shared, 6.0), "T.c@S": ("T.c_S_Metrics_Annual25", 3.0)}
    for table in TABLES:
        assert {r.record_name for r in read_record_reports(spark, out, table).collect()} == {"T.a b@S", "T.c@S"}


def test_many_small_reports_are_written_by_many_tasks(spark, tmp_path):
    """Made-up records with one reading each: their reports are small, but each has files of its own."""
    names = [(f"T.{i}@S", "S") for i in range(24)]
    readings = spark.createDataFrame([(n, dt.datetime(2021, 7, 1), 26.0) for n, _ in names], "record_name STRING, date_time TIMESTAMP_NTZ, value DOUBLE")
    write_record_reports(readings, spark.createDataFrame(names, "record_name STRING, site STRING"), str(tmp_path / "reports"))
    for table in TABLES:
        files = list((tmp_path / "reports" / table).rglob("part-*.parquet"))
        assert len(files) == 24 and len({f.name.split("-")[1] for f in files}) > 2


def test_headers_are_learned_from_first_lines_alone(spark, tmp_path):
    line = "5/1/2021 0:00,20.5," + "x" * 100 + "\n"
    for i in range(3):
        (tmp_path / f"T.l {i}@S.EntireRecord.csv").write_text(("timestamp,value,comment\n" if i else "value,timestamp\n") + line * 20_000)
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
    read = lambda: sum(s.getBytesRead() for s in files.getAllStatistics())
    before = read()
    layouts = export_layouts(spark, str(tmp_path))
    assert {h: len(f) for h, f in layouts.items()} == {"timestamp,value,comment": 2, "value,timestamp": 1}
    assert read() - before < 200_000


def test_classes_are_looked_up_once_for_all_headers(spark, tmp_path):
    for i in range(20):
        (tmp_path / f"{i}.csv").write_text("timestamp,value\n5/1/2021 0:00,20\n" if i else "value,timestamp\n")
    looked_up = []

    class Session:
        read = spark.read

        @property
        def sparkContext(self):
            looked_up.append(1)
            return spark.sparkContext

    layouts = export_layouts(Session(), str(tmp_path))
    assert {h: len(f) for h, f in layouts.items()} == {"value,timestamp": 1, "timestamp,value": 19}
    assert len(looked_up) < 5


def test_columns_are_bound_by_name_and_sites_come_from_the_caller(spark, tmp_path):
    (tmp_path / "a.csv").write_text('depth,value,timestamp\n1,20.5,5/1/2021 0:00\n,21,5/1/2021 1:00\n')
    (tmp_path / "b.csv").write_text('timestamp,value,comment,note\n5/2/2021 0:00,22,"a, b"\n5/2/2021 1:00,x\n')
    names = spark.createDataFrame([("a.csv", " Name A"), ("b.csv", "B")], "file_name STRING, site STRING")
    rows = export_raw_data(read_export_csv(spark, str(tmp_path), names)).select("site", "value", "depth", "comment", "note").collect()
    assert sorted(map(tuple, rows), key=str) == [(" Name A", 20.5, "1", None, None), (" Name A", 21.0, None, None, None), ("B", 22.0, None, "a, b", None)]
    (tmp_path / "c.csv").write_text("time,value\n")
    with pytest.raises(ValueError, match="c.csv"):
        read_export_csv(spark, str(tmp_path))
