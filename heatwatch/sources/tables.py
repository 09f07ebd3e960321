"""Access to the stored tables of a monitoring network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a monitoring network, each stored as <dir>/<name>.parquet.
TABLES = ("sites", "records", "export_lines", "series_points")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
