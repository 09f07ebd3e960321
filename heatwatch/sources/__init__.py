"""Readers that turn stored tables and CSV exports into canonical readings.

Canonical readings have the schema ``site STRING, date_time TIMESTAMP_NTZ,
value DOUBLE``: one row per accepted reading, unordered, with gaps and repeats.
"""

from heatwatch.sources.export import clean_export_readings, parse_export_lines
from heatwatch.sources.series import (
    current_points,
    current_readings,
    keep_missing_points,
    select_records,
)
from heatwatch.sources.tables import read_table

__all__ = [
    "clean_export_readings",
    "current_points",
    "current_readings",
    "keep_missing_points",
    "parse_export_lines",
    "read_table",
    "select_records",
]
