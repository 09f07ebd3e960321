"""Column expressions: parsing, coercion, clock arithmetic and name handling.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from heatwatch.functions.names import (
    label_from_record_name,
    record_name_from_file_name,
    report_file_name,
    safe_record_name,
    site_from_file_name,
    site_from_record_name,
)
from heatwatch.functions.numbers import coerce_number, exact_mean, is_missing
from heatwatch.functions.timestamps import (
    floor_hour,
    hours_between,
    minutes_between,
    parse_mdy_hm,
    utc_date,
    wall_clock_micros,
)

__all__ = [
    "coerce_number",
    "exact_mean",
    "floor_hour",
    "hours_between",
    "minutes_between",
    "is_missing",
    "label_from_record_name",
    "parse_mdy_hm",
    "record_name_from_file_name",
    "report_file_name",
    "safe_record_name",
    "site_from_file_name",
    "site_from_record_name",
    "utc_date",
    "wall_clock_micros",
]
