"""Site, record and report names derived from file and record names.

Export files are named ``<parameter>.<label>@<site>.EntireRecord.csv``; record
names are ``<parameter>.<label>@<site>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix the export tool appends to a record name to form the file name.
EXPORT_SUFFIX = ".EntireRecord.csv"

# Characters that are replaced by '_' to make a record name safe for files.
UNSAFE_FILE_CHARS = r"[:@ ]"

# Middle part of an annual report's file name, before the threshold.
ANNUAL_REPORT_TAG = "_Metrics_Annual"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def site_from_file_name(file_name: Column) -> Column:
    """The text between the last '@' and '.EntireRecord.csv', NULL when absent.

    Plain string functions rather than a regex: this runs on every export line.
    """
    after = F.substring_index(file_name, "@", -1)
    site = F.left(after, F.length(after) - len(EXPORT_SUFFIX))
    return _nonempty(F.when(file_name.contains("@") & file_name.endswith(EXPORT_SUFFIX), site))


def record_name_from_file_name(file_name: Column) -> Column:
    """The file name without its '.EntireRecord.csv' suffix."""
    return F.regexp_replace(file_name, r"\.EntireRecord\.csv$", "")


def site_from_record_name(record_name: Column) -> Column:
    """The text after the last '@' of a record name."""
    return _nonempty(F.regexp_extract(record_name, r"@([^@]*)$", 1))


def label_from_record_name(record_name: Column) -> Column:
    """The text between the first '.' and the last '@' of a record name."""
    return _nonempty(F.regexp_extract(record_name, r"^[^.]*\.(.*)@[^@]*$", 1))


def safe_record_name(record_name: Column) -> Column:
    """Replace ':', '@' and spaces with '_' so the name can be used for files."""
    return F.regexp_replace(record_name, UNSAFE_FILE_CHARS, "_")


def threshold_text(threshold: float) -> str:
    """A threshold as written in names: 25 rather than 25.0 when whole."""
    return str(int(threshold)) if float(threshold).is_integer() else repr(float(threshold))


def report_file_name(record_name: Column, threshold: float, extension: str = ".xlsx") -> Column:
    """Annual report file name: safe record name, tag, threshold and extension."""
    return F.concat(
        safe_record_name(record_name),
        F.lit(ANNUAL_REPORT_TAG + threshold_text(threshold) + extension),
    )
