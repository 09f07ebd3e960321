"""Export lines (one row per line of a logger CSV export) to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.functions import coerce_number, parse_mdy_hm, site_from_file_name


def parse_export_lines(
    lines: DataFrame, file_col: str = "file_name", carry: tuple[str, ...] | None = None
) -> DataFrame:
    """Add ``site``, parsed ``date_time`` and numeric ``value_num`` to export lines.

    The raw ``timestamp`` and ``value`` text stay untouched, so the same frame
    serves cleaning, validation and quality reports. ``carry`` names the input
    columns to keep beside the parsed ones (all of them when None); callers
    name what they use, because the parse-once step below hides later column
    use from the optimizer, and an unnamed long ``comment`` would otherwise be
    read and shuffled for nothing.

    Parsing is the costly per-line step. Left alone, the optimizer pushes
    every later filter on ``date_time`` or ``value_num`` (validity, season)
    below this projection and inlines the parse into each of them, so a line
    is parsed once per reference. Passing the parsed row through a one-row
    ``inline`` keeps the filters above it: each line is parsed exactly once.
    """
    if carry is not None:
        lines = lines.select(*dict.fromkeys((*carry, file_col, "timestamp", "value")))
    parsed = lines.withColumns(
        {
            "site": site_from_file_name(F.col(file_col)),
            "date_time": parse_mdy_hm(F.col("timestamp")),
            "value_num": coerce_number(F.col("value")),
        }
    )
    return evaluate_once(parsed)


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with later filters kept above the projection that computes them."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def clean_export_readings(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical readings from export lines: lines lacking a time or a number are dropped.

    Repeated lines each stay a reading, as the export lists them. ``keep`` names
    extra columns to carry along (for example ``file_name`` and ``line_no``).
    """
    parsed = parse_export_lines(lines, carry=keep)
    return parsed.where(F.col("date_time").isNotNull() & F.col("value_num").isNotNull()).select(
        *keep, "site", "date_time", F.col("value_num").alias("value")
    )
