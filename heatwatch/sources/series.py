"""Stored time-series points to readings.

Points arrive in ``ingested_at`` order, with late arrivals, corrections that
re-send a (record, time) pair, exact repeats and missing values. The current
value of a pair is the one with the latest ``ingested_at``; among rows sharing
it the largest valid value wins and NULL or NaN rank lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.functions import is_missing

_KEY = ["record_name", "date_time"]


def current_points(points: DataFrame, keep_invalid: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (record_name, date_time): the current value and its ``ingested_at``.

    Rows without a time are set aside. The table is hash-partitioned once by
    record and clock hour, so a later hourly mean finds each record's hour in one
    task and few more rows than record-hours cross the network again. The latest
    row of a pair is the maximum of (arrival, valid, value). Spark finds it in rows
    sorted by pair, so a task holds one sort buffer, which can spill, and no hash
    tables of its pairs. A hash of the pair leads the sort: it compares fast and seldom ties.
    ``carry`` names columns that depend on the record alone, such as its site.
    With ``keep_invalid`` false, pairs whose current value is NULL or NaN are dropped.
    """
    hour = F.unix_date(F.to_date("date_time")) * 24 + F.hour("date_time")
    latest = F.max(F.struct("ingested_at", (~is_missing(F.col("value"))).alias("valid"), "value"))
    current = (
        points.where(F.col("date_time").isNotNull())
        .select(*_KEY, *carry, hour.alias("_hour"), "ingested_at", "value")
        .repartition("record_name", "_hour")
        .groupBy(F.xxhash64(*_KEY).alias("_pair"), "date_time", "_hour", "record_name", *carry)
        .agg(latest.alias("_latest"))
    )
    if not keep_invalid:
        current = current.where("_latest.valid")
    return current.select(*_KEY, *carry, "_latest.value", "_latest.ingested_at")


def current_readings(points: DataFrame, records: DataFrame) -> DataFrame:
    """Canonical readings (site, date_time, value) from the current value of each point.

    ``records`` maps record names to sites; the join runs after de-duplication,
    and the planner broadcasts the records table only while its measured size
    stays under the broadcast threshold, falling back to a shuffle join beyond.
    """
    cur = current_points(points)
    return cur.join(records.select("record_name", "site"), "record_name").select(
        "record_name", "site", "date_time", "value"
    )


def keep_missing_points(points: DataFrame, records: DataFrame) -> DataFrame:
    """Points with a time, tagged with their site; missing values stay, NaN becomes NULL."""
    return (
        points.where(F.col("date_time").isNotNull())
        .join(records.select("record_name", "site"), "record_name")
        .select(
            "record_name",
            "site",
            "date_time",
            F.when(~F.isnan(F.col("value")), F.col("value")).alias("value"),
            "ingested_at",
        )
    )


def select_records(
    points: DataFrame, records: DataFrame, record_names: DataFrame
) -> DataFrame:
    """Readings of the named records: every stored row with a time and a valid value.

    ``record_names`` is a one-column DataFrame of wanted names, so the selection
    is a semi-join and the list of names never passes through the driver.
    """
    wanted = records.join(record_names.select("record_name").distinct(), "record_name", "left_semi")
    return (
        points.where(F.col("date_time").isNotNull() & ~is_missing(F.col("value")))
        .join(wanted.select("record_name", "site"), "record_name")
        .select("site", "date_time", "value")
    )
