"""When a logger began to drift: a record is split where its offset from the site's other loggers changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.functions import floor_hour
from heatwatch.plans.stored_hours import FINITE_CTE, finite_readings

# What a further segment must save in squared degrees to be worth it.
SEGMENT_COST = 5.0


def daily_offsets(readings: DataFrame) -> DataFrame:
    """Mean difference between a record and its site's other loggers per date: record_name, site, Date, offset."""
    hours = readings.groupBy("site", "record_name", floor_hour(F.col("date_time")).alias("Hour")).agg(F.avg("value").alias("own"))
    loggers = Window.partitionBy("site", "Hour")
    total, n = F.sum("own").over(loggers), F.count(F.lit(1)).over(loggers)
    shared = hours.withColumns({"total": total, "n": n}).where("n > 1")
    difference = F.col("own") - (F.col("total") - F.col("own")) / (F.col("n") - 1)
    return shared.groupBy("record_name", "site", F.to_date("Hour").alias("Date")).agg(F.avg(difference).alias("offset"))


def segment_starts(offsets: np.ndarray, cost: float = SEGMENT_COST) -> list[int]:
    """Where the segments begin that make squared differences from their means, plus ``cost`` each, smallest.

    Prefix sums give the sum of squares of any segment at once. Of equally good
    splits the one with the fewest segments is taken.
    """
    x = offsets - np.median(offsets)
    sums, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    best, parts, came_from = np.zeros(len(x) + 1), np.zeros(len(x) + 1, int), np.zeros(len(x) + 1, int)
    for end in range(1, len(x) + 1):
        length = end - np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / length
        total = best[:end] + np.maximum(spread, 0) + cost
        ties = np.flatnonzero(total <= total.min() + 1e-9)
        start = ties[np.argmin(parts[ties])]
        best[end], parts[end], came_from[end] = total[start], parts[start] + 1, start
    starts, end = [], len(x)
    while end:
        end = int(came_from[end])
        starts.append(end)
    return starts[::-1]


def offset_segments(offsets: DataFrame, cost: float = SEGMENT_COST) -> DataFrame:
    """Segments of each record's offsets, with the change from the segment before.

    A record has one offset a date, so a task holds a few thousand numbers at once.
    """

    def split(record: pd.DataFrame) -> pd.DataFrame:
        record = record.sort_values("Date", ignore_index=True)
        starts = segment_starts(record["offset"].to_numpy(), cost)
        part = np.searchsorted(starts, np.arange(len(record)), "right")
        out = record.groupby(part).agg(
            record_name=("record_name", "first"),
            start_date=("Date", "first"),
            site=("site", "first"),
            end_date=("Date", "last"),
            days=("Date", "size"),
            mean_offset=("offset", "mean"),
        )
        return out.assign(change=out["mean_offset"].diff())

    schema = "record_name STRING, start_date DATE, site STRING, end_date DATE, days BIGINT, mean_offset DOUBLE, change DOUBLE"
    found = offsets.groupBy("record_name", "site").applyInPandas(split, schema)
    return found.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))


def logger_offset_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of equal offset of every stored record."""
    return offset_segments(daily_offsets(finite_readings(spark, tables_dir)))


DAILY_OFFSETS_SQL = f"""
WITH {FINITE_CTE},
h AS (SELECT site, record_name, date_trunc('hour', date_time) AS Hour, avg(value) AS t FROM finite GROUP BY ALL),
d AS (SELECT a.record_name, a.site, a.Hour, a.t - avg(b.t) AS d
      FROM h a JOIN h b ON a.site = b.site AND a.Hour = b.Hour AND a.record_name <> b.record_name GROUP BY a.record_name, a.site, a.Hour, a.t)
SELECT record_name, site, CAST(Hour AS DATE) AS Date, avg(d) AS "offset" FROM d GROUP BY ALL
"""
