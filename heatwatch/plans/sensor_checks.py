"""Screen export readings for impossible values, spikes and stuck sensors before metrics use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.functions import wall_clock_micros
from heatwatch.plans.reference_sql import PARSED_CTE
from heatwatch.session import run_dir, write_and_read
from heatwatch.sources import read_table
from heatwatch.sources.export import clean_export_readings

# Water temperatures that a logger can measure, in degrees.
LOWEST, HIGHEST = -5.0, 45.0

# A spike differs from both neighbours by more than this, and they lie at most so many hours apart.
SPIKE_DEGREES = 1.0
SPIKE_HOURS = 3

_PLACES = (-2, -1, 1, 2)


def _with_neighbours(readings: DataFrame) -> DataFrame:
    """Add the two readings before (``near_1``, ``near_2``) and after (``near_-1``, ``near_-2``) within a file.

    Neighbours are first looked up inside each month, so a long file spreads
    over many tasks. Only the rows at a month's ends are then ordered again
    over the whole file, to see across the months.
    """
    point = F.struct("date_time", "value")
    inside = Window.partitionBy("file_name", "month", "impossible").orderBy("date_time")
    near = readings.withColumns({f"near_{k}": F.lag(point, k).over(inside) for k in _PLACES})
    at_end = F.col("near_2").isNull() | F.col("near_-2").isNull()
    across = Window.partitionBy("file_name", "impossible", F.when(~at_end, F.col("month"))).orderBy("date_time")
    return near.withColumns({f"far_{k}": F.lag(point, k).over(across) for k in _PLACES}).withColumns(
        {f"near_{k}": F.coalesce(f"near_{k}", f"far_{k}") for k in _PLACES}
    )


def check_readings(lines: DataFrame) -> DataFrame:
    """Judged readings: file_name, line_no, site, date_time, value and failed_check (NULL when none failed).

    Lines without a time or a number are ignored, and of lines of one file
    that share a time the last is judged. Impossible values fail as ``range``
    and are no neighbours of the others. A ``spike`` stands out from both
    neighbours; three or more equal readings in a row are ``stuck``.

    The last line is one maximum of a struct, which Spark finds in sorted rows: a
    sort buffer can spill, a hash table of all times would fill a task's memory.
    """
    month = (F.year("date_time") * 12 + F.month("date_time")).alias("month")
    readings = (
        clean_export_readings(lines, keep=("file_name", "line_no"))
        .select("*", month)
        .repartition("file_name", "month")
        .groupBy(F.xxhash64("file_name", "date_time"), "file_name", "month", "site", "date_time")
        .agg(F.max(F.struct("line_no", "value")).alias("last"))
        .select("file_name", "month", "site", "date_time", "last.*")
        .withColumn("impossible", (F.col("value") < LOWEST) | (F.col("value") > HIGHEST))
    )
    before, after = F.col("near_1"), F.col("near_-1")
    rise, fall = (F.round(F.col("value") - x["value"], 6) for x in (before, after))
    apart = wall_clock_micros(after["date_time"]) - wall_clock_micros(before["date_time"])
    stands_out = ((rise > SPIKE_DEGREES) & (fall > SPIKE_DEGREES)) | ((rise < -SPIKE_DEGREES) & (fall < -SPIKE_DEGREES))

    def equal(*places: int) -> Column:
        return (F.col(f"near_{places[0]}")["value"] == F.col("value")) & (F.col(f"near_{places[1]}")["value"] == F.col("value"))

    failed = (
        F.when(F.col("impossible"), "range")
        .when(stands_out & (apart <= SPIKE_HOURS * 3_600_000_000), "spike")
        .when(equal(1, 2) | equal(1, -1) | equal(-1, -2), "stuck")
    )
    return _with_neighbours(readings).select("file_name", "line_no", "site", "date_time", "value", failed.alias("failed_check"))


def screen_exports(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Write passing readings (site, date_time, value) and failing ones with their check below ``out_dir``."""
    checked = write_and_read(check_readings(lines), run_dir(lines.sparkSession, "checked-readings"))
    paths = {"readings": f"{out_dir}/readings", "failures": f"{out_dir}/failures"}
    checked.where("failed_check IS NULL").select("site", "date_time", "value").write.mode("overwrite").parquet(paths["readings"])
    checked.where("failed_check IS NOT NULL").drop("site").write.mode("overwrite").parquet(paths["failures"])
    return paths


def export_sensor_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the stored exports that failed a check, after screening all of them."""
    paths = screen_exports(read_table(spark, tables_dir, "export_lines"), run_dir(spark, "screened-exports"))
    return spark.read.parquet(paths["failures"])


EXPORT_SENSOR_CHECKS_SQL = f"""
WITH {PARSED_CTE},
judged AS (
  SELECT file_name, date_time, max(line_no) AS line_no, arg_max(value_num, line_no) AS value
  FROM parsed WHERE date_time IS NOT NULL AND value_num IS NOT NULL GROUP BY file_name, date_time),
possible AS (
  SELECT *, lag(value) OVER w AS v1, lead(value) OVER w AS v2, lag(date_time) OVER w AS t1, lead(date_time) OVER w AS t2,
         row_number() OVER w - row_number() OVER (PARTITION BY file_name, value ORDER BY date_time) AS run
  FROM judged WHERE value BETWEEN -5 AND 45 WINDOW w AS (PARTITION BY file_name ORDER BY date_time)),
checked AS (
  SELECT *, CASE
      WHEN t2 - t1 <= INTERVAL 3 HOUR AND (
        least(round(value - v1, 6), round(value - v2, 6)) > 1 OR greatest(round(value - v1, 6), round(value - v2, 6)) < -1)
        AND v1 IS NOT NULL AND v2 IS NOT NULL THEN 'spike'
      WHEN count(*) OVER (PARTITION BY file_name, value, run) >= 3 THEN 'stuck' END AS failed_check
  FROM possible)
SELECT file_name, line_no, date_time, value, failed_check FROM checked WHERE failed_check IS NOT NULL
UNION ALL
SELECT file_name, line_no, date_time, value, 'range' FROM judged WHERE value NOT BETWEEN -5 AND 45
"""
