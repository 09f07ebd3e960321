"""How late points and corrections changed the figures known when each season closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.functions import exact_mean, floor_hour, is_missing, wall_clock_micros
from heatwatch.operators.hourly import season_filter
from heatwatch.plans.reference_sql import READINGS_CTE
from heatwatch.settings import DEFAULT_THRESHOLD
from heatwatch.sources import read_table

# The month whose first day closes the books on a year's season.
CLOSING_MONTH = 10

STATES = ("then", "now")


def values_then_and_now(points: DataFrame) -> DataFrame:
    """record_name, Hour, and per in-season time the value known at the close of its season and today's.

    Both are NULL where missing. One pass over the points gives both states:
    rows that arrived together are first reduced to their largest valid value.
    """
    arrived = wall_clock_micros(F.col("ingested_at"))
    closed = F.make_timestamp_ntz(
        F.year("date_time"), F.lit(CLOSING_MONTH), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    pairs = ["record_name", "Hour", "date_time"]
    return (
        season_filter(points.where(F.col("date_time").isNotNull()))
        .select(
            "record_name",
            floor_hour(F.col("date_time")).alias("Hour"),
            "date_time",
            "ingested_at",
            F.when(~is_missing(F.col("value")), F.col("value")).alias("value"),
        )
        .repartition("record_name", "Hour")
        .groupBy(*pairs, "ingested_at")
        .agg(F.max("value").alias("value"))
        .groupBy(*pairs)
        .agg(
            F.max_by("value", F.when(F.col("ingested_at") < closed, arrived)).alias("value_then"),
            F.max_by("value", arrived).alias("value_now"),
        )
    )


def season_revisions(points: DataFrame, records: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per site and year with hours in either state: hours, HDH and events then and now, and revised readings."""
    revised = ~F.col("value_then").eqNullSafe(F.col("value_now"))
    hours = (
        values_then_and_now(points)
        .join(records.select("record_name", "site"), "record_name")
        .groupBy("site", "Hour")
        .agg(*[exact_mean(F.col(f"value_{s}")).alias(f"temp_{s}") for s in STATES], F.count_if(revised).alias("revised"))
        .where("temp_then IS NOT NULL OR temp_now IS NOT NULL")
        .withColumn("Year", F.year("Hour").cast("long"))
    )
    before = Window.partitionBy("site", "Year").orderBy("Hour").rowsBetween(Window.unboundedPreceding, -1)

    def onset(state: str) -> Column:
        """A hot hour whose previous hour observed in this state was not hot."""
        hot = F.col(f"temp_{state}") > threshold
        return hot & ~F.coalesce(F.last(hot, ignorenulls=True).over(before), F.lit(False))

    def excess(state: str) -> Column:
        return F.greatest(F.col(f"temp_{state}") - threshold, F.lit(0.0))

    return (
        hours.withColumns({f"onset_{s}": onset(s) for s in STATES})
        .groupBy("site", "Year")
        .agg(
            *[F.count(f"temp_{s}").alias(f"hours_{s}") for s in STATES],
            *[F.sum(excess(s)).alias(f"HDH_{s}") for s in STATES],
            *[F.count_if(f"onset_{s}").alias(f"events_{s}") for s in STATES],
            F.sum("revised").alias("revised_readings"),
        )
    )


def season_close_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions of every stored site-year since its season closed."""
    return season_revisions(read_table(spark, tables_dir, "series_points"), read_table(spark, tables_dir, "records"))


def _state_sql(state: str, points: str) -> str:
    """CTEs of one state: its values per record and time, and its figures per site and year."""
    readings = READINGS_CTE.replace("ranked", f"ranked_{state}").replace("readings AS", f"readings_{state} AS")
    return readings.replace("FROM series_points p", f"FROM {points} p") + f""",
hours_{state} AS (
  SELECT site, date_trunc('hour', date_time) AS Hour, round(avg(value), 9) AS t
  FROM readings_{state} WHERE month(date_time) BETWEEN 5 AND 9 GROUP BY ALL),
onsets_{state} AS (
  SELECT *, year(Hour) AS Year, t > 25 AND NOT coalesce(
           lag(t > 25) OVER (PARTITION BY site, year(Hour) ORDER BY Hour), false) AS onset FROM hours_{state}),
figures_{state} AS (
  SELECT site, Year, count(*) AS hours, sum(greatest(t - 25, 0)) AS HDH, count(*) FILTER (WHERE onset) AS events
  FROM onsets_{state} GROUP BY ALL)"""


SEASON_CLOSE_REVISIONS_SQL = f"""
WITH early AS (SELECT * FROM series_points WHERE ingested_at < make_timestamp(year(date_time), 10, 1, 0, 0, 0)),
{_state_sql("then", "early")},
{_state_sql("now", "series_points")},
revised AS (
  SELECT site, year(date_time) AS Year, count(*) AS n
  FROM readings_then a FULL JOIN readings_now b USING (site, record_name, date_time)
  WHERE a.value IS DISTINCT FROM b.value AND month(date_time) BETWEEN 5 AND 9 GROUP BY ALL)
SELECT site, Year, coalesce(a.hours, 0) AS hours_then, coalesce(b.hours, 0) AS hours_now,
       coalesce(a.HDH, 0) AS HDH_then, coalesce(b.HDH, 0) AS HDH_now,
       coalesce(a.events, 0) AS events_then, coalesce(b.events, 0) AS events_now, coalesce(n, 0) AS revised_readings
FROM figures_then a FULL JOIN figures_now b USING (site, Year) LEFT JOIN revised USING (site, Year)
"""
