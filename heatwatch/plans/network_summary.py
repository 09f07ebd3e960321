"""One annual heat summary over both sources: stored series, and exports of the records that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.functions import exact_mean, floor_hour, record_name_from_file_name
from heatwatch.operators.hourly import hourly_metrics, season_filter
from heatwatch.plans.jobs import stored_readings
from heatwatch.plans.reference_sql import PARSED_CTE, READINGS_CTE
from heatwatch.settings import DEFAULT_THRESHOLD
from heatwatch.sources import clean_export_readings, read_table


def pooled_annual_summary(stored: DataFrame, exported: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Annual figures per site from readings (site, date_time, value) of both sources, each reading weighing the same."""
    columns = ["site", "date_time", "value"]
    readings = stored.select(*columns, F.lit(1).alias("stored")).union(exported.select(*columns, F.lit(0)))
    hours = (
        season_filter(readings)
        .groupBy("site", floor_hour(F.col("date_time")).alias("Hour"))
        .agg(
            exact_mean(F.col("value")).alias("hourly_temp"),
            F.sum("stored").alias("stored"),
            F.sum(1 - F.col("stored")).alias("exported"),
        )
    )
    hourly = hourly_metrics(hours, threshold, keep=("stored", "exported"))
    was_hot = F.lag("above_thresh", 1, False).over(Window.partitionBy("site", "Year").orderBy("Hour"))
    return (
        hourly.withColumn("onset", F.col("above_thresh") & ~was_hot)
        .groupBy("site", "Year")
        .agg(
            F.sum("exported").alias("exported_readings"),
            F.sum("stored").alias("stored_readings"),
            F.count(F.lit(1)).alias("hours"),
            F.sum("HDH_hour").alias("Total_HDH"),
            F.sum("CDH_hour").alias("Total_CDH"),
            F.count_if("onset").alias("Number_warming_events"),
            F.count_distinct("Date").alias("n_days"),
            (F.count_if("above_thresh") * 100.0 / F.count(F.lit(1))).alias("Site_pct_time_above"),
        )
    )


def network_annual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual summary of every monitored site; export lines of records with stored points are not even parsed."""
    stored_names = read_table(spark, tables_dir, "series_points").select("record_name").distinct()
    lines = (
        read_table(spark, tables_dir, "export_lines")
        .withColumn("record_name", record_name_from_file_name(F.col("file_name")))
        .join(stored_names, "record_name", "left_anti")
    )
    return pooled_annual_summary(stored_readings(spark, tables_dir), clean_export_readings(lines))


NETWORK_ANNUAL_SUMMARY_SQL = f"""
WITH {READINGS_CTE}, {PARSED_CTE},
pooled AS (
  SELECT site, date_time, value, 1 AS stored FROM readings
  UNION ALL
  SELECT site, date_time, value, 0 FROM ereadings
  WHERE replace(file_name, '.EntireRecord.csv', '') NOT IN (SELECT record_name FROM series_points)),
h AS (
  SELECT site, date_trunc('hour', date_time) AS Hour, round(avg(value), 9) AS t,
         sum(stored) AS stored, count(*) - sum(stored) AS exported
  FROM pooled WHERE month(date_time) BETWEEN 5 AND 9 GROUP BY ALL),
o AS (
  SELECT *, year(Hour) AS Year, t > 25 AND NOT coalesce(
           lag(t > 25) OVER (PARTITION BY site, year(Hour) ORDER BY Hour), false) AS onset FROM h)
SELECT site, Year, CAST(sum(exported) AS BIGINT) AS exported_readings, CAST(sum(stored) AS BIGINT) AS stored_readings,
       count(*) AS hours, sum(greatest(t - 25, 0)) AS Total_HDH, sum(least(t - 25, 0)) AS Total_CDH,
       count(*) FILTER (WHERE onset) AS Number_warming_events, count(DISTINCT CAST(Hour AS DATE)) AS n_days,
       100.0 * count(*) FILTER (WHERE t > 25) / count(*) AS Site_pct_time_above
FROM o GROUP BY site, Year
"""
