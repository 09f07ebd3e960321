"""How far each logger strays from the other loggers of its site, to find drifting sensors before they are pooled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions import floor_hour
from heatwatch.functions.numbers import MEAN_DIGITS
from heatwatch.plans.jobs import stored_readings
from heatwatch.plans.reference_sql import READINGS_CTE


def compare_loggers(readings: DataFrame) -> DataFrame:
    """One row per record and year with hours that another logger of the site observed too.

    ``readings`` has record_name, site, date_time and value. In each hour the
    others' temperature is the plain mean of their hourly means. An hour brings
    together one mean per logger of a site. The distinct loggers met are taken
    from the few combinations that occur, not from every hour.
    """
    hours = readings.groupBy("site", "record_name", floor_hour(F.col("date_time")).alias("Hour")).agg(
        F.avg("value").alias("temp")
    )
    shared = (
        hours.groupBy("site", "Hour")
        .agg(F.collect_list(F.struct("record_name", "temp")).alias("loggers"), F.sum("temp").alias("total"))
        .where(F.size("loggers") > 1)
        .select(
            "site",
            F.year("Hour").cast("long").alias("Year"),
            "total",
            F.sort_array("loggers.record_name").alias("present"),
            F.inline("loggers"),
        )
    )
    others = (F.col("total") - F.col("temp")) / (F.size("present") - 1)
    by_present = (
        shared.withColumn("difference", F.col("temp") - others)
        .groupBy("record_name", "Year", "site", "present")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("difference").alias("sum"),
            F.sum(F.col("difference") * F.col("difference")).alias("squares"),
            F.max(F.abs("difference")).alias("largest"),
        )
    )
    return by_present.groupBy("record_name", "Year", "site").agg(
        F.sum("n").alias("shared_hours"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("present")))) - 1).cast("long").alias("other_records"),
        F.round(F.sum("sum") / F.sum("n"), MEAN_DIGITS).alias("mean_difference"),
        F.round(F.sqrt(F.sum("squares") / F.sum("n")), MEAN_DIGITS).alias("rms_difference"),
        F.round(F.max("largest"), MEAN_DIGITS).alias("max_abs_difference"),
    )


def logger_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of every stored record with its site's other records, per year."""
    return compare_loggers(stored_readings(spark, tables_dir))


LOGGER_AGREEMENT_SQL = f"""
WITH {READINGS_CTE},
h AS (SELECT site, record_name, date_trunc('hour', date_time) AS Hour, avg(value) AS t FROM readings GROUP BY ALL),
d AS (SELECT a.record_name, a.site, a.Hour, a.t - avg(b.t) AS diff
      FROM h a JOIN h b ON a.site = b.site AND a.Hour = b.Hour AND a.record_name <> b.record_name
      GROUP BY a.record_name, a.site, a.Hour, a.t),
met AS (SELECT a.record_name, year(a.Hour) AS Year, count(DISTINCT b.record_name) AS other_records
        FROM h a JOIN h b ON a.site = b.site AND a.Hour = b.Hour AND a.record_name <> b.record_name GROUP BY ALL)
SELECT record_name, Year, site, count(*) AS shared_hours, any_value(other_records) AS other_records,
       round(avg(diff), 9) AS mean_difference, round(sqrt(avg(diff * diff)), 9) AS rms_difference,
       round(max(abs(diff)), 9) AS max_abs_difference
FROM (SELECT *, year(Hour) AS Year FROM d) JOIN met USING (record_name, Year) GROUP BY record_name, Year, site
"""
