"""Marine heatwaves: spells of days unusually warm for the site and the time of year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.functions import floor_hour
from heatwatch.operators.hourly import season_filter
from heatwatch.plans.jobs import stored_readings
from heatwatch.plans.reference_sql import READINGS_CTE
from heatwatch.session import run_dir, write_and_read

# Calendar days on either side of a date that belong to its baseline, and the baseline's percentile.
BASELINE_DAYS = 5
UNUSUAL_SHARE = 0.9

# Unusual days in a row that make a spell, and days between two spells that still join them.
SPELL_DAYS = 5
JOINED_GAP_DAYS = 2

# Differences up to this many degrees are rounding of means, not warmth.
TOLERANCE = 1e-9


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """site, Date and daily_temp: the mean of the date's in-season hourly means."""
    hours = season_filter(readings).groupBy("site", floor_hour(F.col("date_time")).alias("Hour")).agg(F.avg("value").alias("temp"))
    return hours.groupBy("site", F.to_date("Hour").alias("Date")).agg(F.avg("temp").alias("daily_temp"))


def with_climatology(daily: DataFrame) -> DataFrame:
    """Add clim_mean, clim_p90 and unusual, from the site's days of all years around the same calendar day.

    Each day is counted towards the eleven calendar days around it, so a
    baseline is one aggregation and holds a few values per year.
    """
    dated = daily.withColumn("day", F.make_date(F.lit(2001), F.month("Date"), F.dayofmonth("Date")))
    around = F.sequence(F.date_sub("day", BASELINE_DAYS), F.date_add("day", BASELINE_DAYS))
    baseline = (
        dated.select("site", "daily_temp", F.explode(around).alias("day"))
        .groupBy("site", "day")
        .agg(F.avg("daily_temp").alias("clim_mean"), F.percentile("daily_temp", F.lit(UNUSUAL_SHARE)).alias("clim_p90"))
    )
    return (
        dated.join(baseline, ["site", "day"])
        .withColumn("unusual", F.col("daily_temp") - F.col("clim_p90") > TOLERANCE)
        .drop("day")
    )


def heatwave_dates(days: DataFrame) -> DataFrame:
    """site, Date and heatwave_id of every date in a heatwave, those between its spells included."""
    by_date = Window.partitionBy("site").orderBy("Date")
    spells = (
        days.where("unusual")
        .withColumn("run", F.date_sub("Date", F.row_number().over(by_date)))
        .groupBy("site", "run")
        .agg(F.min("Date").alias("start"), F.max("Date").alias("end"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= SPELL_DAYS)
    )
    by_start = Window.partitionBy("site").orderBy("start")
    between = F.date_diff("start", F.lag("end").over(by_start)) - 1
    return (
        spells.withColumn("begins", F.coalesce((between > JOINED_GAP_DAYS).cast("int"), F.lit(1)))
        .withColumn("heatwave_id", F.sum("begins").over(by_start))
        .groupBy("site", "heatwave_id")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("site", "heatwave_id", F.explode(F.sequence("start", "end")).alias("Date"))
    )


def heatwave_table(days: DataFrame) -> DataFrame:
    """One row per heatwave: site, heatwave_id, start, end and peak_excess over the climatological mean."""
    return (
        days.where("heatwave_id IS NOT NULL")
        .groupBy("site", "heatwave_id")
        .agg(
            F.min("Date").alias("start"),
            F.max("Date").alias("end"),
            F.max(F.col("daily_temp") - F.col("clim_mean")).alias("peak_excess"),
        )
    )


def heatwave_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observed day of the stored series with its climatology and heatwave.

    The table of heatwaves is written beside the days, below the shared folder.
    """
    out = run_dir(spark, "heatwaves")
    daily = write_and_read(daily_temperatures(stored_readings(spark, tables_dir)), f"{out}/daily")
    judged = write_and_read(with_climatology(daily), f"{out}/climatology")
    days = write_and_read(judged.join(heatwave_dates(judged), ["site", "Date"], "left"), f"{out}/days")
    heatwave_table(days).write.parquet(f"{out}/heatwaves")
    return days


HEATWAVE_DAYS_SQL = f"""
WITH {READINGS_CTE},
h AS (SELECT site, date_trunc('hour', date_time) AS Hour, avg(value) AS t
      FROM readings WHERE month(date_time) BETWEEN 5 AND 9 GROUP BY ALL),
d AS (SELECT site, CAST(Hour AS DATE) AS Date, avg(t) AS daily_temp FROM h GROUP BY ALL),
c AS (SELECT *, make_date(2001, month(Date), day(Date)) AS cal FROM d),
b AS (SELECT x.site, x.Date, x.daily_temp, avg(y.daily_temp) AS clim_mean, quantile_cont(y.daily_temp, 0.9) AS clim_p90
      FROM c x JOIN c y ON x.site = y.site AND abs(date_diff('day', x.cal, y.cal)) <= 5 GROUP BY ALL),
u AS (SELECT *, daily_temp - clim_p90 > 1e-9 AS unusual FROM b),
r AS (SELECT site, Date, Date - CAST(row_number() OVER (PARTITION BY site ORDER BY Date) AS INT) AS run FROM u WHERE unusual),
s AS (SELECT site, min(Date) AS a, max(Date) AS z FROM r GROUP BY site, run HAVING count(*) >= 5),
j AS (SELECT *, coalesce(date_diff('day', lag(z) OVER (PARTITION BY site ORDER BY a), a) > 3, true) AS begins FROM s),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY site ORDER BY a) AS id FROM j),
w AS (SELECT site, id, min(a) AS a, max(z) AS z FROM n GROUP BY ALL)
SELECT u.site, u.Date, daily_temp, clim_mean, clim_p90, unusual, CAST(w.id AS BIGINT) AS heatwave_id
FROM u LEFT JOIN w ON u.site = w.site AND u.Date BETWEEN w.a AND w.z
"""
