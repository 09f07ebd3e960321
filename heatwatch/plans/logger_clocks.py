"""Loggers with a wrongly set clock: the shift at which a record best follows its site's other loggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.functions import floor_hour, hours_between
from heatwatch.plans.stored_hours import FINITE_CTE, finite_readings

# Hours that a clock may be off either way.
MAX_SHIFT = 12

# Decimals of a misfit, in degrees Celsius.
_DIGITS = 6


def clock_shifts(readings: DataFrame, max_shift: int = MAX_SHIFT) -> DataFrame:
    """Per record and year the shift in hours with the smallest misfit to the other loggers, positive if its clock is ahead.

    The misfit at shift k is the standard deviation of the record's hourly mean
    minus the others' k hours earlier. All shifts are compared over the same
    hours: those whose whole surroundings the other loggers observed. A record
    is set against every hour of its site; both grow with time, not with the
    number of readings in an hour.
    """
    hours = readings.groupBy("site", "record_name", floor_hour(F.col("date_time")).alias("Hour")).agg(F.avg("value").alias("own"))
    site = hours.groupBy("site", "Hour").agg(F.sum("own").alias("total"), F.count(F.lit(1)).alias("n"))
    records = hours.select("site", "record_name").distinct()
    others = (F.col("total") - F.coalesce("own", F.lit(0.0))) / (F.col("n") - F.col("own").isNotNull().cast("int"))
    alone = (F.col("n") == 1) & F.col("own").isNotNull()
    series = (
        site.join(records, "site")
        .join(hours, ["site", "record_name", "Hour"], "left")
        .where(~alone)
        .select("site", "record_name", "Hour", "own", others.alias("others"))
    )
    by_hour = Window.partitionBy("record_name", "site").orderBy("Hour")
    around = hours_between(F.lag("Hour", max_shift).over(by_hour), F.lead("Hour", max_shift).over(by_hour))
    shifts = range(-max_shift, max_shift + 1)
    differences = {f"at_{i}": F.col("own") - F.lag("others", k).over(by_hour) for i, k in enumerate(shifts)}
    compared = series.withColumns({"around": around} | differences).where((F.col("around") == 2 * max_shift) & F.col("own").isNotNull())
    misfits = [F.round(F.stddev_pop(name), _DIGITS).alias(name) for name in differences]
    by_year = compared.groupBy("record_name", F.year("Hour").cast("long").alias("Year"), "site").agg(F.count(F.lit(1)).alias("compared_hours"), *misfits)
    choices = [F.struct(F.col(f"at_{i}").alias("misfit"), F.lit(abs(k)), F.lit(k).alias("shift")) for i, k in enumerate(shifts)]
    return by_year.withColumn("best", F.array_min(F.array(*choices))).select(
        "record_name",
        "Year",
        "site",
        "compared_hours",
        F.col("best.shift").cast("long").alias("shift_hours"),
        F.col("best.misfit").alias("misfit"),
        F.col(f"at_{max_shift}").alias("misfit_unshifted"),
    )


def logger_clock_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock shift of every stored record, per year."""
    return clock_shifts(finite_readings(spark, tables_dir))


LOGGER_CLOCK_SHIFT_SQL = f"""
WITH {FINITE_CTE},
h AS (SELECT site, record_name, date_trunc('hour', date_time) AS Hour, avg(value) AS t FROM finite GROUP BY ALL),
o AS (SELECT r.record_name, s.Hour, avg(s.t) AS o FROM (SELECT DISTINCT site, record_name FROM h) r
      JOIN h s ON s.site = r.site AND s.record_name <> r.record_name GROUP BY ALL),
d AS (SELECT h.record_name, h.site, h.Hour, h.t - o.o AS d, date_diff('hour', o.Hour, h.Hour) AS k
      FROM h JOIN o ON o.record_name = h.record_name AND o.Hour BETWEEN h.Hour - INTERVAL 12 HOUR AND h.Hour + INTERVAL 12 HOUR),
c AS (SELECT *, count(*) OVER (PARTITION BY record_name, Hour) AS around FROM d),
m AS (SELECT record_name, year(Hour) AS Year, site, k, count(*) AS n, round(stddev_pop(d), 6) AS misfit FROM c WHERE around = 25 GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY record_name, Year ORDER BY misfit, abs(k), k) AS place FROM m)
SELECT b.record_name, b.Year, b.site, b.n AS compared_hours, b.k AS shift_hours, b.misfit, m.misfit AS misfit_unshifted
FROM b JOIN m ON m.record_name = b.record_name AND m.Year = b.Year AND m.k = 0 WHERE place = 1
"""
