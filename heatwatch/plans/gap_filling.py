"""Annual heat totals that short outages do not lower: observed and gap-filled figures side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.functions import hours_between
from heatwatch.functions.numbers import MEAN_DIGITS
from heatwatch.plans.stored_hours import HOURS_CTE, site_hours
from heatwatch.settings import DEFAULT_THRESHOLD

# Missing hours between two observed ones that are filled at most.
MAX_GAP_HOURS = 3


def fill_gaps(hours: DataFrame, threshold: float = DEFAULT_THRESHOLD, max_gap: int = MAX_GAP_HOURS) -> DataFrame:
    """Observed and filled hours, degree-hours and hot hours per site and year.

    ``hours`` has site, Year, Hour and hourly_temp. A gap's hours lie on the
    straight line between the observed hours around it. They are summed where
    the gap starts, so no rows are added.
    """
    following = Window.partitionBy("site", "Year").orderBy("Hour")
    gap = hours_between(F.col("Hour"), F.col("next_hour")) - 1
    step = (F.col("next_temp") - F.col("hourly_temp")) / (F.col("gap") + 1)
    filled = F.transform(F.sequence(F.lit(1), F.col("gap").cast("int")), lambda k: F.round(F.col("hourly_temp") + step * k, MEAN_DIGITS))
    heat = F.aggregate("filled", F.lit(0.0), lambda total, t: total + F.greatest(t - threshold, F.lit(0.0)))
    rows = (
        hours.withColumns({"next_hour": F.lead("Hour").over(following), "next_temp": F.lead("hourly_temp").over(following)})
        .withColumn("gap", gap)
        .withColumn("filled", F.when(F.col("gap").between(1, max_gap), filled).otherwise(F.array().cast("array<double>")))
        .select(
            "site",
            "Year",
            F.size("filled").alias("n_filled"),
            F.greatest(F.col("hourly_temp") - threshold, F.lit(0.0)).alias("hdh"),
            heat.alias("filled_hdh"),
            (F.col("hourly_temp") > threshold).cast("int").alias("hot"),
            F.size(F.filter("filled", lambda t: t > threshold)).alias("filled_hot"),
        )
    )
    return rows.groupBy("site", "Year").agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.sum("n_filled").alias("filled_hours"),
        F.sum("hdh").alias("HDH_observed"),
        (F.sum("hdh") + F.sum("filled_hdh")).alias("HDH_filled"),
        F.sum("hot").alias("hot_hours_observed"),
        F.sum(F.col("hot") + F.col("filled_hot")).alias("hot_hours_filled"),
    )


def gap_filled_annual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual heat of every stored site, with and without gaps of up to three hours filled."""
    return fill_gaps(site_hours(spark, tables_dir))


GAP_FILLED_ANNUAL_SUMMARY_SQL = f"""
WITH {HOURS_CTE},
n AS (SELECT *, lead(Hour) OVER w AS h2, lead(t) OVER w AS t2 FROM hours WINDOW w AS (PARTITION BY site ORDER BY Hour)),
f AS (SELECT site, Year, round(t + (t2 - t) * k / date_diff('hour', Hour, h2), 9) AS t, 1 AS filled
      FROM n, range(1, 4) r(k) WHERE date_diff('hour', Hour, h2) BETWEEN 2 AND 4 AND k < date_diff('hour', Hour, h2)),
u AS (SELECT site, Year, t, 0 AS filled FROM hours UNION ALL SELECT * FROM f)
SELECT site, Year, CAST(sum(1 - filled) AS BIGINT) AS observed_hours, CAST(sum(filled) AS BIGINT) AS filled_hours,
       sum((1 - filled) * greatest(t - 25, 0)) AS HDH_observed, sum(greatest(t - 25, 0)) AS HDH_filled,
       count(*) FILTER (t > 25 AND filled = 0) AS hot_hours_observed, count(*) FILTER (t > 25) AS hot_hours_filled
FROM u GROUP BY site, Year
"""
