"""Temperature percentiles for any span of years, from stored summaries that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.plans.stored_hours import HOURS_CTE, site_hours
from heatwatch.session import run_dir, write_and_read

# Size of a quantile sketch. At 1,600, ranks are off by less than a quarter of a percent nearly always.
SKETCH_SIZE = 1600

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def yearly_sketches(hours: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One mergeable summary per site and year: the number of hours and a sketch of their temperatures."""
    return hours.groupBy("site", "Year").agg(
        F.count(F.lit(1)).alias("hours"), F.kll_sketch_agg_double("hourly_temp", F.lit(size)).alias("sketch")
    )


def span_quantiles(sketches: DataFrame, percentiles: dict[str, float] = PERCENTILES) -> DataFrame:
    """Percentiles of every span between two years of a site, from its yearly summaries alone."""
    years = sketches.groupBy("site").agg(F.collect_list("Year").alias("years"))
    starts = F.filter("years", lambda y: y <= F.col("Year"))
    ends = F.filter("years", lambda y: y >= F.col("Year"))
    spans = (
        sketches.join(years, "site")
        .withColumn("from_year", F.explode(starts))
        .withColumn("to_year", F.explode(ends))
        .groupBy("site", "from_year", "to_year")
        .agg(F.sum("hours").alias("hours"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    at = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in percentiles.items()]
    return spans.select("site", "from_year", "to_year", "hours", *at)


def multi_year_temp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10th, 50th and 90th percentile of hourly temperatures for every span of years of every stored site."""
    stored = write_and_read(yearly_sketches(site_hours(spark, tables_dir)), f"{run_dir(spark, 'temperature-sketches')}/years")
    return span_quantiles(stored)


# The share of a span's hours at or below, and below, a given value; to check the percentiles with.
TEMPERATURE_RANKS_SQL = f"""
WITH {HOURS_CTE}
SELECT q.*, count(*) AS n, avg(CAST(t <= value AS INT)) AS upto, avg(CAST(t < value AS INT)) AS below
FROM quantiles q JOIN hours h ON h.site = q.site AND h.Year BETWEEN q.from_year AND q.to_year GROUP BY ALL
"""
