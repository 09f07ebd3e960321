"""Whether a site's summers grow hotter: a rank-based trend test over its years."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.numbers import MEAN_DIGITS
from heatwatch.plans.stored_hours import HOURS_CTE, site_hours
from heatwatch.settings import DEFAULT_THRESHOLD


def annual_heat(hours: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Degree-hours per observed day of every site and year: site, Year, heat."""
    days = hours.groupBy("site", "Year", F.to_date("Hour").alias("Date")).agg(
        F.sum(F.greatest(F.col("hourly_temp") - threshold, F.lit(0.0))).alias("hdh")
    )
    return days.groupBy("site", "Year").agg(F.round(F.sum("hdh") / F.count(F.lit(1)), MEAN_DIGITS).alias("heat"))


def two_sided_p(z: Column) -> Column:
    """Probability that a standard normal value lies farther from 0 than ``z``.

    The error function is summed as a series of positive terms. Beyond 8 the
    result is 0 in fifteen digits.
    """
    x = F.least(F.abs(z), F.lit(8.0)) / math.sqrt(2)
    start = F.struct(x.alias("term"), x.alias("total"))

    def add(acc: Column, k: Column) -> Column:
        term = acc.term * 2 * x * x / (2 * k + 1)
        return F.struct(term.alias("term"), (acc.total + term).alias("total"))

    total = F.aggregate(F.sequence(F.lit(1), F.lit(200)), start, add, lambda acc: acc.total)
    return F.greatest(1 - total * F.exp(-x * x) * 2 / math.sqrt(math.pi), F.lit(0.0))


def trend(annual: DataFrame) -> DataFrame:
    """Median slope between a site's years, and how significant it is: site, n_years, slope, S, p_value.

    ``annual`` has site, Year and heat. A site's years are few, so their pairs
    are compared inside one row.
    """
    sites = annual.groupBy("site").agg(F.collect_list(F.struct("Year", "heat")).alias("years"))
    slopes = F.flatten(
        F.transform(
            "years",
            lambda a: F.transform(F.filter("years", lambda b: b.Year > a.Year), lambda b: (b.heat - a.heat) / (b.Year - a.Year)),
        )
    )
    equal = F.transform("years", lambda a: F.size(F.filter("years", lambda b: b.heat == a.heat)))
    n, s, pairs = F.col("n_years"), F.col("S"), F.size("slopes")
    middle = (F.get("slopes", F.call_function("div", pairs - 1, F.lit(2)).cast("int")) + F.get("slopes", F.call_function("div", pairs, F.lit(2)).cast("int"))) / 2
    # Each of t equal years adds (t - 1)(2t + 5), together t(t - 1)(2t + 5).
    ties = F.aggregate("equal", F.lit(0).cast("long"), lambda total, t: total + (t - 1) * (2 * t + 5))
    deviation = F.sqrt((n * (n - 1) * (2 * n + 5) - F.col("ties")) / 18)
    return (
        sites.select("site", F.size("years").cast("long").alias("n_years"), F.sort_array(slopes).alias("slopes"), equal.alias("equal"))
        .withColumn("S", F.aggregate("slopes", F.lit(0).cast("long"), lambda total, x: total + F.signum(x).cast("long")))
        .withColumn("ties", ties)
        .select(
            "site",
            "n_years",
            F.when(pairs > 0, middle).alias("slope"),
            "S",
            F.when(pairs > 0, F.when(s == 0, 1.0).otherwise(two_sided_p((F.abs(s) - 1) / deviation))).alias("p_value"),
        )
    )


def annual_heat_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of the annual heat of every stored site."""
    return trend(annual_heat(site_hours(spark, tables_dir)))


ANNUAL_HEAT_SQL = f"""
WITH {HOURS_CTE}
SELECT site, Year, round(sum(greatest(t - 25, 0)) / count(DISTINCT CAST(Hour AS DATE)), 9) AS heat FROM hours GROUP BY site, Year
"""
