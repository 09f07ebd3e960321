"""Network-level analyses built on hourly metrics and annual totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.operators.events import label_runs


def annual_hdh(hourly_m: DataFrame) -> DataFrame:
    """Total HDH, hours and hot hours per site and year."""
    return hourly_m.groupBy("site", "Year").agg(
        F.sum("HDH_hour").alias("Total_HDH"),
        F.count(F.lit(1)).alias("hours"),
        F.count_if("above_thresh").alias("hot_hours"),
    )


def monthly_degree_hours(hourly_m: DataFrame) -> DataFrame:
    """HDH, CDH, hours and hot-hour share per site, year and month of the hour."""
    return (
        hourly_m.groupBy("site", "Year", F.month("Hour").cast("long").alias("month"))
        .agg(
            F.sum("HDH_hour").alias("HDH"),
            F.sum("CDH_hour").alias("CDH"),
            F.count(F.lit(1)).alias("hours"),
            F.count_if("above_thresh").alias("hot_hours"),
        )
        .withColumn("pct_time_above", F.col("hot_hours") * 100.0 / F.col("hours"))
    )


def annual_hdh_pivot(hourly_m: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """One row per site, one HDH column per year (NULL for years without hours).

    The years are given, so the pivot needs no extra pass to discover them.
    """
    wide = hourly_m.groupBy("site").pivot("Year", list(years)).agg(F.sum("HDH_hour"))
    return wide.select("site", *[F.col(str(y)).alias(f"hdh_{y}") for y in years])


def annual_hdh_rank(hourly_m: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` sites per year by total HDH (ties by site), ranked 1.. without gaps.

    The window is partitioned by year over one row per site-year. Because the
    ranking is a ``row_number`` filtered to ``top``, Spark inserts a partial
    group limit before the shuffle: each map task sends at most ``top`` rows
    per year, however many sites the network has.
    """
    w = Window.partitionBy("Year").orderBy(F.desc("Total_HDH"), F.asc("site"))
    return (
        annual_hdh(hourly_m)
        .withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= top)
        .select("Year", "rank", "site", "Total_HDH")
    )


def annual_hdh_anomaly(hourly_m: DataFrame) -> DataFrame:
    """Each site-year's HDH against the site's mean over its observed years."""
    w = Window.partitionBy("site")
    return (
        annual_hdh(hourly_m)
        .withColumn("site_mean", F.avg("Total_HDH").over(w))
        .select(
            "site",
            "Year",
            "Total_HDH",
            "site_mean",
            (F.col("Total_HDH") - F.col("site_mean")).alias("anomaly"),
            F.count(F.lit(1)).over(w).alias("n_years"),
        )
    )


def threshold_summary(hourly_m: DataFrame, threshold: Column) -> DataFrame:
    """Annual HDH, hot hours, event count and percent hot against a per-site threshold.

    ``hourly_m`` carries the threshold column; HDH and the hot flag are
    recomputed against it, so each site is judged by its own value.
    """
    t = F.col("hourly_temp")
    judged = hourly_m.withColumns(
        {"HDH_hour": F.greatest(t - threshold, F.lit(0.0)), "above_thresh": t > threshold}
    )
    labelled = label_runs(judged, F.col("above_thresh"))
    return (
        labelled.groupBy("site", "Year")
        .agg(
            F.first(threshold).alias("threshold"),
            F.sum("HDH_hour").alias("Total_HDH"),
            F.count_if("above_thresh").alias("hot_hours"),
            F.max("event_id").alias("Number_warming_events"),
            F.count(F.lit(1)).alias("_hours"),
        )
        .select(
            "site",
            "Year",
            "threshold",
            "Total_HDH",
            "hot_hours",
            F.coalesce("Number_warming_events", F.lit(0)).cast("long").alias("Number_warming_events"),
            (F.col("hot_hours") * 100.0 / F.col("_hours")).alias("pct_time_above"),
        )
    )


def threshold_sweep(hourly_m: DataFrame, thresholds: tuple[float, ...]) -> DataFrame:
    """Per site and threshold: HDH, hot hours, events and percent hot.

    One window finds the observed hour before each hour; an event begins where
    an hour is hot and the one before is not. All thresholds are aggregated
    side by side and then turned into rows, so hours are never repeated.
    """
    before = F.lag("hourly_temp").over(Window.partitionBy("site", "Year").orderBy("Hour"))
    hours = hourly_m.select("site", "hourly_temp", before.alias("before"))
    t = F.col("hourly_temp")

    def figures(threshold: float) -> Column:
        limit = F.lit(float(threshold))
        begins = (t > limit) & ~F.coalesce(F.col("before") > limit, F.lit(False))
        return F.struct(
            limit.alias("threshold"),
            F.sum(F.greatest(t - limit, F.lit(0.0))).alias("Total_HDH"),
            F.count_if(t > limit).alias("hot_hours"),
            F.count_if(begins).alias("n_events"),
            (F.count_if(t > limit) * 100.0 / F.count(F.lit(1))).alias("pct_time_above"),
        )

    swept = hours.groupBy("site").agg(F.array(*[figures(x) for x in thresholds]).alias("rows"))
    return swept.select("site", F.inline("rows"))


def estuary_names(sites: DataFrame) -> DataFrame:
    """Map each site to its estuary, with spelling variants (case, spaces) merged.

    The shown name is the trimmed spelling that sorts first among the variants.
    """
    trimmed = sites.select("site", F.trim("estuary").alias("_name"))
    canon = trimmed.groupBy(F.lower("_name").alias("_key")).agg(F.min("_name").alias("estuary"))
    return trimmed.withColumn("_key", F.lower("_name")).join(canon, "_key").select("site", "estuary")


def estuary_rollup(hourly_m: DataFrame, sites: DataFrame) -> DataFrame:
    """Annual HDH rolled up from sites to estuaries and to the whole network.

    Site-years are aggregated first, so the grouping sets run over one row per
    site and year rather than over hours.
    """
    per_site = annual_hdh(hourly_m).join(estuary_names(sites), "site")
    rolled = per_site.groupingSets(
        [["Year", "estuary", "site"], ["Year", "estuary"], ["Year"]], "Year", "estuary", "site"
    ).agg(
        F.count_distinct("site").alias("sites"),
        F.sum("Total_HDH").alias("Total_HDH"),
        F.sum("hours").alias("hours"),
        F.sum("hot_hours").alias("hot_hours"),
        F.grouping("estuary").alias("_ge"),
        F.grouping("site").alias("_gs"),
    )
    level = F.when(F.col("_ge") == 1, "all").when(F.col("_gs") == 1, "estuary").otherwise("site")
    return rolled.select(
        "Year",
        level.alias("level"),
        "estuary",
        "site",
        "sites",
        "Total_HDH",
        "hours",
        "hot_hours",
    )


def hourly_quantiles(hourly_m: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of hourly temperature per site-year.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size), so no group is ever sorted whole.
    """
    q = F.percentile_approx("hourly_temp", [0.1, 0.5, 0.9], accuracy)
    return (
        hourly_m.groupBy("site", "Year")
        .agg(F.count(F.lit(1)).alias("n_hours"), q.alias("_q"))
        .select(
            "site",
            "Year",
            "n_hours",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def hdh_consistency(
    hourly_m: DataFrame,
    daily: DataFrame,
    events: DataFrame,
    annual: DataFrame,
    site: DataFrame,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Total HDH of each site from five tables, and whether they all agree."""
    parts = [
        hourly_m.groupBy("site").agg(F.sum("HDH_hour").alias("from_hours")),
        daily.groupBy("site").agg(F.sum("daily_HDH").alias("from_days")),
        events.groupBy("site").agg(F.sum("Total_HDH").alias("from_events")),
        annual.groupBy("site").agg(F.sum("Total_HDH").alias("from_years")),
        site.select("site", F.col("Total_HDH").alias("from_site")),
    ]
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.join(p, "site", "left")
    joined = joined.withColumn("from_events", F.coalesce("from_events", F.lit(0.0)))
    cols = ["from_hours", "from_days", "from_events", "from_years", "from_site"]
    hi = F.greatest(*[F.col(c) for c in cols])
    lo = F.least(*[F.col(c) for c in cols])
    scale = F.greatest(F.abs(hi), F.abs(lo))
    agree = F.coalesce((hi - lo) <= F.lit(tolerance) * scale, F.lit(False))
    return joined.select("site", *cols, agree.alias("consistent"))
