"""Heat that strikes many sites at once: periods in which several sites are in warming events together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.functions import hours_between
from heatwatch.operators.analytics import estuary_names
from heatwatch.operators.events import warming_events
from heatwatch.operators.hourly import hourly_metrics
from heatwatch.plans.stored_hours import HOURS_CTE, site_hours
from heatwatch.sources import read_table


def shared_periods(spans: DataFrame, key: str) -> DataFrame:
    """Maximal periods in which at least n spans of a key run, for every n from 2: key, n, period_start, period_end.

    ``spans`` has the key, ``start`` and ``end``; the spans of one site must not
    touch. Starts and ends are first added up per key and moment, so a window
    holds at most one row for each moment, however many sites there are. A rise
    of the count from 3 to 5 then starts the periods of n = 4 and n = 5.
    """
    bounds = [F.struct(F.col(c).alias("at"), F.lit(change).alias("change")) for c, change in (("start", 1), ("end", -1))]
    changes = spans.select(key, F.inline(F.array(*bounds)))
    moments = changes.groupBy(key, "at").agg(F.sum("change").alias("change")).where("change != 0")
    now = F.sum("change").over(Window.partitionBy(key).orderBy("at"))
    low, high = F.least("now", F.col("now") - F.col("change")) + 1, F.greatest("now", F.col("now") - F.col("change"))
    ranges = (
        moments.withColumn("now", now)
        .where(high > 1)
        .select(key, "at", (F.col("change") > 0).alias("begins"), F.explode(F.sequence(F.greatest(low, F.lit(2)), high)).alias("n"))
    )
    ending = F.lead("at").over(Window.partitionBy(key, "n").orderBy("at"))
    return ranges.withColumn("period_end", ending).where("begins").select(key, "n", F.col("at").alias("period_start"), "period_end")


def regional_periods(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Periods of shared heat per estuary, and for the whole network (estuary NULL).

    An event lasts to the end of its last hour. Spellings of an estuary that
    differ in case or outer spaces are one; the one that sorts first is shown.
    """
    spans = events.select("site", F.col("event_start").alias("start"), (F.col("event_end") + F.expr("INTERVAL 1 HOUR")).alias("end"))
    local = spans.join(estuary_names(sites).distinct(), "site").drop("site")
    network = spans.select("start", "end", F.lit(None).cast("string").alias("estuary"))
    return shared_periods(local.unionByName(network), "estuary").select(
        "estuary",
        F.col("n").cast("long").alias("sites_at_least"),
        "period_start",
        "period_end",
        hours_between(F.col("period_start"), F.col("period_end")).alias("hours"),
    )


def regional_heat_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which several stored sites of an estuary, or of the network, are in warming events together."""
    return regional_periods(warming_events(hourly_metrics(site_hours(spark, tables_dir))), read_table(spark, tables_dir, "sites"))


REGIONAL_HEAT_PERIODS_SQL = f"""
WITH {HOURS_CTE},
o AS (SELECT *, t > 25 AS hot, t > 25 AND NOT coalesce(lag(t) OVER (PARTITION BY site, Year ORDER BY Hour) > 25, false) AS onset FROM hours),
e AS (SELECT site, Year, min(Hour) AS s, max(Hour) + INTERVAL 1 HOUR AS e
      FROM (SELECT *, sum(CAST(onset AS INT)) OVER (PARTITION BY site, Year ORDER BY Hour) AS id FROM o) WHERE hot GROUP BY site, Year, id),
g AS (SELECT lower(trim(estuary)) AS region, e.* FROM e JOIN (SELECT DISTINCT site, estuary FROM sites) USING (site)
      UNION ALL SELECT NULL, * FROM e),
c AS (SELECT region, h, count(DISTINCT site) AS n FROM g, generate_series(s, e - INTERVAL 1 HOUR, INTERVAL 1 HOUR) x(h) GROUP BY ALL),
l AS (SELECT region, h, k FROM c, generate_series(2, n) y(k)),
i AS (SELECT *, h - to_hours(row_number() OVER (PARTITION BY region, k ORDER BY h)) AS island FROM l),
names AS (SELECT lower(trim(estuary)) AS region, min(trim(estuary)) AS estuary FROM sites GROUP BY 1)
SELECT estuary, k AS sites_at_least, min(h) AS period_start, max(h) + INTERVAL 1 HOUR AS period_end, count(*) AS hours
FROM i LEFT JOIN names USING (region) GROUP BY region, estuary, k, island
"""
