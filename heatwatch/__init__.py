"""heatwatch: heat-exposure metrics for continuous water-temperature records on Spark.

Readings from many monitoring sites are cleaned, averaged to clock hours within
the May-September season, and turned into heating and cooling degree-hours
against a threshold, warming events, warm-day runs and daily, annual and
whole-record summaries. Every step is a DataFrame transformation over all
sites at once; nothing is collected to the driver.
"""

from heatwatch.settings import DEFAULT_THRESHOLD, SEASON_MONTHS
from heatwatch.plans.pipeline import SiteMetrics, site_metrics

__all__ = ["DEFAULT_THRESHOLD", "SEASON_MONTHS", "SiteMetrics", "site_metrics"]
