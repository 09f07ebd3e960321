"""Named jobs over a folder of stored tables.

Each job takes a session and the folder that holds ``sites``, ``records``,
``export_lines`` and ``series_points`` as Parquet, and returns a lazy
DataFrame. Jobs that write tables put them in a fresh folder below the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions import is_missing
from heatwatch.operators import analytics as an
from heatwatch.operators import coverage as cov
from heatwatch.operators import daily as dl
from heatwatch.operators import events as ev
from heatwatch.operators import quality as qa
from heatwatch.operators import summary as sm
from heatwatch.operators.hourly import hourly_means, hourly_metrics, season_filter, threshold_series
from heatwatch.plans import incremental
from heatwatch.plans.pipeline import site_metrics
from heatwatch.plans.report import metric_glossary, report_file_names, report_row_counts, write_report
from heatwatch.session import run_dir
from heatwatch.settings import DEFAULT_THRESHOLD, SEASON_MONTHS
from heatwatch.sources import (
    clean_export_readings,
    current_points,
    current_readings,
    keep_missing_points,
    parse_export_lines,
    read_table,
    select_records,
)

# Calendar years the monitoring record spans, for the wide annual table.
RECORD_YEARS = (2019, 2020, 2021, 2022, 2023, 2024)

# Thresholds compared by the sensitivity sweep, in degrees Celsius.
SWEEP_THRESHOLDS = (23.0, 24.0, 25.0, 26.0, 27.0)

# Site whose records the record-selection job reads.
SELECTED_SITE = "KTC00000"

# Gap in hours beyond which a gap-limited warming event ends.
MAX_EVENT_GAP_HOURS = 3

# Missing days between two observed days beyond which a gap-limited warm-day run ends.
MAX_MISSING_WARM_DAYS = 1

# Share of the season's hours, in percent, below which a year counts as poorly covered.
LOW_COVERAGE_PCT = 50.0


# ---------------------------------------------------------------- inputs


def stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings of every stored series, tagged with their site."""
    return current_readings(
        read_table(spark, tables_dir, "series_points"), read_table(spark, tables_dir, "records")
    )


def stored_hourly(
    spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Hourly metrics of the stored series at one threshold."""
    return hourly_metrics(hourly_means(stored_readings(spark, tables_dir)), threshold)


def stored_local_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly metrics with logger clocks read in each site's zone (days are UTC dates)."""
    sites = read_table(spark, tables_dir, "sites").select("site", "tz")
    readings = stored_readings(spark, tables_dir).join(sites, "site")
    hourly = hourly_means(readings, keys=("site", "tz"))
    return hourly_metrics(hourly, DEFAULT_THRESHOLD, tz=F.col("tz"))


def export_readings(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical readings of all stored export lines."""
    return clean_export_readings(read_table(spark, tables_dir, "export_lines"), keep)


def _stored_events(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    hourly = stored_hourly(spark, tables_dir)
    return hourly, ev.warming_events(hourly)


# ---------------------------------------------------------------- events


def event_onsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hour of every warming event per site-year."""
    return ev.event_onsets(stored_hourly(spark, tables_dir))


def event_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot hours labelled with their warming event."""
    return ev.event_hours(stored_hourly(spark, tables_dir)).select(
        "site", "Year", "Hour", "hourly_temp", "HDH_hour", "event_id"
    )


def warming_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming events, each year's listed by falling HDH."""
    return ev.order_warming_events(_stored_events(spark, tables_dir)[1])


def event_stats_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event count, mean duration and its SE per site, pooled over years."""
    return sm.run_stats(stored_hourly(spark, tables_dir), F.col("above_thresh"), ("site",), single_se_zero=False)


def event_stats_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event count, mean duration and SE per site and observed year."""
    return sm.run_stats(
        stored_hourly(spark, tables_dir), F.col("above_thresh"), ("site", "Year"), single_se_zero=True
    )


def cooling_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive observed hours below the threshold."""
    return ev.cooling_events(stored_hourly(spark, tables_dir), DEFAULT_THRESHOLD)


def gap_limited_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming events that a gap of more than three hours ends."""
    return ev.warming_events(stored_hourly(spark, tables_dir), max_gap_hours=MAX_EVENT_GAP_HOURS)


def site_threshold_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming events judged against each site's own threshold, for sites that set one.

    Only points of records at those sites are read past the semi-joins, so
    the job's cost follows the sites it reports on.
    """
    sites = (
        read_table(spark, tables_dir, "sites")
        .where(F.col("threshold_c").isNotNull())
        .select("site", F.col("threshold_c").alias("threshold"))
    )
    records = read_table(spark, tables_dir, "records").join(sites, "site", "left_semi")
    points = read_table(spark, tables_dir, "series_points").join(
        records.select("record_name"), "record_name", "left_semi"
    )
    readings = current_readings(points, records).join(sites, "site")
    hourly = hourly_metrics(
        hourly_means(readings, keys=("site", "threshold")), F.col("threshold"), keep=("threshold",)
    )
    events = ev.warming_events(hourly).join(sites, "site")
    return ev.order_warming_events(events).select(
        "Year",
        "event_id",
        "site",
        "threshold",
        "event_start",
        "event_end",
        "duration_hours",
        "duration_days",
        "Total_HDH",
        "max_temp",
        "mean_temp",
    )


def top_events_by_hdh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten warming events with the most HDH over all sites and years."""
    return ev.top_events(_stored_events(spark, tables_dir)[1], 10)


def events_across_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming events whose hours are not contiguous on the clock."""
    return ev.events_across_gaps(_stored_events(spark, tables_dir)[1])


def event_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming events per site and duration class."""
    return ev.duration_histogram(_stored_events(spark, tables_dir)[1])


# ---------------------------------------------------------------- hourly and daily


def hourly_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means of export readings per site in the season."""
    return hourly_means(export_readings(spark, tables_dir))


def hourly_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperatures, degree-hours and hot flag of the stored series."""
    return stored_hourly(spark, tables_dir)


def hourly_metrics_tz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly metrics with each site's logger clock in its own zone."""
    return stored_local_hourly(spark, tables_dir).drop("tz")


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily degree-hours, temperatures and percent hot per site."""
    return dl.daily_metrics(stored_hourly(spark, tables_dir))


def daily_metrics_tz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics with local clocks, UTC days and the season applied to the day."""
    return dl.daily_metrics(stored_local_hourly(spark, tables_dir), SEASON_MONTHS)


def pct_above_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of observed in-season hours above threshold per site."""
    return sm.pct_above(stored_hourly(spark, tables_dir), ("site",))


def pct_above_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of observed in-season hours above threshold per site and year."""
    return sm.pct_above(stored_hourly(spark, tables_dir), ("site", "Year"))


def observed_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years with in-season data per site, with their number of observed days."""
    return sm.observed_years(dl.daily_metrics(stored_hourly(spark, tables_dir)))


def threshold_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data of hourly temperatures against the threshold."""
    return threshold_series(stored_hourly(spark, tables_dir), DEFAULT_THRESHOLD)


def first_last_hot_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last hot day and number of hot days per site and year."""
    return dl.first_last_hot_day(stored_hourly(spark, tables_dir))


def warmest_period_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of warm days over each site's whole record."""
    return dl.warm_runs(dl.daily_metrics(stored_hourly(spark, tables_dir)), ("site",))


def warmest_period_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of warm days per site and year."""
    return dl.warm_runs(dl.daily_metrics(stored_hourly(spark, tables_dir)), ("site", "Year"))


def gap_limited_warm_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest warm-day run per site and year; more than one missing day ends a run."""
    return dl.gap_limited_warm_runs(dl.daily_metrics(stored_hourly(spark, tables_dir)), MAX_MISSING_WARM_DAYS)


def cumulative_season_hdh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-to-date HDH per site and day."""
    return dl.cumulative_hdh(dl.daily_metrics(stored_hourly(spark, tables_dir)))


def rolling_week_mean_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily mean temperature per site."""
    return dl.rolling_mean_temp(dl.daily_metrics(stored_hourly(spark, tables_dir)), 7)


def monthly_degree_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree-hours and hot share per site, year and month."""
    return an.monthly_degree_hours(stored_hourly(spark, tables_dir))


# ---------------------------------------------------------------- summaries


def site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-record heat summary per site."""
    return site_metrics(stored_readings(spark, tables_dir), store=run_dir(spark, "site-summary")).site_summary


def annual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual heat summary per site, ordered by site and year."""
    return site_metrics(
        stored_readings(spark, tables_dir), store=run_dir(spark, "annual-summary")
    ).site_summary_annual


def stored_series_site_summary(
    spark: SparkSession, tables_dir: str, record_names: DataFrame | None = None
) -> DataFrame:
    """Stored-series job: select records by name, take current values, summarise per site.

    ``record_names`` (one column of that name) defaults to every stored record.
    The selected points, those with missing values included, are written as
    ``raw_data`` beside the hourly table.
    """
    records = read_table(spark, tables_dir, "records")
    points = read_table(spark, tables_dir, "series_points")
    if record_names is not None:
        points = points.join(record_names.select("record_name").distinct(), "record_name", "left_semi")
    store = run_dir(spark, "stored-site-summary")
    keep_missing_points(points, records).write.parquet(f"{store}/raw_data")
    return site_metrics(current_readings(points, records), store=store).site_summary


def stored_series_annual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-series job at annual grain with a threshold of 24 degrees."""
    return site_metrics(
        stored_readings(spark, tables_dir), threshold=24.0, store=run_dir(spark, "stored-annual-summary")
    ).site_summary_annual


def site_threshold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual heat summary against each site's own threshold (25 when unset)."""
    sites = read_table(spark, tables_dir, "sites").select(
        "site", F.coalesce("threshold_c", F.lit(DEFAULT_THRESHOLD)).alias("threshold")
    )
    readings = stored_readings(spark, tables_dir).join(sites, "site")
    hourly = hourly_metrics(hourly_means(readings, keys=("site", "threshold")), F.col("threshold"), keep=("threshold",))
    return an.threshold_summary(hourly, F.col("threshold"))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HDH, hot hours and events per site at thresholds 23 to 27."""
    return an.threshold_sweep(stored_hourly(spark, tables_dir), SWEEP_THRESHOLDS)


def annual_hdh_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per site with one HDH column per year."""
    return an.annual_hdh_pivot(stored_hourly(spark, tables_dir), RECORD_YEARS)


def estuary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual HDH rolled up from sites to estuaries and the network."""
    return an.estuary_rollup(stored_hourly(spark, tables_dir), read_table(spark, tables_dir, "sites"))


def annual_hdh_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five sites with the most HDH in each year."""
    return an.annual_hdh_rank(stored_hourly(spark, tables_dir), 5)


def annual_hdh_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site-year's HDH against the site's mean year."""
    return an.annual_hdh_anomaly(stored_hourly(spark, tables_dir))


def hdh_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether HDH totals agree across the hourly, daily, event, annual and site tables."""
    m = site_metrics(stored_readings(spark, tables_dir), store=run_dir(spark, "hdh-consistency"))
    return an.hdh_consistency(
        m.hourly_data, m.daily_data, m.warming_events, m.site_summary_annual, m.site_summary
    )


def coverage_weighted_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual HDH and events per site with observed-hour coverage and a low-coverage flag."""
    return cov.coverage_weighted_summary(stored_hourly(spark, tables_dir), LOW_COVERAGE_PCT)


def approx_hourly_temp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hourly temperature percentiles per site and year."""
    return an.hourly_quantiles(stored_hourly(spark, tables_dir))


# ---------------------------------------------------------------- exports


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line's timestamp text with its parsed time."""
    lines = read_table(spark, tables_dir, "export_lines")
    return parse_export_lines(lines, carry=("file_name", "line_no", "timestamp")).select(
        "file_name", "line_no", "timestamp", "date_time"
    )


def coerce_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line's value text with its number."""
    lines = read_table(spark, tables_dir, "export_lines")
    return parse_export_lines(lines, carry=("file_name", "line_no", "value")).select(
        "file_name", "line_no", "value", "value_num"
    )


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical readings of all export lines with a time and a number."""
    return export_readings(spark, tables_dir)


def season_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export readings from May to September."""
    return season_filter(export_readings(spark, tables_dir, keep=("file_name", "line_no")))


def file_site_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site, record name and label of each export file, with its line count."""
    return qa.file_site_tags(read_table(spark, tables_dir, "export_lines"))


def conflicting_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times listed more than once in an export file, and whether values disagree."""
    return qa.conflicting_repeats(export_readings(spark, tables_dir, keep=("file_name",)))


def export_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts by validity class per export file."""
    lines = read_table(spark, tables_dir, "export_lines")
    return qa.export_quality_profile(parse_export_lines(lines, carry=("file_name",)))


def export_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load valid export readings and return the quarantined lines with reasons."""
    out = run_dir(spark, "export-ingest")
    paths = incremental.ingest_exports(read_table(spark, tables_dir, "export_lines"), out)
    return spark.read.parquet(paths["quarantine"])


# ---------------------------------------------------------------- stored series


def clean_keep_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored points with a time, missing values kept."""
    return keep_missing_points(
        read_table(spark, tables_dir, "series_points"), read_table(spark, tables_dir, "records")
    )


def record_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the records of one site, selected by record name."""
    records = read_table(spark, tables_dir, "records")
    names = records.where(F.col("site") == SELECTED_SITE).select("record_name")
    return select_records(read_table(spark, tables_dir, "series_points"), records, names)


def series_upsert_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all points, batch by batch in arrival order, into a current table."""
    out = run_dir(spark, "series-current")
    return incremental.merge_point_batches(spark, read_table(spark, tables_dir, "series_points"), out)


def approx_observed_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct observed hours per record."""
    points = read_table(spark, tables_dir, "series_points")
    valid = points.where(F.col("date_time").isNotNull() & ~is_missing(F.col("value")))
    return cov.approx_observed_hours(valid)


def season_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed in-season hours, coverage and longest gap per record and year."""
    return cov.season_coverage(current_points(read_table(spark, tables_dir, "series_points")))


def sampling_interval_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant spacing of each record against its nominal interval."""
    return qa.sampling_interval_profile(
        read_table(spark, tables_dir, "series_points"), read_table(spark, tables_dir, "records")
    )


def series_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals, corrections and exact repeats per record."""
    return qa.series_arrival_audit(read_table(spark, tables_dir, "series_points"))


def reference_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, points and export files that refer to unknown names."""
    return qa.reference_integrity(
        read_table(spark, tables_dir, "sites"),
        read_table(spark, tables_dir, "records"),
        read_table(spark, tables_dir, "series_points"),
        read_table(spark, tables_dir, "export_lines"),
    )


def report_file_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual report file name of each record."""
    return report_file_names(read_table(spark, tables_dir, "records"), DEFAULT_THRESHOLD)


def metrics_report_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all report tables for all sites and return each table's row count as read back."""
    metrics = site_metrics(stored_readings(spark, tables_dir), store=run_dir(spark, "report-hours"))
    paths = write_report(metrics, metric_glossary(spark, DEFAULT_THRESHOLD), run_dir(spark, "report"))
    return report_row_counts(spark, paths)


def cooling_event_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cooling-event count, mean duration in days and SE per site and observed year."""
    hourly = stored_hourly(spark, tables_dir)
    cool = F.col("hourly_temp") < F.lit(DEFAULT_THRESHOLD)
    return sm.run_stats(hourly, cool, ("site", "Year"), single_se_zero=True)
