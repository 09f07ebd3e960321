"""Each named job against its DuckDB statement, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from heatwatch.plans import jobs
from heatwatch.plans import reference_sql as sql
from tests.compare import assert_same, duck

# Each job and what it returns.
JOBS = [
    (jobs.hourly_metrics_job, sql.HOURLY_METRICS_SQL),
    (jobs.threshold_series_job, sql.THRESHOLD_SERIES_SQL),
    (jobs.daily_metrics, sql.DAILY_METRICS_SQL),
    (jobs.warming_events, sql.WARMING_EVENTS_SQL),
    (jobs.event_onsets, sql.EVENT_ONSETS_SQL),
    (jobs.event_hours, sql.EVENT_HOURS_SQL),
    (jobs.event_stats_site, sql.EVENT_STATS_SITE_SQL),
    (jobs.event_stats_annual, sql.EVENT_STATS_ANNUAL_SQL),
    (jobs.warmest_period_site, sql.WARMEST_PERIOD_SITE_SQL),
    (jobs.warmest_period_annual, sql.WARMEST_PERIOD_ANNUAL_SQL),
    (jobs.pct_above_site, sql.PCT_ABOVE_SITE_SQL),
    (jobs.pct_above_annual, sql.PCT_ABOVE_ANNUAL_SQL),
    (jobs.observed_years, sql.OBSERVED_YEARS_SQL),
    (jobs.first_last_hot_day, sql.FIRST_LAST_HOT_DAY_SQL),
    (jobs.site_summary, sql.SITE_SUMMARY_SQL),
    (jobs.annual_summary, sql.ANNUAL_SUMMARY_SQL),
    (jobs.stored_series_site_summary, sql.STORED_SERIES_SITE_SUMMARY_SQL),
    (jobs.stored_series_annual_summary, sql.STORED_SERIES_ANNUAL_SUMMARY_SQL),
    (jobs.cooling_events, sql.COOLING_EVENTS_SQL),
    (jobs.gap_limited_events, sql.GAP_LIMITED_EVENTS_SQL),
    (jobs.cooling_event_stats, sql.COOLING_EVENT_STATS_SQL),
    (jobs.top_events_by_hdh, sql.TOP_EVENTS_BY_HDH_SQL),
    (jobs.events_across_gaps, sql.EVENTS_ACROSS_GAPS_SQL),
    (jobs.event_duration_histogram, sql.EVENT_DURATION_HISTOGRAM_SQL),
    (jobs.cumulative_season_hdh, sql.CUMULATIVE_SEASON_HDH_SQL),
    (jobs.rolling_week_mean_temp, sql.ROLLING_WEEK_MEAN_TEMP_SQL),
    (jobs.monthly_degree_hours, sql.MONTHLY_DEGREE_HOURS_SQL),
    (jobs.annual_hdh_pivot, sql.ANNUAL_HDH_PIVOT_SQL),
    (jobs.annual_hdh_rank, sql.ANNUAL_HDH_RANK_SQL),
    (jobs.annual_hdh_anomaly, sql.ANNUAL_HDH_ANOMALY_SQL),
    (jobs.threshold_sweep, sql.THRESHOLD_SWEEP_SQL),
    (jobs.site_threshold_summary, sql.SITE_THRESHOLD_SUMMARY_SQL),
    (jobs.estuary_rollup, sql.ESTUARY_ROLLUP_SQL),
    (jobs.season_coverage, sql.SEASON_COVERAGE_SQL),
    (jobs.series_upsert_current, sql.SERIES_UPSERT_CURRENT_SQL),
    (jobs.clean_keep_missing, sql.CLEAN_KEEP_MISSING_SQL),
    (jobs.record_select, sql.RECORD_SELECT_SQL),
    (jobs.series_arrival_audit, sql.SERIES_ARRIVAL_AUDIT_SQL),
    (jobs.reference_integrity, sql.REFERENCE_INTEGRITY_SQL),
    (jobs.report_file_names_job, sql.REPORT_FILE_NAMES_SQL),
    (jobs.parse_timestamps, sql.PARSE_TIMESTAMPS_SQL),
    (jobs.coerce_values, sql.COERCE_VALUES_SQL),
    (jobs.clean_readings, sql.CLEAN_READINGS_SQL),
    (jobs.season_filter_job, sql.SEASON_FILTER_SQL),
    (jobs.hourly_resample, sql.HOURLY_RESAMPLE_SQL),
    (jobs.conflicting_repeats, sql.CONFLICTING_REPEATS_SQL),
    (jobs.export_quality_profile, sql.EXPORT_QUALITY_PROFILE_SQL),
    (jobs.export_ingest_quarantine, sql.EXPORT_INGEST_QUARANTINE_SQL),
    (jobs.file_site_tags, sql.FILE_SITE_TAGS_SQL),
    (jobs.hourly_metrics_tz, sql.HOURLY_METRICS_TZ_SQL),
    (jobs.daily_metrics_tz, sql.DAILY_METRICS_TZ_SQL),
    (jobs.hdh_consistency_check, sql.HDH_CONSISTENCY_CHECK_SQL),
    (jobs.site_threshold_events, sql.SITE_THRESHOLD_EVENTS_SQL),
    (jobs.gap_limited_warm_runs, sql.GAP_LIMITED_WARM_RUNS_SQL),
    (jobs.coverage_weighted_summary, sql.COVERAGE_WEIGHTED_SUMMARY_SQL),
    (jobs.sampling_interval_profile, sql.SAMPLING_INTERVAL_PROFILE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, duck(d)


@pytest.mark.parametrize(("job", "statement"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, tables, job, statement):
    d, con = tables
    assert_same(job(spark, d), con, statement)
