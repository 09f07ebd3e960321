"""DuckDB SQL stating what the named jobs return, used to check them.

Each statement reads the stored tables as views named ``sites``, ``records``,
``export_lines`` and ``series_points`` and is written independently of the
Spark plans: row numbering instead of aggregation for current values, and
string patterns per separator for timestamps.
"""

from __future__ import annotations

# Current value per (record_name, date_time), valid readings only, with site.
READINGS_CTE = """
ranked AS (
  SELECT p.record_name, p.date_time, p.value,
         row_number() OVER (
           PARTITION BY p.record_name, p.date_time
           ORDER BY p.ingested_at DESC,
                    CASE WHEN p.value IS NULL OR isnan(p.value) THEN 1 ELSE 0 END,
                    p.value DESC) AS rn
  FROM series_points p WHERE p.date_time IS NOT NULL),
readings AS (
  SELECT r.site, k.record_name, k.date_time, k.value
  FROM ranked k JOIN records r USING (record_name)
  WHERE k.rn = 1 AND k.value IS NOT NULL AND NOT isnan(k.value))
"""

# Hourly metrics at threshold {T}.
HOURLY_CTE = """
hourly AS (
  SELECT site, date_trunc('hour', date_time) AS Hour, round(avg(value), 9) AS hourly_temp
  FROM readings WHERE month(date_time) BETWEEN 5 AND 9 GROUP BY ALL),
hm AS (
  SELECT site, Hour, hourly_temp, CAST(year(Hour) AS BIGINT) AS Year,
         greatest(hourly_temp - {T}, 0.0) AS HDH_hour,
         least(hourly_temp - {T}, 0.0) AS CDH_hour,
         hourly_temp > {T} AS above_thresh, CAST(Hour AS DATE) AS Date
  FROM hourly)
"""

DAILY_CTE = """
daily AS (
  SELECT site, Year, Date, sum(HDH_hour) AS daily_HDH, sum(CDH_hour) AS daily_CDH,
         max(hourly_temp) AS max_temp, min(hourly_temp) AS min_temp,
         avg(hourly_temp) AS mean_temp,
         100.0 * avg(CASE WHEN above_thresh THEN 1.0 ELSE 0.0 END) AS pct_time_above
  FROM hm GROUP BY ALL)
"""

EVENTS_CTE = """
flagged AS (
  SELECT *, above_thresh AND NOT coalesce(
           lag(above_thresh) OVER (PARTITION BY site, Year ORDER BY Hour), false) AS onset
  FROM hm),
numbered AS (
  SELECT *, sum(CASE WHEN onset THEN 1 ELSE 0 END) OVER (
           PARTITION BY site, Year ORDER BY Hour
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_id
  FROM flagged),
ev AS (
  SELECT CAST(Year AS BIGINT) AS Year, CAST(event_id AS BIGINT) AS event_id, site,
         min(Hour) AS event_start, max(Hour) AS event_end,
         CAST(count(*) AS BIGINT) AS duration_hours, count(*) / 24.0 AS duration_days,
         sum(HDH_hour) AS Total_HDH, max(hourly_temp) AS max_temp, avg(hourly_temp) AS mean_temp
  FROM numbered WHERE above_thresh GROUP BY site, Year, event_id)
"""


def _runs_cte(keys: str, order: str) -> str:
    return f"""
wr AS (
  SELECT {keys}, daily_HDH > 0 AS warm,
         sum(CASE WHEN daily_HDH > 0 THEN 0 ELSE 1 END) OVER (
           PARTITION BY {keys} ORDER BY {order}
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM daily),
runs AS (
  SELECT {keys}, CAST(max(n) AS BIGINT) AS longest_run
  FROM (SELECT {keys}, run, sum(CASE WHEN warm THEN 1 ELSE 0 END) AS n FROM wr GROUP BY ALL)
  GROUP BY ALL)
"""


def _with(*ctes: str, threshold: float = 25.0) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes).replace("{T}", repr(float(threshold)))


def _summary_sql(annual: bool, threshold: float = 25.0) -> str:
    keys = "site, Year" if annual else "site"
    order = "Date" if annual else "Year, Date"
    se = (
        "coalesce(e.se_days, 0.0)"
        if annual
        else "CASE WHEN e.n_events IS NULL THEN 0.0 ELSE e.se_days END"
    )
    join = "USING (site, Year)" if annual else "USING (site)"
    head = "d.Year, d.site" if annual else "d.site"
    return _with(READINGS_CTE, HOURLY_CTE, DAILY_CTE, EVENTS_CTE, _runs_cte(keys, order), threshold=threshold) + f"""
, days AS (
  SELECT {keys}, min(Date) AS date_start, max(Date) AS date_end,
         sum(daily_HDH) AS Total_HDH, sum(daily_CDH) AS Total_CDH,
         avg(daily_HDH) AS Mean_HDH_daily, avg(daily_CDH) AS Mean_CDH_daily,
         max(daily_HDH) AS Max_HDH_daily, avg(mean_temp) AS mean_temp,
         max(max_temp) AS max_temp, min(min_temp) AS min_temp, CAST(count(*) AS BIGINT) AS n_days
  FROM daily GROUP BY ALL),
es AS (
  SELECT {keys}, count(*) AS n_events, avg(duration_days) AS mean_days,
         stddev_samp(duration_days) / sqrt(count(*)) AS se_days
  FROM ev GROUP BY ALL),
pct AS (
  SELECT {keys}, 100.0 * sum(CASE WHEN above_thresh THEN 1 ELSE 0 END) / count(*) AS p
  FROM hm GROUP BY ALL)
SELECT {head}, d.date_start, d.date_end, d.Total_HDH, d.Total_CDH, d.Mean_HDH_daily,
       d.Mean_CDH_daily, d.Max_HDH_daily, d.mean_temp, d.max_temp, d.min_temp,
       CAST(coalesce(r.longest_run, 0) AS BIGINT) AS Duration_warmest_period_days,
       CAST(coalesce(e.n_events, 0) AS BIGINT) AS Number_warming_events,
       coalesce(e.mean_days, 0.0) AS Mean_warming_event_duration_days,
       {se} AS SE_warming_event_duration_days,
       d.n_days, p.p AS Site_pct_time_above
FROM days d LEFT JOIN runs r {join} LEFT JOIN es e {join} LEFT JOIN pct p {join}
"""


# Export line parsing: one pattern per separator, because RE2 has no back-references.
_TS_PATTERNS = [
    r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})\s+(\d{1,2}):(\d{2})(\s+[AP]M)?$",
    r"^(\d{1,2})-(\d{1,2})-(\d{4}|\d{2})\s+(\d{1,2}):(\d{2})(\s+[AP]M)?$",
    r"^(\d{1,2})\.(\d{1,2})\.(\d{4}|\d{2})\s+(\d{1,2}):(\d{2})(\s+[AP]M)?$",
]

PARSED_CTE = (
    """
t0 AS (SELECT *, trim(timestamp) AS tt, trim(value, ' ') AS tv FROM export_lines),
t1 AS (SELECT *, CASE """
    + " ".join(
        f"WHEN regexp_matches(tt, '{p}') THEN regexp_extract(tt, '{p}', ['mo','dd','yy','hh','mi','ap'])"
        for p in _TS_PATTERNS
    )
    + """ END AS g FROM t0),
t2 AS (SELECT *,
  CAST(g.mo AS INT) AS mo, CAST(g.dd AS INT) AS dd,
  CASE WHEN length(g.yy) = 4 THEN CAST(g.yy AS INT)
       WHEN CAST(g.yy AS INT) < 69 THEN 2000 + CAST(g.yy AS INT)
       ELSE 1900 + CAST(g.yy AS INT) END AS yy,
  CAST(g.hh AS INT) AS hh0, CAST(g.mi AS INT) AS mi, trim(g.ap) AS ap FROM t1),
t3 AS (SELECT *, CASE WHEN ap IS NULL OR ap = '' THEN hh0
                      WHEN hh0 < 1 OR hh0 > 12 THEN NULL
                      WHEN ap = 'AM' THEN hh0 % 12 ELSE hh0 % 12 + 12 END AS hh FROM t2),
parsed AS (
  SELECT file_name, line_no, timestamp, value, grade, approval, comment,
    CASE WHEN g IS NOT NULL AND hh IS NOT NULL AND mi < 60 THEN
      try_strptime(printf('%04d-%02d-%02d %02d:%02d', yy, mo, dd, hh, mi), '%Y-%m-%d %H:%M') END
      AS date_time,
    CASE WHEN regexp_matches(tv, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
          AND isfinite(TRY_CAST(tv AS DOUBLE)) THEN TRY_CAST(tv AS DOUBLE) END AS value_num,
    regexp_extract(file_name, '@([^@]*)\\.EntireRecord\\.csv$', 1) AS site
  FROM t3),
ereadings AS (
  SELECT file_name, line_no, site, date_time, value_num AS value FROM parsed
  WHERE date_time IS NOT NULL AND value_num IS NOT NULL)
"""
)


# Hourly metrics with each site's logger clock read in the site's zone; Date is
# the UTC date of the local hour's start.
LOCAL_HOURLY_CTE = """
hourly AS (
  SELECT k.site, s.tz, date_trunc('hour', k.date_time) AS Hour, round(avg(k.value), 9) AS hourly_temp
  FROM readings k JOIN sites s USING (site) WHERE month(k.date_time) BETWEEN 5 AND 9 GROUP BY ALL),
hm AS (
  SELECT site, Hour, hourly_temp, CAST(year(Hour) AS BIGINT) AS Year,
         greatest(hourly_temp - {T}, 0.0) AS HDH_hour,
         least(hourly_temp - {T}, 0.0) AS CDH_hour,
         hourly_temp > {T} AS above_thresh,
         CAST(timezone('UTC', timezone(tz, Hour)) AS DATE) AS Date
  FROM hourly)
"""

SAMPLING_INTERVAL_PROFILE_SQL = """
        WITH t AS (SELECT DISTINCT record_name, date_time FROM series_points WHERE date_time IS NOT NULL),
        s AS (SELECT record_name, CAST(floor((epoch_us(date_time) - epoch_us(
                lag(date_time) OVER (PARTITION BY record_name ORDER BY date_time))) / 60000000.0) AS BIGINT) AS spacing
              FROM t),
        c AS (SELECT record_name, spacing, count(*) AS n FROM s WHERE spacing IS NOT NULL GROUP BY ALL),
        m AS (SELECT record_name, spacing AS mode_minutes,
                     row_number() OVER (PARTITION BY record_name ORDER BY n DESC, spacing) AS rn,
                     sum(n) OVER (PARTITION BY record_name) AS n_spacings FROM c)
        SELECT m.record_name, m.mode_minutes, CAST(m.n_spacings AS BIGINT) AS n_spacings,
               CAST(r.interval_min AS BIGINT) AS interval_min, m.mode_minutes = r.interval_min AS matches
        FROM m LEFT JOIN records r USING (record_name) WHERE rn = 1"""

SITE_THRESHOLD_EVENTS_SQL = (
    _with(READINGS_CTE)
    + """, th AS (SELECT site, threshold_c AS threshold FROM sites WHERE threshold_c IS NOT NULL),
        h AS (SELECT k.site, th.threshold, date_trunc('hour', k.date_time) AS Hour, round(avg(k.value), 9) AS t
              FROM readings k JOIN th USING (site) WHERE month(k.date_time) BETWEEN 5 AND 9 GROUP BY ALL),
        f AS (SELECT *, CAST(year(Hour) AS BIGINT) AS Year, t > threshold AS hot,
                     greatest(t - threshold, 0.0) AS hdh FROM h),
        o AS (SELECT *, hot AND NOT coalesce(lag(hot) OVER (PARTITION BY site, Year ORDER BY Hour), false) AS onset
              FROM f),
        n AS (SELECT *, sum(CASE WHEN onset THEN 1 ELSE 0 END) OVER (PARTITION BY site, Year ORDER BY Hour
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_id FROM o)
        SELECT Year, CAST(event_id AS BIGINT) AS event_id, site, any_value(threshold) AS threshold,
               min(Hour) AS event_start, max(Hour) AS event_end, CAST(count(*) AS BIGINT) AS duration_hours,
               count(*) / 24.0 AS duration_days, sum(hdh) AS Total_HDH, max(t) AS max_temp, avg(t) AS mean_temp
        FROM n WHERE hot GROUP BY site, Year, event_id"""
)

GAP_LIMITED_WARM_RUNS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, DAILY_CTE)
    + """, g AS (
          SELECT site, Year, Date, daily_HDH > 0 AS warm, lag(daily_HDH > 0) OVER w AS pwarm,
                 date_diff('day', lag(Date) OVER w, Date) - 1 AS gap
          FROM daily WINDOW w AS (PARTITION BY site, Year ORDER BY Date)),
        s AS (SELECT *, sum(CASE WHEN warm AND (NOT coalesce(pwarm, false) OR coalesce(gap > 1, false))
                                 THEN 1 ELSE 0 END) OVER (PARTITION BY site, Year ORDER BY Date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g)
        SELECT site, Year, CAST(max(n) AS BIGINT) AS longest_run
        FROM (SELECT site, Year, run, sum(CASE WHEN warm THEN 1 ELSE 0 END) AS n FROM s GROUP BY ALL)
        GROUP BY ALL"""
)

COVERAGE_WEIGHTED_SUMMARY_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, EVENTS_CTE)
    + """ SELECT h.site, h.Year, h.Total_HDH, CAST(coalesce(e.k, 0) AS BIGINT) AS Number_warming_events,
               h.observed_hours, h.observed_hours * 100.0 / 3672 AS coverage_pct,
               h.Total_HDH / h.observed_hours AS HDH_per_observed_hour,
               h.observed_hours * 100.0 / 3672 < 50.0 AS low_coverage
        FROM (SELECT site, Year, sum(HDH_hour) AS Total_HDH, count(*) AS observed_hours FROM hm GROUP BY ALL) h
        LEFT JOIN (SELECT site, Year, count(*) AS k FROM ev GROUP BY ALL) e USING (site, Year)"""
)

HOURLY_METRICS_TZ_SQL = (
    _with(READINGS_CTE, LOCAL_HOURLY_CTE) + " SELECT * FROM hm"
)

DAILY_METRICS_TZ_SQL = (
    _with(READINGS_CTE, LOCAL_HOURLY_CTE, DAILY_CTE)
    + " SELECT * FROM daily WHERE month(Date) BETWEEN 5 AND 9"
)

HDH_CONSISTENCY_CHECK_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, DAILY_CTE, EVENTS_CTE)
    + """, t AS (
          SELECT h.site, h.from_hours, d.from_days, coalesce(e.from_events, 0.0) AS from_events,
                 y.from_years, w.from_site
          FROM (SELECT site, sum(HDH_hour) AS from_hours FROM hm GROUP BY site) h
          LEFT JOIN (SELECT site, sum(daily_HDH) AS from_days FROM daily GROUP BY site) d USING (site)
          LEFT JOIN (SELECT site, sum(Total_HDH) AS from_events FROM ev GROUP BY site) e USING (site)
          LEFT JOIN (SELECT site, sum(s) AS from_years FROM (
                       SELECT site, Year, sum(daily_HDH) AS s FROM daily GROUP BY ALL) GROUP BY site) y USING (site)
          LEFT JOIN (SELECT site, sum(daily_HDH) AS from_site FROM daily GROUP BY site) w USING (site))
        SELECT *, coalesce(
            greatest(from_hours, from_days, from_events, from_years, from_site)
            - least(from_hours, from_days, from_events, from_years, from_site)
            <= 1e-9 * greatest(abs(greatest(from_hours, from_days, from_events, from_years, from_site)),
                              abs(least(from_hours, from_days, from_events, from_years, from_site)), 1.0),
            false) AS consistent
        FROM t"""
)

HOURLY_METRICS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE) + " SELECT * FROM hm"
)

THRESHOLD_SERIES_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + " SELECT site, Hour, hourly_temp, CASE WHEN above_thresh THEN hourly_temp END AS hot_temp,"
    " 25.0 AS threshold FROM hm"
)

DAILY_METRICS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, DAILY_CTE) + " SELECT * FROM daily"
)

WARMING_EVENTS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, EVENTS_CTE)
    + " SELECT * FROM ev ORDER BY site, Year, Total_HDH DESC, event_id"
)

EVENT_ONSETS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, EVENTS_CTE)
    + " SELECT site, Year, Hour, CAST(event_id AS BIGINT) AS event_id FROM numbered WHERE onset"
)

EVENT_HOURS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, EVENTS_CTE)
    + " SELECT site, Year, Hour, hourly_temp, HDH_hour, CAST(event_id AS BIGINT) AS event_id"
    " FROM numbered WHERE above_thresh"
)

EVENT_STATS_SITE_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, EVENTS_CTE)
    + """ SELECT s.site, CAST(coalesce(n, 0) AS BIGINT) AS n_events, coalesce(m, 0.0) AS mean_days,
          CASE WHEN n IS NULL THEN 0.0 ELSE se END AS se_days
        FROM (SELECT DISTINCT site FROM hm) s LEFT JOIN (
          SELECT site, count(*) n, avg(duration_days) m,
                 stddev_samp(duration_days) / sqrt(count(*)) se FROM ev GROUP BY site) USING (site)"""
)

EVENT_STATS_ANNUAL_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, EVENTS_CTE)
    + """ SELECT s.site, s.Year, CAST(coalesce(n, 0) AS BIGINT) AS n_events,
          coalesce(m, 0.0) AS mean_days, coalesce(se, 0.0) AS se_days
        FROM (SELECT DISTINCT site, Year FROM hm) s LEFT JOIN (
          SELECT site, Year, count(*) n, avg(duration_days) m,
                 stddev_samp(duration_days) / sqrt(count(*)) se FROM ev GROUP BY ALL)
        USING (site, Year)"""
)

WARMEST_PERIOD_SITE_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, DAILY_CTE, _runs_cte("site", "Year, Date"))
    + " SELECT site, longest_run FROM runs"
)

WARMEST_PERIOD_ANNUAL_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, DAILY_CTE, _runs_cte("site, Year", "Date"))
    + " SELECT site, Year, longest_run FROM runs"
)

PCT_ABOVE_SITE_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """ SELECT site, count(*) AS hours, count(*) FILTER (WHERE above_thresh) AS hot_hours,
          100.0 * count(*) FILTER (WHERE above_thresh) / count(*) AS pct_time_above FROM hm GROUP BY site"""
)

PCT_ABOVE_ANNUAL_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """ SELECT site, Year, count(*) AS hours, count(*) FILTER (WHERE above_thresh) AS hot_hours,
          100.0 * count(*) FILTER (WHERE above_thresh) / count(*) AS pct_time_above
        FROM hm GROUP BY site, Year"""
)

OBSERVED_YEARS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + " SELECT site, Year, count(DISTINCT Date) AS n_days FROM hm GROUP BY site, Year"
)

FIRST_LAST_HOT_DAY_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """ SELECT site, Year, min(Date) AS first_hot_date, max(Date) AS last_hot_date,
          count(DISTINCT Date) AS hot_days, min(Hour) AS first_hot_hour
        FROM hm WHERE above_thresh GROUP BY site, Year"""
)

SITE_SUMMARY_SQL = _summary_sql(annual=False)

ANNUAL_SUMMARY_SQL = (
    _summary_sql(annual=True) + " ORDER BY site, Year"
)

STORED_SERIES_SITE_SUMMARY_SQL = _summary_sql(annual=False)

STORED_SERIES_ANNUAL_SUMMARY_SQL = _summary_sql(annual=True, threshold=24.0)

COOLING_EVENTS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """, f AS (SELECT *, hourly_temp < 25.0 AS cool FROM hm),
        o AS (SELECT *, cool AND NOT coalesce(lag(cool) OVER (PARTITION BY site, Year ORDER BY Hour), false) AS onset FROM f),
        n AS (SELECT *, sum(CASE WHEN onset THEN 1 ELSE 0 END) OVER (PARTITION BY site, Year ORDER BY Hour
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_id FROM o)
        SELECT Year, CAST(event_id AS BIGINT) AS event_id, site, min(Hour) AS event_start,
               max(Hour) AS event_end, CAST(count(*) AS BIGINT) AS duration_hours,
               count(*) / 24.0 AS duration_days, sum(CDH_hour) AS Total_CDH,
               min(hourly_temp) AS min_temp, avg(hourly_temp) AS mean_temp
        FROM n WHERE cool GROUP BY site, Year, event_id"""
)

COOLING_EVENT_STATS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """, f AS (SELECT *, hourly_temp < 25.0 AS cool FROM hm),
        o AS (SELECT *, cool AND NOT coalesce(lag(cool) OVER (PARTITION BY site, Year ORDER BY Hour), false) AS onset FROM f),
        n AS (SELECT *, sum(CASE WHEN onset THEN 1 ELSE 0 END) OVER (PARTITION BY site, Year ORDER BY Hour
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_id FROM o),
        ce AS (SELECT site, Year, event_id, count(*) / 24.0 AS d FROM n WHERE cool GROUP BY ALL)
        SELECT y.site, y.Year, CAST(coalesce(c.k, 0) AS BIGINT) AS n_events, coalesce(c.m, 0.0) AS mean_days,
               coalesce(c.se, 0.0) AS se_days
        FROM (SELECT DISTINCT site, Year FROM hm) y LEFT JOIN (
          SELECT site, Year, count(*) k, avg(d) m, stddev_samp(d) / sqrt(count(*)) se FROM ce GROUP BY ALL) c
        USING (site, Year)"""
)

GAP_LIMITED_EVENTS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """, o AS (SELECT *, above_thresh AND (
             NOT coalesce(lag(above_thresh) OVER w, false)
             OR coalesce(date_diff('hour', lag(Hour) OVER w, Hour) > 3, false)) AS onset
             FROM hm WINDOW w AS (PARTITION BY site, Year ORDER BY Hour)),
        n AS (SELECT *, sum(CASE WHEN onset THEN 1 ELSE 0 END) OVER (PARTITION BY site, Year ORDER BY Hour
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_id FROM o)
        SELECT Year, CAST(event_id AS BIGINT) AS event_id, site, min(Hour) AS event_start,
               max(Hour) AS event_end, CAST(count(*) AS BIGINT) AS duration_hours,
               count(*) / 24.0 AS duration_days, sum(HDH_hour) AS Total_HDH,
               max(hourly_temp) AS max_temp, avg(hourly_temp) AS mean_temp
        FROM n WHERE above_thresh GROUP BY site, Year, event_id"""
)

TOP_EVENTS_BY_HDH_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, EVENTS_CTE)
    + """ SELECT CAST(row_number() OVER (ORDER BY Total_HDH DESC, site, Year, event_id) AS BIGINT) AS rank,
          site, Year, event_id, event_start, duration_hours, Total_HDH
        FROM ev ORDER BY Total_HDH DESC, site, Year, event_id LIMIT 10"""
)

EVENTS_ACROSS_GAPS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, EVENTS_CTE)
    + """ SELECT site, Year, event_id, duration_hours, span AS span_hours, span - duration_hours AS missing_hours
        FROM (SELECT *, CAST(date_diff('hour', event_start, event_end) + 1 AS BIGINT) AS span FROM ev)
        WHERE span > duration_hours"""
)

EVENT_DURATION_HISTOGRAM_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, EVENTS_CTE)
    + """ SELECT site, CASE WHEN duration_hours = 1 THEN '1' WHEN duration_hours <= 3 THEN '2-3'
          WHEN duration_hours <= 6 THEN '4-6' WHEN duration_hours <= 12 THEN '7-12'
          WHEN duration_hours <= 24 THEN '13-24' ELSE '25+' END AS duration_class,
          count(*) AS n_events, sum(Total_HDH) AS Total_HDH FROM ev GROUP BY ALL"""
)

CUMULATIVE_SEASON_HDH_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, DAILY_CTE)
    + """ SELECT site, Year, Date, daily_HDH, sum(daily_HDH) OVER (PARTITION BY site, Year ORDER BY Date
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_HDH FROM daily"""
)

ROLLING_WEEK_MEAN_TEMP_SQL = (
    _with(READINGS_CTE, HOURLY_CTE, DAILY_CTE)
    + """ SELECT a.site, a.Date, a.mean_temp, avg(b.mean_temp) AS mean_7d, count(*) AS days_in_window
        FROM daily a JOIN daily b ON a.site = b.site AND b.Date BETWEEN a.Date - 6 AND a.Date
        GROUP BY a.site, a.Date, a.mean_temp"""
)

MONTHLY_DEGREE_HOURS_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """ SELECT site, Year, CAST(month(Hour) AS BIGINT) AS month, sum(HDH_hour) AS HDH, sum(CDH_hour) AS CDH,
          count(*) AS hours, count(*) FILTER (WHERE above_thresh) AS hot_hours,
          100.0 * count(*) FILTER (WHERE above_thresh) / count(*) AS pct_time_above FROM hm GROUP BY ALL"""
)

ANNUAL_HDH_PIVOT_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + " SELECT site, "
    + ", ".join(f"sum(HDH_hour) FILTER (WHERE Year = {y}) AS hdh_{y}" for y in range(2019, 2025))
    + " FROM hm GROUP BY site"
)

ANNUAL_HDH_RANK_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """ SELECT * FROM (SELECT Year, CAST(row_number() OVER (PARTITION BY Year ORDER BY t DESC, site) AS BIGINT) AS rank,
          site, t AS Total_HDH FROM (SELECT site, Year, sum(HDH_hour) t FROM hm GROUP BY ALL)) WHERE rank <= 5"""
)

ANNUAL_HDH_ANOMALY_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """ SELECT site, Year, t AS Total_HDH, avg(t) OVER (PARTITION BY site) AS site_mean,
          t - avg(t) OVER (PARTITION BY site) AS anomaly, count(*) OVER (PARTITION BY site) AS n_years
        FROM (SELECT site, Year, sum(HDH_hour) t FROM hm GROUP BY ALL)"""
)

THRESHOLD_SWEEP_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """, sw AS (SELECT h.*, th FROM hm h, (VALUES (23.0), (24.0), (25.0), (26.0), (27.0)) v(th)),
        o AS (SELECT *, hourly_temp > th AS hot, (hourly_temp > th) AND NOT coalesce(
              lag(hourly_temp > th) OVER (PARTITION BY site, Year, th ORDER BY Hour), false) AS onset FROM sw)
        SELECT site, th AS threshold, sum(greatest(hourly_temp - th, 0.0)) AS Total_HDH,
               count(*) FILTER (WHERE hot) AS hot_hours, count(*) FILTER (WHERE onset) AS n_events,
               100.0 * count(*) FILTER (WHERE hot) / count(*) AS pct_time_above FROM o GROUP BY site, th"""
)

SITE_THRESHOLD_SUMMARY_SQL = (
    _with(READINGS_CTE)
    + """, h AS (SELECT r.site, date_trunc('hour', date_time) AS Hour, round(avg(value), 9) AS t,
              any_value(coalesce(s.threshold_c, 25.0)) AS th
             FROM readings r JOIN sites s USING (site) WHERE month(date_time) BETWEEN 5 AND 9 GROUP BY ALL),
        o AS (SELECT *, CAST(year(Hour) AS BIGINT) AS Year, t > th AS hot, (t > th) AND NOT coalesce(
              lag(t > th) OVER (PARTITION BY site, year(Hour) ORDER BY Hour), false) AS onset FROM h)
        SELECT site, Year, any_value(th) AS threshold, sum(greatest(t - th, 0.0)) AS Total_HDH,
               count(*) FILTER (WHERE hot) AS hot_hours, count(*) FILTER (WHERE onset) AS Number_warming_events,
               100.0 * count(*) FILTER (WHERE hot) / count(*) AS pct_time_above FROM o GROUP BY site, Year"""
)

ESTUARY_ROLLUP_SQL = (
    _with(READINGS_CTE, HOURLY_CTE)
    + """, names AS (SELECT site, trim(estuary) AS nm, lower(trim(estuary)) AS k FROM sites),
        canon AS (SELECT k, min(nm) AS estuary FROM names GROUP BY k),
        sy AS (SELECT h.site, h.Year, c.estuary, sum(HDH_hour) AS t, count(*) AS hours,
                      count(*) FILTER (WHERE above_thresh) AS hot FROM hm h
               JOIN names n USING (site) JOIN canon c USING (k) GROUP BY ALL)
        SELECT Year, 'site' AS level, estuary, site, 1 AS sites, t AS Total_HDH, hours, hot AS hot_hours FROM sy
        UNION ALL SELECT Year, 'estuary', estuary, NULL, count(DISTINCT site), sum(t), sum(hours), sum(hot)
          FROM sy GROUP BY Year, estuary
        UNION ALL SELECT Year, 'all', NULL, NULL, count(DISTINCT site), sum(t), sum(hours), sum(hot)
          FROM sy GROUP BY Year"""
)

SEASON_COVERAGE_SQL = (
    _with(READINGS_CTE)
    + """, h AS (SELECT DISTINCT record_name, date_trunc('hour', date_time) AS Hour FROM readings
             WHERE month(date_time) BETWEEN 5 AND 9)
        SELECT record_name, CAST(year(Hour) AS BIGINT) AS Year, count(*) AS observed_hours,
               100.0 * count(*) / 3672 AS coverage_pct, CAST(coalesce(max(g), 0) AS BIGINT) AS longest_gap_hours
        FROM (SELECT *, date_diff('hour', lag(Hour) OVER (PARTITION BY record_name, year(Hour) ORDER BY Hour), Hour) AS g FROM h)
        GROUP BY record_name, year(Hour)"""
)

SERIES_UPSERT_CURRENT_SQL = """
        SELECT record_name, date_time, value, ingested_at FROM (
          SELECT *, row_number() OVER (PARTITION BY record_name, date_time ORDER BY ingested_at DESC,
                 CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END, value DESC) AS rn
          FROM series_points WHERE date_time IS NOT NULL) WHERE rn = 1"""

CLEAN_KEEP_MISSING_SQL = """
        SELECT p.record_name, r.site, p.date_time, CASE WHEN NOT isnan(p.value) THEN p.value END AS value,
               p.ingested_at
        FROM series_points p JOIN records r USING (record_name) WHERE p.date_time IS NOT NULL"""

RECORD_SELECT_SQL = """
        SELECT r.site, p.date_time, p.value FROM series_points p JOIN records r USING (record_name)
        WHERE r.site = 'KTC00000' AND p.date_time IS NOT NULL AND p.value IS NOT NULL AND NOT isnan(p.value)"""

SERIES_ARRIVAL_AUDIT_SQL = """
        WITH t AS (SELECT record_name, date_time, count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) AS nv
                   FROM series_points WHERE date_time IS NOT NULL GROUP BY ALL),
             d AS (SELECT record_name, count(*) - count(DISTINCT (date_time, value, ingested_at)) AS rep
                   FROM series_points GROUP BY record_name)
        SELECT p.record_name, count(*) AS rows, count(*) FILTER (WHERE p.date_time IS NULL) AS null_time,
               count(*) FILTER (WHERE p.ingested_at > p.date_time + INTERVAL 1 DAY) AS late,
               any_value((SELECT count(*) FROM t WHERE t.record_name = p.record_name AND nv > 1)) AS corrected_times,
               any_value(d.rep) AS exact_repeats
        FROM series_points p JOIN d USING (record_name) GROUP BY p.record_name"""

REFERENCE_INTEGRITY_SQL = """
        SELECT 'record_site' AS kind, site AS name, count(*) AS rows FROM records
          WHERE site NOT IN (SELECT site FROM sites) GROUP BY site
        UNION ALL SELECT 'series_record', record_name, count(*) FROM series_points
          WHERE record_name NOT IN (SELECT record_name FROM records) GROUP BY record_name
        UNION ALL SELECT 'export_record', regexp_replace(file_name, '\\.EntireRecord\\.csv$', ''), count(*)
          FROM export_lines WHERE regexp_replace(file_name, '\\.EntireRecord\\.csv$', '')
          NOT IN (SELECT record_name FROM records) GROUP BY 2"""

REPORT_FILE_NAMES_SQL = """
        SELECT record_name, regexp_replace(record_name, '[:@ ]', '_', 'g') AS safe_record,
               regexp_replace(record_name, '[:@ ]', '_', 'g') || '_Metrics_Annual25.xlsx' AS report_name
        FROM records"""

PARSE_TIMESTAMPS_SQL = (
    _with(PARSED_CTE) + " SELECT file_name, line_no, timestamp, date_time FROM parsed"
)

COERCE_VALUES_SQL = (
    _with(PARSED_CTE) + " SELECT file_name, line_no, value, value_num FROM parsed"
)

CLEAN_READINGS_SQL = (
    _with(PARSED_CTE) + " SELECT site, date_time, value FROM ereadings"
)

SEASON_FILTER_SQL = (
    _with(PARSED_CTE)
    + " SELECT file_name, line_no, site, date_time, value FROM ereadings WHERE month(date_time) BETWEEN 5 AND 9"
)

HOURLY_RESAMPLE_SQL = (
    _with(PARSED_CTE)
    + """ SELECT site, date_trunc('hour', date_time) AS Hour, round(avg(value), 9) AS hourly_temp, count(*) AS n_readings
        FROM ereadings WHERE month(date_time) BETWEEN 5 AND 9 GROUP BY ALL"""
)

CONFLICTING_REPEATS_SQL = (
    _with(PARSED_CTE)
    + """ SELECT file_name, date_time, count(*) AS n_lines, count(DISTINCT value) AS n_values,
          min(value) AS min_value, max(value) AS max_value, count(DISTINCT value) > 1 AS conflict
        FROM ereadings GROUP BY ALL HAVING count(*) >= 2"""
)

EXPORT_QUALITY_PROFILE_SQL = (
    _with(PARSED_CTE)
    + """ SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE date_time IS NULL) AS bad_time,
          count(*) FILTER (WHERE date_time IS NOT NULL AND value_num IS NULL) AS bad_value,
          count(*) FILTER (WHERE date_time IS NOT NULL AND value_num = -9999) AS sentinel,
          count(*) FILTER (WHERE date_time IS NOT NULL AND value_num IS NOT NULL
                           AND month(date_time) NOT BETWEEN 5 AND 9) AS out_of_season,
          count(*) FILTER (WHERE date_time IS NOT NULL AND value_num IS NOT NULL) AS good
        FROM parsed GROUP BY file_name"""
)

EXPORT_INGEST_QUARANTINE_SQL = (
    _with(PARSED_CTE)
    + """ SELECT file_name, line_no, timestamp, value,
          CASE WHEN date_time IS NULL THEN 'bad_timestamp' ELSE 'bad_value' END AS reason
        FROM parsed WHERE date_time IS NULL OR value_num IS NULL"""
)

FILE_SITE_TAGS_SQL = """
        SELECT file_name, rn AS record_name, regexp_extract(rn, '@([^@]*)$', 1) AS site,
               regexp_extract(rn, '^[^.]*\\.(.*)@[^@]*$', 1) AS label, count(*) AS lines
        FROM (SELECT *, regexp_replace(file_name, '\\.EntireRecord\\.csv$', '') AS rn FROM export_lines)
        GROUP BY file_name, rn"""
