"""Behaviour-metric jobs over the landed event log (``raw_events``).

Local time is UTC+9 and days run from local midnight; by default a day's
range is closed at both ends, as in the collector's ``BETWEEN``, so an event
exactly at midnight counts in both days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.operators import metrics as M
from dwellkit.session import read_table, run_dir
from dwellkit.sources.sinks import upsert_partitions

STUDY_FIRST_DAY = "2025-08-04"
STUDY_LAST_DAY = "2025-09-28"
DAILY_METRIC_KEYS = ["user_id", "day_start_ms"]


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_events")


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.daily_metrics(_events(spark, source_dir))


def _one_metric(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _daily(spark, source_dir).select("user_id", "day", name)
    job.__name__ = name
    job.__doc__ = f"Per user and local day (closed range): {name}."
    return job


total_usage = _one_metric("total_usage")
late_night_ratio = _one_metric("late_night_ratio")
sns_ent_ratio = _one_metric("sns_ent_ratio")
session_length_max = _one_metric("session_length_max")
session_length_mean = _one_metric("session_length_mean")
bounce_ratio = _one_metric("bounce_ratio")
avg_tab_cnt = _one_metric("avg_tab_cnt")
search_freq = _one_metric("search_freq")
repeat_site_ratio = _one_metric("repeat_site_ratio")


def daily_metrics_table(events: DataFrame) -> DataFrame:
    """Rows of the daily metrics table: the nine metrics plus ``total_usage_daily``."""
    return as_table_rows(M.daily_metrics(events))


def as_table_rows(m: DataFrame) -> DataFrame:
    """Daily metrics in the columns of their table."""
    return m.select("user_id", "day", "day_start_ms", "total_usage",
                    F.col("total_usage").alias("total_usage_daily"), *M.METRIC_COLUMNS[1:])


def refresh_daily_metrics(spark: SparkSession, source_dir: str,
                          table_path: str | None = None) -> DataFrame:
    """Compute every user-day's metrics and upsert them into the daily metrics table.

    The table is keyed by ``(user_id, day_start_ms)`` and partitioned by
    ``day``; only touched days are rewritten.  Returns the table's rows.
    """
    path = table_path or f"{run_dir(spark, 'daily_metrics')}/table"
    rows = daily_metrics_table(_events(spark, source_dir))
    upsert_partitions(rows, path, DAILY_METRIC_KEYS, "day")
    return spark.read.parquet(path).select(*rows.columns)


def daily_metrics_half_open(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily metrics with half-open days: each event counts in exactly one day."""
    return M.daily_metrics(_events(spark, source_dir), inclusive_end=False)


def daily_metrics_dense(spark: SparkSession, source_dir: str,
                        first_day: str = STUDY_FIRST_DAY,
                        last_day: str = STUDY_LAST_DAY) -> DataFrame:
    """Daily metrics for every active user and every date of the span; idle days are zeros."""
    return M.dense_daily_metrics(_events(spark, source_dir), first_day, last_day)


def weekly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics per user and local Monday-based week, computed from events."""
    m = M.weekly_metrics(_events(spark, source_dir))
    return m.select("user_id", "week_start", "total_usage",
                    F.col("total_usage").alias("total_usage_weekly"), *M.METRIC_COLUMNS[1:])


def top_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user-day's five hosts with the most dwell time."""
    return M.top_hosts(_events(spark, source_dir))


# DuckDB statement of the daily metrics (views named as the tables); the
# period is given by the day number expression and the boundary twin rule.
def _period_metrics_sql(period_days: int, anchor_days: int, inclusive: bool, select: str) -> str:
    twin = (f"UNION ALL SELECT user_id, type, host, category, dwell_ms, \"count\", hr, p - {period_days} "
            f"FROM ev WHERE lms % 86400000 = 0 AND (dn - {anchor_days}) % {period_days} = 0"
            if inclusive else "")
    rows = f"""ev AS (
  SELECT user_id, type, host, category, dwell_ms, "count",
         ts + 32400000 AS lms,
         CAST(floor((ts + 32400000) / 86400000.0::DOUBLE) AS BIGINT) AS dn,
         CAST(floor(((ts + 32400000) % 86400000) / 3600000.0::DOUBLE) AS INTEGER) AS hr,
         CAST(floor((ts + 32400000) / 86400000.0::DOUBLE) AS BIGINT)
           - (((CAST(floor((ts + 32400000) / 86400000.0::DOUBLE) AS BIGINT) - {anchor_days}) % {period_days}
               + {period_days}) % {period_days}) AS p
  FROM raw_events
), rows AS (
  SELECT user_id, type, host, category, dwell_ms, "count", hr, p FROM ev {twin}
)"""
    return metrics_sql_over(rows, select)


def metrics_sql_over(rows_ctes: str, select: str) -> str:
    """DuckDB statement of the nine metrics per ``(user_id, p)`` of a ``rows`` CTE.

    ``rows`` must have ``user_id, type, host, category, dwell_ms, count, hr, p``.
    """
    return f"""
WITH {rows_ctes}, hosts AS (
  SELECT user_id, p, host,
         count(*) FILTER (WHERE type = 'dwell') AS dwell_rows,
         sum(dwell_ms) FILTER (WHERE type = 'dwell') AS host_ms,
         sum(dwell_ms) FILTER (WHERE type = 'dwell' AND hr < 6) AS late_ms,
         sum(dwell_ms) FILTER (WHERE type = 'dwell' AND category IN ('sns', 'entertainment')) AS se_ms,
         max(dwell_ms) FILTER (WHERE type = 'dwell') AS max_ms,
         count(dwell_ms) FILTER (WHERE type = 'dwell') AS n_dwell,
         count(*) FILTER (WHERE type = 'dwell' AND dwell_ms <= 10000) AS n_bounce,
         sum("count") FILTER (WHERE type = 'tab_count') AS tab_sum,
         count("count") FILTER (WHERE type = 'tab_count') AS tab_n,
         count(*) FILTER (WHERE type = 'visit' AND (category = 'search' OR
             (length(category) >= 7 AND lower(substr(category, 1, 6)) = 'search'))) AS n_search
  FROM rows GROUP BY user_id, p, host
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, p
        ORDER BY (dwell_rows > 0) DESC, coalesce(host_ms, 0) DESC) AS rk
  FROM hosts
), sums AS (
  SELECT user_id, p,
         CAST(coalesce(sum(host_ms), 0) AS BIGINT) AS t, CAST(sum(late_ms) AS BIGINT) AS l,
         CAST(sum(se_ms) AS BIGINT) AS s, max(max_ms) AS m, CAST(sum(n_dwell) AS BIGINT) AS n,
         CAST(sum(n_bounce) AS BIGINT) AS b, CAST(sum(tab_sum) AS BIGINT) AS ts_,
         CAST(sum(tab_n) AS BIGINT) AS tn, CAST(sum(n_search) AS BIGINT) AS ns,
         CAST(sum(CASE WHEN rk <= 5 AND dwell_rows > 0 THEN coalesce(host_ms, 0) END) AS BIGINT) AS top
  FROM ranked GROUP BY user_id, p
), metrics AS (
  SELECT user_id, p,
    floor(t / 60000.0::DOUBLE * 100 + 0.5) / 100 AS total_usage,
    CASE WHEN t > 0 THEN coalesce(l, 0) / t ELSE 0.0 END AS late_night_ratio,
    CASE WHEN t > 0 THEN coalesce(s, 0) / t ELSE 0.0 END AS sns_ent_ratio,
    floor(coalesce(m, 0) / 60000.0::DOUBLE * 100 + 0.5) / 100 AS session_length_max,
    CASE WHEN n > 0 THEN floor((t / n) / 60000.0::DOUBLE * 100 + 0.5) / 100 ELSE 0.0 END AS session_length_mean,
    CASE WHEN n > 0 THEN b / n ELSE 0.0 END AS bounce_ratio,
    CASE WHEN tn > 0 THEN (CASE WHEN abs((ts_ / tn) * 8) % 2 = 1 THEN round(ts_ / tn, 2)
         ELSE CAST(printf('%.2f', ts_ / tn) AS DOUBLE) END) ELSE 0.0 END AS avg_tab_cnt,
    CAST(coalesce(ns, 0) AS BIGINT) AS search_freq,
    CASE WHEN t > 0 THEN coalesce(top, 0) / t ELSE 0.0 END AS repeat_site_ratio
  FROM sums
)
{select}"""


_DAY_COLS = ("user_id, CAST(DATE '1970-01-01' + CAST(p AS INTEGER) AS DATE) AS day")
METRICS = ("total_usage, late_night_ratio, sns_ent_ratio, session_length_max, session_length_mean, "
           "bounce_ratio, avg_tab_cnt, search_freq, repeat_site_ratio")

DAILY_METRICS_SQL = _period_metrics_sql(
    1, 0, True,
    f"SELECT {_DAY_COLS}, p * 86400000 - 32400000 AS day_start_ms, total_usage, "
    f"total_usage AS total_usage_daily, late_night_ratio, sns_ent_ratio, session_length_max, "
    f"session_length_mean, bounce_ratio, avg_tab_cnt, search_freq, repeat_site_ratio FROM metrics")
DAILY_METRICS_HALF_OPEN_SQL = _period_metrics_sql(
    1, 0, False,
    f"SELECT {_DAY_COLS}, p * 86400000 - 32400000 AS day_start_ms, {METRICS} FROM metrics")
WEEKLY_METRICS_SQL = _period_metrics_sql(
    7, 4, True,
    "SELECT user_id, CAST(DATE '1970-01-01' + CAST(p AS INTEGER) AS DATE) AS week_start, "
    "total_usage, total_usage AS total_usage_weekly, late_night_ratio, sns_ent_ratio, "
    "session_length_max, session_length_mean, bounce_ratio, avg_tab_cnt, search_freq, "
    "repeat_site_ratio FROM metrics")


def single_metric_sql(name: str) -> str:
    """DuckDB statement of one daily metric per user and day."""
    return _period_metrics_sql(1, 0, True, f"SELECT {_DAY_COLS}, {name} FROM metrics")


DAILY_METRICS_DENSE_SQL = _period_metrics_sql(
    1, 0, True,
    f"""SELECT u.user_id, d.day, {', '.join('coalesce(m.' + c.strip() + ', 0) AS ' + c.strip()
                                            for c in METRICS.split(','))}
FROM (SELECT DISTINCT user_id FROM metrics
      WHERE p BETWEEN (DATE '{STUDY_FIRST_DAY}' - DATE '1970-01-01')
                  AND (DATE '{STUDY_LAST_DAY}' - DATE '1970-01-01')) u
CROSS JOIN (SELECT CAST(x AS DATE) AS day FROM
            range(DATE '{STUDY_FIRST_DAY}', DATE '{STUDY_LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)) d
LEFT JOIN metrics m ON m.user_id = u.user_id AND m.p = (d.day - DATE '1970-01-01')""")

TOP_HOSTS_SQL = """
WITH ev AS (
  SELECT user_id, host, dwell_ms, ts + 32400000 AS lms,
         CAST(floor((ts + 32400000) / 86400000.0::DOUBLE) AS BIGINT) AS p
  FROM raw_events WHERE type = 'dwell'
), rows AS (
  SELECT user_id, host, dwell_ms, p FROM ev
  UNION ALL SELECT user_id, host, dwell_ms, p - 1 FROM ev WHERE lms % 86400000 = 0
), hosts AS (
  SELECT user_id, p, host, CAST(sum(dwell_ms) AS BIGINT) AS ms FROM rows GROUP BY ALL
)
SELECT user_id, CAST(DATE '1970-01-01' + CAST(p AS INTEGER) AS DATE) AS day, rank, host, ms FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, p
         ORDER BY ms DESC NULLS LAST, host ASC NULLS LAST) AS INTEGER) AS rank FROM hosts)
WHERE rank <= 5
"""
