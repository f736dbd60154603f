"""Signal-log jobs: the collector's tracking logic run over many users at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.functions.time import day_to_date, local_day_index
from dwellkit.operators import sessions as S
from dwellkit.session import read_table, run_dir
from dwellkit.sources.sinks import upsert_partitions


def _signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "browser_signals")


def _settings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "user_settings")


def filter_trackable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Navigate signals the collector can track."""
    return S.filter_trackable(_signals(spark, source_dir))


def visit_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One visit event per trackable, non-excluded page load."""
    return S.visit_events(_signals(spark, source_dir), _settings(spark, source_dir))


def dwell_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreground stays over one second, stamped at their end."""
    return S.dwell_sessions(_signals(spark, source_dir), _settings(spark, source_dir))


def tab_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page intervals of the simpler tracker."""
    return S.tab_intervals(_signals(spark, source_dir))


def scroll_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scroll speed events from scroll positions."""
    return S.scroll_speed(_signals(spark, source_dir))


def tab_count_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open-tab counts sampled once a minute while the collector runs, idle minutes included."""
    return S.tab_count_samples(_signals(spark, source_dir),
                               read_table(spark, source_dir, "collector_runs"),
                               read_table(spark, source_dir, "run_tabs"))


EVENT_LOG_KEYS = ["user_id", "seq", "type"]


def append_events(events: DataFrame, path: str) -> None:
    """Add events to the log at ``path`` keyed by ``(user_id, seq, type)``; reruns add nothing new."""
    rows = events.withColumn("local_date", day_to_date(local_day_index(F.col("ts"))))
    upsert_partitions(rows, path, EVENT_LOG_KEYS, "local_date")


def signals_to_events(spark: SparkSession, source_dir: str, log_path: str | None = None) -> DataFrame:
    """The collector as a batch job: consenting users' signals appended to an event log."""
    path = log_path or f"{run_dir(spark, 'signal_events')}/log"
    events = S.signals_to_events(_signals(spark, source_dir), _settings(spark, source_dir))
    append_events(events, path)
    return spark.read.parquet(path).select(*S.EVENT_LOG_COLUMNS)


FILTER_TRACKABLE_SQL = """
SELECT DISTINCT user_id, seq, ts, tab_id, url, is_active FROM browser_signals
WHERE kind = 'navigate' AND (starts_with(url, 'http://') OR starts_with(url, 'https://')
                             OR starts_with(url, '//'))
"""

SCROLL_SPEED_SQL = """
WITH s AS (
  SELECT DISTINCT user_id, seq, ts, kind, tab_id, scroll_y FROM browser_signals
  WHERE kind IN ('scroll', 'navigate') AND tab_id IS NOT NULL
), b AS (
  SELECT *, CASE WHEN kind = 'scroll' AND scroll_y IS NOT NULL THEN ts
                 WHEN kind = 'navigate' THEN ts END AS bts,
            CASE WHEN kind = 'scroll' AND scroll_y IS NOT NULL THEN scroll_y
                 WHEN kind = 'navigate' THEN 0.0 END AS by_
  FROM s
), l AS (
  SELECT *, last_value(bts IGNORE NULLS) OVER w AS pts, last_value(by_ IGNORE NULLS) OVER w AS py
  FROM b WINDOW w AS (PARTITION BY user_id, tab_id ORDER BY ts, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), v AS (
  SELECT user_id, seq, ts, tab_id,
         abs(scroll_y - py) / greatest((ts - pts) / 1000.0, 0.001) AS x
  FROM l WHERE kind = 'scroll' AND scroll_y IS NOT NULL AND pts IS NOT NULL
)
SELECT user_id, seq, ts, tab_id,
       CASE WHEN abs(x * 8) % 2 = 1 THEN round(x, 2) ELSE CAST(printf('%.2f', x) AS DOUBLE) END
         AS speed_px_per_s
FROM v
"""
