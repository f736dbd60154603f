"""Questionnaire, label and dashboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.functions.time import (MONDAY_ANCHOR_DAYS, WEEK_DAYS, day_to_date, period_start_days,
                                     timestamp_to_epoch_ms)
from dwellkit.operators import features as FT
from dwellkit.operators import guidance as G
from dwellkit.operators import insights as I
from dwellkit.operators import validation as V
from dwellkit.operators.metrics import METRIC_COLUMNS, range_metrics
from dwellkit.operators.preprocess import DISABLED_FEATURE
from dwellkit.plans.features import training_rows
from dwellkit.plans.ingest import phq9_table
from dwellkit.plans.metrics import STUDY_FIRST_DAY, STUDY_LAST_DAY, _period_metrics_sql, metrics_sql_over
from dwellkit.session import read_table, run_dir
from dwellkit.sources.sinks import upsert_partitions

TREND_WEEKS = 8
RANGE_DAYS_BEFORE = 7
#: The week that the dashboard shows as this week.
LATEST_WEEK = "2025-09-22"


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_events")


def risk_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Band of every valid questionnaire."""
    return G.risk_bands(phq9_table(spark, source_dir))


def phq9_guidance_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message and ordered cards for each user's latest valid questionnaire."""
    return G.guidance_cards(phq9_table(spark, source_dir), read_table(spark, source_dir, "guide_cards"))


def _metrics_before_phq9(spark: SparkSession, source_dir: str) -> DataFrame:
    phq9 = phq9_table(spark, source_dir)
    s_ms = timestamp_to_epoch_ms(F.col("submission_date"))
    ranges = phq9.select("submission_id", "user_id", "total_score",
                         (s_ms - F.lit(RANGE_DAYS_BEFORE * 86_400_000)).alias("start_ms"),
                         s_ms.alias("end_ms"))
    m = range_metrics(_events(spark, source_dir), ranges.drop("total_score"), "submission_id")
    return ranges.select("submission_id", "total_score").join(m, "submission_id")


def range_metrics_before_phq9(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine metrics over the seven days before each valid questionnaire."""
    return _metrics_before_phq9(spark, source_dir).select(
        "submission_id", "user_id", "total_score", *METRIC_COLUMNS)


def phq9_metric_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly each metric of the week before a questionnaire goes with its total.

    Weeks without any event are missing data, not idleness, and are left out.
    """
    return I.correlations(_metrics_before_phq9(spark, source_dir).where("has_events"),
                          METRIC_COLUMNS, "total_score")


def participant_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How complete each study participant's data is."""
    return I.participant_coverage(read_table(spark, source_dir, "users"), _events(spark, source_dir),
                                  phq9_table(spark, source_dir), STUDY_FIRST_DAY, STUDY_LAST_DAY)


def build_feature_table(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the model feature table built from events; returns what was written."""
    path = table_path or f"{run_dir(spark, 'feature_table')}/features"
    FT.feature_table(_events(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_features_daily(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the daily feature table on (user_id, analysis_date)."""
    path = table_path or f"{run_dir(spark, 'features_daily')}/table"
    rows = FT.features_daily(_events(spark, source_dir))
    upsert_partitions(rows, path, ["user_id", "analysis_date"], "analysis_date")
    return spark.read.parquet(path).select(*rows.columns)


def label_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label event-derived feature rows by the first questionnaire within 14 days."""
    features = FT.feature_table(_events(spark, source_dir))
    return FT.label_features(features, phq9_table(spark, source_dir))


def daypart_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's share of dwell time in five parts of the local day."""
    return I.daypart_profile(_events(spark, source_dir))


def weekly_usage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours per user and week over the eight study weeks, with weekly change."""
    return I.weekly_usage_trend(_events(spark, source_dir), STUDY_FIRST_DAY, TREND_WEEKS)


def positive_content_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of dwell on education and news, by week and weekday and per week."""
    return I.positive_content_share(_events(spark, source_dir))


def dashboard_feed(spark: SparkSession, source_dir: str, week: str = LATEST_WEEK) -> DataFrame:
    """Write the table that the dashboard reads: each account's band, message and three charts."""
    users, events = read_table(spark, source_dir, "users"), _events(spark, source_dir)
    cards = G.guidance_cards(phq9_table(spark, source_dir), read_table(spark, source_dir, "guide_cards"))
    path = f"{run_dir(spark, 'dashboard')}/feed"
    I.dashboard_rows(users, cards, I.positive_content_share(events), I.daypart_profile(events),
                     I.weekly_usage_trend(events, STUDY_FIRST_DAY, TREND_WEEKS), week).write.parquet(path)
    return spark.read.parquet(path)


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each week's feature values from events lie from the classifier's training values."""
    training, _ = training_rows(V.coerce(read_table(spark, source_dir, "feature_sheet")))
    features = [f for f in V.FEATURES if f != DISABLED_FEATURE]
    start = period_start_days(timestamp_to_epoch_ms(F.col("period_start")), WEEK_DAYS, MONDAY_ANCHOR_DAYS)
    live = FT.feature_table(_events(spark, source_dir)).withColumn("week_start", day_to_date(start))
    return I.distribution_distances(training, live.checkpoint(eager=True), "week_start", features)


RISK_BANDS_SQL = """
WITH tok AS (
  SELECT submission_id, received_at, body,
         CASE WHEN len(string_split("authorization", ' ')) >= 2
                   AND string_split("authorization", ' ')[2] <> ''
              THEN string_split("authorization", ' ')[2] END AS token
  FROM phq9_submissions
), v AS (
  SELECT t.submission_id, u.user_id, t.received_at AS submission_date,
         CAST(json_extract(t.body::JSON, '$.total_score') AS DOUBLE) AS s
  FROM tok t JOIN users u ON u.api_token = t.token
  WHERE json_valid(t.body) AND json_type(t.body::JSON) = 'OBJECT'
    AND json_type(t.body::JSON, '$.total_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT submission_id, user_id, CAST(s AS BIGINT) AS total_score,
       CASE WHEN s <= 9 THEN 'low' WHEN s <= 14 THEN 'medium' ELSE 'high' END AS band
FROM v WHERE s = floor(s) AND s BETWEEN 0 AND 27
"""

DAYPART_PROFILE_SQL = """
WITH d AS (
  SELECT user_id, dwell_ms, CAST(floor(((ts + 32400000) % 86400000) / 3600000.0) AS INTEGER) AS h
  FROM raw_events WHERE type = 'dwell' AND dwell_ms IS NOT NULL
), s AS (
  SELECT user_id, sum(dwell_ms) AS total,
    sum(dwell_ms) FILTER (WHERE h BETWEEN 0 AND 5) AS dawn,
    sum(dwell_ms) FILTER (WHERE h BETWEEN 6 AND 11) AS morning,
    sum(dwell_ms) FILTER (WHERE h BETWEEN 12 AND 17) AS afternoon,
    sum(dwell_ms) FILTER (WHERE h BETWEEN 18 AND 20) AS evening,
    sum(dwell_ms) FILTER (WHERE h BETWEEN 21 AND 23) AS night
  FROM d GROUP BY ALL
)
SELECT user_id, p.daypart,
       CASE WHEN total > 0 THEN 100.0 * CAST(coalesce(p.ms, 0) AS DOUBLE) / CAST(total AS DOUBLE)
            ELSE 0.0 END AS pct
FROM s, LATERAL (VALUES ('dawn', dawn), ('morning', morning), ('afternoon', afternoon),
                        ('evening', evening), ('night', night)) p(daypart, ms)
"""

WEEKLY_USAGE_TREND_SQL = """
WITH e AS (
  SELECT user_id, dwell_ms,
         CAST(floor((ts + 32400000) / 86400000.0) AS BIGINT) AS dn FROM raw_events WHERE type = 'dwell'
), w AS (
  SELECT user_id, dwell_ms, dn - (((dn - 4) % 7) + 7) % 7 AS wk FROM e
), f AS (
  SELECT * FROM w WHERE wk BETWEEN (DATE '2025-08-04' - DATE '1970-01-01')
                          AND (DATE '2025-09-22' - DATE '1970-01-01')
), s AS (SELECT user_id, wk, sum(dwell_ms) AS ms FROM f GROUP BY ALL),
spine AS (
  SELECT u.user_id, (DATE '2025-08-04' - DATE '1970-01-01') + 7 * i AS wk
  FROM (SELECT DISTINCT user_id FROM f) u, range(8) r(i)
), j AS (
  SELECT spine.user_id, spine.wk, coalesce(s.ms, 0) / 3600000.0 AS hours
  FROM spine LEFT JOIN s USING (user_id, wk)
)
SELECT user_id, CAST(DATE '1970-01-01' + CAST(wk AS INTEGER) AS DATE) AS week_start, hours,
       hours - lag(hours) OVER (PARTITION BY user_id ORDER BY wk) AS change
FROM j
"""

POSITIVE_CONTENT_SHARE_SQL = """
WITH e AS (
  SELECT user_id, dwell_ms, category,
         CAST(floor((ts + 32400000) / 86400000.0) AS BIGINT) AS dn
  FROM raw_events WHERE type = 'dwell' AND dwell_ms IS NOT NULL
), w AS (
  SELECT *, dn - (((dn - 4) % 7) + 7) % 7 AS wk, CAST((((dn - 4) % 7) + 7) % 7 + 1 AS INTEGER) AS wd FROM e
), g AS (
  SELECT user_id, wk, wd, sum(dwell_ms) FILTER (WHERE category IN ('education', 'news')) AS p,
         sum(dwell_ms) AS t FROM w GROUP BY GROUPING SETS ((user_id, wk, wd), (user_id, wk))
)
SELECT user_id, CAST(DATE '1970-01-01' + CAST(wk AS INTEGER) AS DATE) AS week_start, wd AS weekday,
       CASE WHEN t > 0 THEN CAST(coalesce(p, 0) AS DOUBLE) / CAST(t AS DOUBLE) ELSE 0.0 END AS share
FROM g
"""


_VALID_PHQ9_SQL = RISK_BANDS_SQL.split("SELECT submission_id, user_id, CAST(s AS BIGINT)")[0]

INGEST_PHQ9_SUBMISSIONS_SQL = _VALID_PHQ9_SQL + """
SELECT submission_id, user_id, submission_date, CAST(s AS BIGINT) AS total_score
FROM v WHERE s = floor(s) AND s BETWEEN 0 AND 27
"""

PHQ9_GUIDANCE_CARDS_SQL = _VALID_PHQ9_SQL + """
, ok AS (SELECT * FROM v WHERE s = floor(s) AND s BETWEEN 0 AND 27),
latest AS (
  SELECT user_id, arg_max(submission_id, (submission_date, submission_id)) AS submission_id,
         arg_max(s, (submission_date, submission_id)) AS s
  FROM ok GROUP BY user_id
)
SELECT l.user_id, l.submission_id, g.band, g.position, g.title, g.body
FROM latest l JOIN guide_cards g
  ON g.band = CASE WHEN l.s <= 9 THEN 'low' WHEN l.s <= 14 THEN 'medium' ELSE 'high' END
"""


_WTD_SELECT = """
SELECT m.user_id, to_timestamp((m.p * 86400000 - 32400000) / 1000) AS period_start,
       to_timestamp(((m.p + 1) * 86400000 - 32400000) / 1000) AS period_end,
       m.total_usage AS total_usage_daily,
       floor(coalesce(w.wtd, 0) / 60000.0::DOUBLE * 100 + 0.5) / 100 AS total_usage_weekly,
       m.late_night_ratio, m.sns_ent_ratio, m.session_length_max, m.session_length_mean,
       m.bounce_ratio, m.avg_tab_cnt, CAST(m.search_freq AS DOUBLE) AS search_freq, m.repeat_site_ratio
FROM metrics m LEFT JOIN (
  SELECT d.user_id, d.p, CAST(sum(e.dwell_ms) AS BIGINT) AS wtd
  FROM (SELECT DISTINCT user_id, p FROM metrics) d
  JOIN raw_events e ON e.user_id = d.user_id AND e.type = 'dwell' AND e.dwell_ms IS NOT NULL
   AND e.ts BETWEEN (d.p - (((d.p - 4) % 7) + 7) % 7) * 86400000 - 32400000
                AND (d.p + 1) * 86400000 - 32400000
  GROUP BY ALL) w ON w.user_id = m.user_id AND w.p = m.p
"""

BUILD_FEATURE_TABLE_SQL = _period_metrics_sql(1, 0, True, _WTD_SELECT)

LABEL_FEATURE_ROWS_SQL = _period_metrics_sql(1, 0, True, f"""
SELECT k.user_id, to_timestamp((k.p * 86400000 - 32400000) / 1000) AS period_start,
       f.submission_id, f.total_score,
       CAST(CASE WHEN f.total_score IS NULL THEN NULL WHEN f.total_score >= 10 THEN 1 ELSE 0 END
            AS INTEGER) AS depression_label
FROM (SELECT DISTINCT user_id, p FROM metrics) k
LEFT JOIN (
  SELECT k2.user_id, k2.p,
         arg_min(q.submission_id, (q.submission_date, q.submission_id)) AS submission_id,
         arg_min(q.total_score, (q.submission_date, q.submission_id)) AS total_score
  FROM (SELECT DISTINCT user_id, p FROM metrics) k2
  JOIN ({INGEST_PHQ9_SUBMISSIONS_SQL}) q ON q.user_id = k2.user_id
   AND epoch_ms(q.submission_date) BETWEEN k2.p * 86400000 - 32400000
                                       AND k2.p * 86400000 - 32400000 + 14 * 86400000
  GROUP BY ALL) f ON f.user_id = k.user_id AND f.p = k.p
""")


RANGE_METRICS_BEFORE_PHQ9_SQL = metrics_sql_over(f"""q AS ({INGEST_PHQ9_SUBMISSIONS_SQL}),
rows AS (
  SELECT e.user_id, e.type, e.host, e.category, e.dwell_ms, e."count",
         CAST(floor(((e.ts + 32400000) % 86400000) / 3600000.0::DOUBLE) AS INTEGER) AS hr,
         q.submission_id AS p
  FROM raw_events e JOIN q ON e.user_id = q.user_id
   AND e.ts BETWEEN epoch_ms(q.submission_date) - 7 * 86400000 AND epoch_ms(q.submission_date)
)""", """
SELECT q.submission_id, q.user_id, q.total_score,
       coalesce(m.total_usage, 0.0) AS total_usage, coalesce(m.late_night_ratio, 0.0) AS late_night_ratio,
       coalesce(m.sns_ent_ratio, 0.0) AS sns_ent_ratio,
       coalesce(m.session_length_max, 0.0) AS session_length_max,
       coalesce(m.session_length_mean, 0.0) AS session_length_mean,
       coalesce(m.bounce_ratio, 0.0) AS bounce_ratio, coalesce(m.avg_tab_cnt, 0.0) AS avg_tab_cnt,
       CAST(coalesce(m.search_freq, 0) AS BIGINT) AS search_freq,
       coalesce(m.repeat_site_ratio, 0.0) AS repeat_site_ratio
FROM q LEFT JOIN metrics m ON m.p = q.submission_id""")

PARTICIPANT_COVERAGE_SQL = f"""
WITH q AS ({INGEST_PHQ9_SUBMISSIONS_SQL}), answered AS (
  SELECT user_id, count(*) AS questionnaires FROM q GROUP BY ALL
), active AS (
  SELECT DISTINCT user_id, make_timestamp((ts + 32400000) * 1000)::DATE AS day FROM raw_events
), inside AS (
  SELECT * FROM active WHERE day BETWEEN DATE '{STUDY_FIRST_DAY}' AND DATE '{STUDY_LAST_DAY}'
), edges AS (
  SELECT user_id, day FROM inside
  UNION ALL SELECT user_id, DATE '{STUDY_FIRST_DAY}' - 1 FROM users
  UNION ALL SELECT user_id, DATE '{STUDY_LAST_DAY}' + 1 FROM users
), gaps AS (
  SELECT user_id, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) - 1 AS gap FROM edges
), longest AS (
  SELECT user_id, max(gap) AS longest_gap_days FROM gaps GROUP BY ALL
), days AS (
  SELECT user_id, count(*) AS active_days, max(day) AS last_active_day FROM inside GROUP BY ALL
)
SELECT user_id, coalesce(active_days, 0) AS active_days, longest_gap_days, last_active_day,
       coalesce(questionnaires, 0) AS questionnaires
FROM users JOIN longest USING (user_id) LEFT JOIN days USING (user_id) LEFT JOIN answered USING (user_id)
"""

DASHBOARD_FEED_SQL = f"""
WITH cards AS ({PHQ9_GUIDANCE_CARDS_SQL}), shares AS ({POSITIVE_CONTENT_SHARE_SQL}),
parts AS ({DAYPART_PROFILE_SQL}), trend AS ({WEEKLY_USAGE_TREND_SQL}),
p AS (SELECT user_id, max(share) FILTER (weekday IS NULL) AS positive_week,
        {", ".join(f"max(share) FILTER (weekday = {d}) AS positive_{d}" for d in range(1, 8))}
      FROM shares WHERE week_start = DATE '{LATEST_WEEK}' GROUP BY user_id),
h AS (SELECT user_id,
        {", ".join(f"max(hours) FILTER (week_start = DATE '{LATEST_WEEK}' - {7 * k}) AS hours_{k}" for k in range(5))}
      FROM trend GROUP BY user_id),
d AS (SELECT user_id,
        {", ".join(f"max(pct) FILTER (daypart = '{n}') AS {n}" for n, _, _ in I.DAYPARTS)}
      FROM parts GROUP BY user_id)
SELECT u.user_id, c.band, c.body AS message, positive_week,
  {", ".join(f"positive_{d}" for d in range(1, 8))},
  {", ".join(f"coalesce({n}, 0) AS {n}" for n, _, _ in I.DAYPARTS)},
  {", ".join(f"coalesce(hours_{k}, 0) AS hours_{k}" for k in range(5))},
  CASE WHEN hours_1 > 0 THEN 100 * (hours_0 - hours_1) / hours_1 END AS change_pct
FROM (SELECT DISTINCT user_id FROM users) u
LEFT JOIN (SELECT * FROM cards WHERE position = 0) c USING (user_id)
LEFT JOIN p USING (user_id) LEFT JOIN d USING (user_id) LEFT JOIN h USING (user_id)
"""
