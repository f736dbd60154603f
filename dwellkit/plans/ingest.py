"""Landing jobs for raw uploads, registrations and questionnaires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.operators import accounts, cleaning
from dwellkit.operators.metrics import METRIC_INPUT_COLUMNS, daily_metrics, interval_events
from dwellkit.session import read_table, run_dir, spread
from dwellkit.sources import uploads as U
from dwellkit.sources.sinks import upsert_partitions

EVENT_COLUMNS = ["batch_id", "pos", "user_id", "received_at", "ts", "type", "url", "host",
                 "category", "tabId", "dwell_ms", "speed_px_per_s", "count"]


def screen_upload_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept or reject every uploaded body whole and count its rows."""
    s = U.screen_batches(spread(read_table(spark, source_dir, "upload_batches")))
    return s.select("batch_id", "format", "accepted", "reason", "n_rows")


def attribute_upload_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owner of every upload by bearer token, telling a missing token from an unknown one."""
    a = U.attribute_batches(spread(read_table(spark, source_dir, "upload_batches")),
                            read_table(spark, source_dir, "users"))
    return a.select("batch_id", "token", "status", "user_id")


def land_uploads(spark: SparkSession, batches: DataFrame, users: DataFrame, fmt: str,
                 out_dir: str) -> DataFrame:
    """Screen, attribute and land one format's uploads below ``out_dir``.

    Writes ``receipts`` (one per batch with its status and row count),
    ``quarantine`` (rejected batches and their reason) and appends accepted
    rows to ``rows``.  Returns the landed rows as read back.
    """
    checked = U.screen_and_attribute(batches, users, fmt).checkpoint(eager=True)
    checked.select("batch_id", "received_at", "format", "landed", "reject_reason",
                   F.when(F.col("landed"), F.col("n_rows")).otherwise(F.lit(0)).alias("n_rows")) \
        .write.mode("append").parquet(f"{out_dir}/receipts")
    checked.where(~F.col("landed")).select("batch_id", "received_at", "format", "authorization",
                                           "body", "reject_reason") \
        .write.mode("append").parquet(f"{out_dir}/quarantine")
    accepted = checked.where(F.col("landed"))
    rows = U.flatten_event_batches(accepted) if fmt == "events" else U.flatten_visit_batches(accepted)
    rows.write.mode("append").parquet(f"{out_dir}/rows")
    return spark.read.parquet(f"{out_dir}/rows")


def ingest_event_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land accepted event uploads as attributed event rows, one per array element."""
    out = run_dir(spark, "event_uploads")
    rows = land_uploads(spark, spread(read_table(spark, source_dir, "upload_batches")),
                        read_table(spark, source_dir, "users"), "events", out)
    return rows.select(*EVENT_COLUMNS)


def ingest_visit_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land accepted visit uploads as attributed page intervals."""
    out = run_dir(spark, "visit_uploads")
    rows = land_uploads(spark, spread(read_table(spark, source_dir, "upload_batches")),
                        read_table(spark, source_dir, "users"), "visits", out)
    return rows.select("batch_id", "pos", "user_id", "url", "title", "start_time", "end_time",
                       "duration_seconds", "tab_id", "window_id")


def ingest_phq9_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store valid questionnaire totals; quarantine the rest with a reason."""
    out = run_dir(spark, "phq9")
    parsed = U.parse_phq9(read_table(spark, source_dir, "phq9_submissions"),
                          read_table(spark, source_dir, "users")).checkpoint(eager=True)
    parsed.where(F.col("reject_reason").isNotNull()) \
        .select("submission_id", "received_at", "authorization", "body", "reject_reason") \
        .write.mode("append").parquet(f"{out}/quarantine")
    parsed.where(F.col("reject_reason").isNull()).select(
        "submission_id", "user_id", F.col("received_at").alias("submission_date"), "total_score") \
        .write.mode("append").parquet(f"{out}/phq9")
    return spark.read.parquet(f"{out}/phq9")


def remove_resent_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the event log without copies that were sent again, and the rows removed per user."""
    out, events = run_dir(spark, "clean_events"), read_table(spark, source_dir, "raw_events")
    cleaning.first_arrivals(events).write.parquet(f"{out}/events")
    kept = spark.read.parquet(f"{out}/events")
    cleaning.removed_per_user(events, kept).write.parquet(f"{out}/removed")
    return kept


def visit_intervals_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily metrics of users whose collector uploads page intervals (no tab counts)."""
    landed = U.screen_and_attribute(read_table(spark, source_dir, "upload_batches"),
                                    read_table(spark, source_dir, "users"), "visits").where("landed")
    events = interval_events(U.flatten_visit_batches(landed))
    return daily_metrics(events).drop("day_start_ms", "avg_tab_cnt")


def first_uploads(accepted: DataFrame) -> DataFrame:
    """Accepted uploads without later ones of the same user, format and body."""
    first = accepted.groupBy("user_id", "format", F.sha2("body", 256)).agg(
        F.min(F.struct("received_at", "batch_id")).alias("first"))
    return accepted.join(first.select("first.batch_id"), "batch_id", "left_semi")


def daily_metrics_from_uploads(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """From raw uploads of both collectors to the daily metrics table.

    Rejected uploads go to a quarantine with their reason.  The first copy of
    each accepted one counts: its events, and the dwell and visit events of
    its page intervals, form one log per user, which is written and from which
    the metrics are upserted.
    """
    out = run_dir(spark, "upload_metrics")
    batches, users = read_table(spark, source_dir, "upload_batches"), read_table(spark, source_dir, "users")
    log = []
    for fmt, events in (("events", U.flatten_event_batches),
                        ("visits", lambda kept: interval_events(U.flatten_visit_batches(kept)))):
        checked = U.screen_and_attribute(batches, users, fmt).checkpoint(eager=True)
        checked.where("not landed").select("batch_id", "received_at", "format", "authorization", "body",
                                           "reject_reason").write.mode("append").parquet(f"{out}/quarantine")
        rows = events(first_uploads(checked.where("landed")))
        log.append(rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("long").alias(c)
                                 for c in METRIC_INPUT_COLUMNS]))
    log[0].unionByName(log[1]).write.parquet(f"{out}/events")
    metrics, path = daily_metrics(spark.read.parquet(f"{out}/events")), table_path or f"{out}/daily_metrics"
    upsert_partitions(metrics, path, ["user_id", "day_start_ms"], "day")
    return spark.read.parquet(path).select(*metrics.columns)


def phq9_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid questionnaires computed from the uploads (not written)."""
    return U.valid_phq9(read_table(spark, source_dir, "phq9_submissions"),
                        read_table(spark, source_dir, "users"))


def register_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply registrations: write the new account table and the rejected list."""
    out = run_dir(spark, "accounts")
    table, rejected = accounts.register_users(read_table(spark, source_dir, "users"),
                                              read_table(spark, source_dir, "signup_requests"))
    table.write.parquet(f"{out}/users")
    rejected.write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/users")


SCREEN_UPLOAD_BATCHES_SQL = """
WITH b AS (
  SELECT batch_id, format, body, json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS jt,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
              THEN json_type(body::JSON, '$.events') END AS et
  FROM upload_batches
), r AS (
  SELECT batch_id, format,
    CASE WHEN body IS NULL OR NOT ok THEN 'unparsable'
         WHEN format = 'events' AND coalesce(et, '') <> 'ARRAY' THEN 'not_array'
         WHEN format = 'events' AND json_array_length(body::JSON, '$.events') = 0 THEN 'empty'
         WHEN format <> 'events' AND jt <> 'ARRAY' THEN 'not_array'
         WHEN format <> 'events' AND EXISTS (
             SELECT 1 FROM (SELECT unnest(from_json(body::JSON, '["JSON"]')) AS it) x
             WHERE json_type(x.it) <> 'OBJECT'
                OR coalesce(json_type(x.it, '$.url'), 'NULL') = 'NULL'
                OR coalesce(json_type(x.it, '$.startTime'), 'NULL') = 'NULL'
                OR coalesce(json_type(x.it, '$.endTime'), 'NULL') = 'NULL') THEN 'missing_required'
    END AS reason,
    CASE WHEN format = 'events' THEN json_array_length(body::JSON, '$.events')
         ELSE json_array_length(body::JSON) END AS len
  FROM b
)
SELECT batch_id, format, reason IS NULL AS accepted, reason,
       CAST(CASE WHEN reason IS NULL THEN len ELSE 0 END AS BIGINT) AS n_rows
FROM r
"""

ATTRIBUTE_UPLOAD_BATCHES_SQL = """
WITH t AS (
  SELECT batch_id,
         CASE WHEN len(string_split("authorization", ' ')) >= 2
                   AND string_split("authorization", ' ')[2] <> ''
              THEN string_split("authorization", ' ')[2] END AS token
  FROM upload_batches
)
SELECT t.batch_id, t.token,
       CASE WHEN t.token IS NULL THEN 'missing' WHEN u.user_id IS NULL THEN 'unknown' ELSE 'ok' END
         AS status,
       u.user_id
FROM t LEFT JOIN users u ON u.api_token = t.token
"""

REMOVE_RESENT_EVENTS_SQL = """
SELECT * FROM raw_events
QUALIFY row_number() OVER (
  PARTITION BY ts, type, url, host, category, "tabId", dwell_ms, speed_px_per_s, "count", user_id
  ORDER BY received_at, id) = 1
"""
