import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dwellkit.operators import guidance as G
from dwellkit.operators import insights as I
from dwellkit.operators import metrics as M
from dwellkit.operators import validation as V
from dwellkit.plans import features as PF
from dwellkit.plans import ingest as PI
from dwellkit.plans import insights as PN
from dwellkit.plans.features import training_rows
from tests.oracle import compare


@pytest.mark.parametrize("job,sql", [
    (PN.daypart_profile, PN.DAYPART_PROFILE_SQL),
    (PN.weekly_usage_trend, PN.WEEKLY_USAGE_TREND_SQL),
    (PN.positive_content_share, PN.POSITIVE_CONTENT_SHARE_SQL),
    (PN.build_feature_table, PN.BUILD_FEATURE_TABLE_SQL),
    (PN.label_feature_rows, PN.LABEL_FEATURE_ROWS_SQL),
    (PN.range_metrics_before_phq9, PN.RANGE_METRICS_BEFORE_PHQ9_SQL),
    (PI.ingest_phq9_submissions, PN.INGEST_PHQ9_SUBMISSIONS_SQL),
    (PN.phq9_guidance_cards, PN.PHQ9_GUIDANCE_CARDS_SQL),
    (PF.validation_issues, PF.VALIDATION_ISSUES_SQL),
    (PN.participant_coverage, PN.PARTICIPANT_COVERAGE_SQL),
    (PI.remove_resent_events, PI.REMOVE_RESENT_EVENTS_SQL),
])
def test_jobs_match_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sf001, sql)
    assert ok, msg


@pytest.mark.parametrize("job,sql", [
    (PN.build_feature_table, PN.BUILD_FEATURE_TABLE_SQL),
    (PN.label_feature_rows, PN.LABEL_FEATURE_ROWS_SQL),
    (PN.participant_coverage, PN.PARTICIPANT_COVERAGE_SQL),
    (PI.remove_resent_events, PI.REMOVE_RESENT_EVENTS_SQL),
])
def test_jobs_match_sql_on_odd_rows(spark, sf_odd, job, sql):
    ok, msg = compare(job(spark, sf_odd), sf_odd, sql)
    assert ok, msg


def test_bands(spark):
    df = spark.createDataFrame([(1, "u", 9), (2, "u", 10), (3, "u", 14), (4, "u", 15), (5, "u", None)],
                               "submission_id long, user_id string, total_score long")
    assert [r.band for r in G.risk_bands(df).orderBy("submission_id").collect()] == \
        ["low", "medium", "medium", "high", None]


def test_correlations(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 2), (2.0, 5.0, 4), (4.0, 5.0, 8)], "a double, b double, t long")
    got = {r.metric: (r.n, r.correlation) for r in I.correlations(rows, ["a", "b"], "t").collect()}
    assert got == {"a": (3, pytest.approx(1.0)), "b": (3, None)}
    assert [r.n for r in I.correlations(rows.limit(0), ["a"], "t").collect()] == [0]


def test_correlation_leaves_out_weeks_without_events(spark, sf001):
    rows = PN.phq9_metric_correlation(spark, sf001).collect()
    table = PI.phq9_table(spark, sf001).count()
    assert len(rows) == 9 and 0 < rows[0].n <= table
    assert all(r.correlation is None or -1 <= r.correlation <= 1 for r in rows)


def test_interval_metrics(spark):
    end = datetime.datetime(2025, 8, 4, 1, tzinfo=datetime.timezone.utc)  # 10:00 local time
    rows = spark.createDataFrame(
        [("u", "https://www.google.com/search?q=a", end, 60), ("u", "https://a.example/", end, 5),
         ("u", "https://a.example/", None, 900), ("u", "https://a.example/", end, None)],
        "user_id string, url string, end_time timestamp, duration_seconds long")
    day, = M.daily_metrics(M.interval_events(rows)).collect()
    assert (day.total_usage, day.session_length_max, day.search_freq) == (1.08, 1.0, 1)


def test_interval_metrics_job(spark, sf001):
    assert PI.visit_intervals_metrics(spark, sf001).count() > 0


def test_dashboard_rows_match_sql(spark, sf001, sf_odd):
    for folder in (sf001, sf_odd):
        ok, msg = compare(PN.dashboard_feed(spark, folder), folder, PN.DASHBOARD_FEED_SQL)
        assert ok, msg


def test_distances_between_distributions(spark):
    training = [(1.0, 5.0, None), (2.0, 5.0, None), (3.0, -7.5, None), (4.0, 1e9, None)]
    live = [("w1", 3.0, 5.0, 1.0), ("w1", 4.0, 5.0, 1.0), ("w1", 5.0, 5.0, 1.0), ("w2", 1.0, None, None)]
    found = {(r.week, r.feature): tuple(r)[2:] for r in I.distribution_distances(
        spark.createDataFrame(training, "a double, b double, c double"),
        spark.createDataFrame(live, "week string, a double, b double, c double"), "week", ["a", "b", "c"]).collect()}
    assert found == {("w1", "a"): (4, 3, 0.5), ("w1", "b"): (4, 3, 0.25), ("w1", "c"): (0, 3, None),
                     ("w2", "a"): (4, 1, 0.75), ("w2", "b"): (4, 0, None), ("w2", "c"): (0, 0, None)}


def test_drift_equals_sorted_values(spark, sf0001):
    rows = PN.feature_drift(spark, sf0001).collect()
    kept, _ = training_rows(V.coerce(spark.read.parquet(f"{sf0001}/feature_sheet.parquet")))
    table = kept.toPandas()
    live = PN.build_feature_table(spark, sf0001).toPandas()
    day = (live["period_start"] + pd.Timedelta(hours=9)).dt.normalize()
    live["week"] = (day - pd.to_timedelta(day.dt.weekday, unit="D")).dt.date
    assert len(rows) == 9 * live["week"].nunique()
    for r in rows:
        a = np.sort(table[r.feature].dropna().to_numpy(float))
        b = np.sort(live[live["week"] == r.week_start][r.feature].dropna().to_numpy(float))
        at = np.concatenate([a, b])
        gaps = np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)
        assert (r.n_train, r.n_live) == (len(a), len(b)) and abs(r.distance - np.abs(gaps).max()) < 1e-9


def test_metrics_from_uploads_ignore_copies(spark, sf0001, tmp_path):
    (tmp_path / "t").mkdir()
    batches = spark.read.parquet(f"{sf0001}/upload_batches.parquet")
    later = batches.withColumns({"batch_id": F.concat("batch_id", F.lit("-again")),
                                 "received_at": F.col("received_at") + F.expr("interval 3 hours")})
    batches.unionByName(later).write.parquet(str(tmp_path / "t/upload_batches.parquet"))
    spark.read.parquet(f"{sf0001}/users.parquet").write.parquet(str(tmp_path / "t/users.parquet"))
    once, twice = (PI.daily_metrics_from_uploads(spark, d) for d in (sf0001, str(tmp_path / "t")))
    assert once.count() > 0 and once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    landed = PI.ingest_event_uploads(spark, sf0001).select("user_id").union(
        PI.ingest_visit_uploads(spark, sf0001).where("end_time is not null").select("user_id"))
    assert once.select("user_id").distinct().exceptAll(landed.distinct()).count() == 0
