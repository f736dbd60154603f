from datetime import datetime, timezone

import pytest

from dwellkit.operators import metrics as M
from dwellkit.plans import metrics as PM
from tests.oracle import compare

SCHEMA = ("user_id string, ts long, type string, host string, category string, dwell_ms long, "
          "count long")


def ms(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


def one_day_events(spark):
    rows = [
        ("2025-09-01 00:30:00", "dwell", "a", "entertainment", 60300, None),
        ("2025-09-01 05:59:59.999", "dwell", "b", "sns", 10000, None),
        ("2025-09-01 06:00:00", "dwell", "c", "education", 10001, None),
        ("2025-09-01 09:00:00", "dwell", "d", "entertainment", 30000, None),
        ("2025-09-01 10:00:00", "dwell", "e", "news", 4699, None),
        ("2025-09-01 11:00:00", "dwell", None, None, 5000, None),
        ("2025-09-01 12:00:00", "dwell", "f", "other", None, None),
        ("2025-09-01 13:00:00", "visit", "g", "search", 99999, None),
        ("2025-09-01 13:01:00", "visit", "h", "search_news", None, None),
        ("2025-09-01 13:02:00", "visit", "e", "news", None, None),
        ("2025-09-01 14:00:00", "tab_count", None, None, None, 3),
        ("2025-09-01 14:01:00", "tab_count", None, None, None, 4),
        ("2025-09-02 00:00:00", "dwell", "a", "entertainment", 30000, None),
    ]
    return spark.createDataFrame([("u1", ms(t), *rest) for t, *rest in rows], SCHEMA)


@pytest.mark.parametrize("inclusive,expected", [
    (True, dict(total_usage=2.5, late_night_ratio=100300 / 150000, sns_ent_ratio=130300 / 150000,
                session_length_max=1.0, session_length_mean=0.36, bounce_ratio=3 / 7, avg_tab_cnt=3.5,
                search_freq=2, repeat_site_ratio=145301 / 150000)),
    (False, dict(total_usage=2.0, late_night_ratio=70300 / 120000, sns_ent_ratio=100300 / 120000,
                 session_length_max=1.0, session_length_mean=0.33, bounce_ratio=3 / 6, avg_tab_cnt=3.5,
                 search_freq=2, repeat_site_ratio=115301 / 120000)),
])
def test_day_metrics_hand_derived(spark, inclusive, expected):
    d = M.daily_metrics(one_day_events(spark), inclusive_end=inclusive, utc_offset_ms=0)
    row = d.where("day = '2025-09-01'").first().asDict()
    for k, v in expected.items():
        assert row[k] == pytest.approx(v), k


def test_midnight_event_counts_in_both_days(spark):
    d = M.daily_metrics(one_day_events(spark), inclusive_end=True, utc_offset_ms=0)
    days = {str(r["day"]): r["total_usage"] for r in d.collect()}
    assert days == {"2025-09-01": 2.5, "2025-09-02": 0.5}


def test_rounding_traps(spark):
    from pyspark.sql import functions as F
    from dwellkit.functions.numbers import minutes_2dp, round_half_up_2
    df = spark.createDataFrame([(60300, 41 / 40, 0.125, 2.675, 1.005)], "m long, a double, b double, c double, d double")
    r = df.select(minutes_2dp(F.col("m")).alias("m"), round_half_up_2(F.col("a")).alias("a"),
                  round_half_up_2(F.col("b")).alias("b"), round_half_up_2(F.col("c")).alias("c"),
                  round_half_up_2(F.col("d")).alias("d")).first()
    assert (r.m, r.a, r.b, r.c, r.d) == (1.0, 1.02, 0.13, 2.67, 1.0)


def test_empty_range_gives_zeros(spark):
    events = one_day_events(spark)
    ranges = spark.createDataFrame([(1, "u1", 0, 1000), (2, "u1", ms("2025-09-01 00:00:00"),
                                                         ms("2025-09-02 00:00:00"))],
                                   "rid long, user_id string, start_ms long, end_ms long")
    out = {r["rid"]: r for r in M.range_metrics(events, ranges, "rid", utc_offset_ms=0).collect()}
    assert out[1]["total_usage"] == 0.0 and out[1]["search_freq"] == 0
    assert out[2]["total_usage"] == 2.5


def test_a_range_join_gets_more_tasks_for_more_events(spark, monkeypatch):
    rows = [(f"u{i % 7}", i * 3_600_000, "dwell", f"h{i % 11}", "sns", 1000 * i, None) for i in range(900)]
    events = spark.createDataFrame(rows, SCHEMA)
    ranges = spark.createDataFrame([(i, f"u{i % 8}", i * 40_000_000, i * 40_000_000 + 604_800_000) for i in range(60)],
                                   "rid long, user_id string, start_ms long, end_ms long")
    usual = M.range_metrics(events, ranges, "rid").orderBy("rid").collect()
    monkeypatch.setattr(M, "TASK_EVENTS", 50)
    many = M.range_metrics(events, ranges, "rid")
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 18), REPARTITION_BY_NUM") == 3
    assert many.orderBy("rid").collect() == usual and sum(r.has_events for r in usual) > 30


def test_top_hosts_ties_and_nulls(spark):
    rows = [("u1", ms("2025-09-01 01:00:00"), "dwell", h, "other", d, None)
            for h, d in [("b", 10), ("a", 10), (None, 50), ("c", None), ("d", 5), ("e", 1), ("f", 7)]]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r["rank"], r["host"], r["ms"]) for r in M.top_hosts(df, utc_offset_ms=0).orderBy("rank").collect()]
    assert got == [(1, None, 50), (2, "a", 10), (3, "b", 10), (4, "f", 7), (5, "d", 5)]


@pytest.mark.parametrize("job,sql", [
    (PM.refresh_daily_metrics, PM.DAILY_METRICS_SQL),
    (PM.daily_metrics_half_open, PM.DAILY_METRICS_HALF_OPEN_SQL),
    (PM.weekly_metrics, PM.WEEKLY_METRICS_SQL),
    (PM.daily_metrics_dense, PM.DAILY_METRICS_DENSE_SQL),
    (PM.top_hosts, PM.TOP_HOSTS_SQL),
])
def test_metrics_match_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sf001, sql)
    assert ok, msg


def test_metrics_plan_is_one_scan_without_python(spark, sf001):
    plan = PM.daily_metrics_table(spark.read.parquet(f"{sf001}/raw_events.parquet")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan


def test_daily_upsert_is_idempotent(spark, sf0001, tmp_path):
    path = str(tmp_path / "daily")
    first = PM.refresh_daily_metrics(spark, sf0001, table_path=path).count()
    again = PM.refresh_daily_metrics(spark, sf0001, table_path=path).count()
    assert first == again > 0
