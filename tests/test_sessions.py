import pytest

from dwellkit.operators import sessions as S
from dwellkit.plans import sessions as PS
from tests.brute import stays, tab_runs
from tests.oracle import compare

SIG = ("user_id string, seq long, ts long, kind string, tab_id long, window_id long, url string, "
       "is_active boolean, scroll_y double")
SETTINGS = "user_id string, enabled boolean, exclude_hosts array<string>, batch_seconds int"


def signal_log(spark):
    rows = [
        (0, "navigate", 1, "https://a.test/x?q=1", True),
        (5000, "navigate", 1, "https://b.test/", True),
        (6000, "activate", 2, "chrome://newtab/", True),
        (8000, "navigate", 2, "https://c.test/", True),
        (9001, "blur", None, None, None),
        (20000, "focus", 2, "https://c.test/", True),
        (20400, "activate", 1, "https://b.test/", True),
        (30000, "blur", None, None, None),
    ]
    data = [("u1", i + 1, ts, k, tab, None if tab is None else 1, url, act, None)
            for i, (ts, k, tab, url, act) in enumerate(rows)]
    data.append(data[3])  # a re-sent copy counts once
    return spark.createDataFrame(data, SIG)


def no_settings(spark):
    return spark.createDataFrame([], SETTINGS)


def test_dwell_stays(spark):
    got = sorted((r.host, r.ts, r.dwell_ms) for r in
                 S.dwell_sessions(signal_log(spark), no_settings(spark)).collect())
    assert got == [("a.test", 5000, 5000), ("b.test", 30000, 9600), ("c.test", 9001, 1001)]


def test_tab_intervals(spark):
    got = sorted((r.url, int(r.start_time.timestamp() * 1000), int(r.end_time.timestamp() * 1000),
                  r.duration_seconds) for r in S.tab_intervals(signal_log(spark)).collect())
    assert got == [("https://a.test/x?q=1", 0, 6000, 6), ("https://b.test/", 20400, 30000, 10),
                   ("https://c.test/", 8000, 9001, 1)]


def test_visits(spark):
    got = sorted(r.ts for r in S.visit_events(signal_log(spark), no_settings(spark)).collect())
    assert got == [0, 5000, 8000]


def test_excluded_page_keeps_previous_page(spark):
    rows = [("u1", 1, 0, "navigate", 1, 1, "https://a.test/", True, None),
            ("u1", 2, 4000, "navigate", 1, 1, "https://secret.test/", True, None),
            ("u1", 3, 6000, "activate", 1, 1, "https://secret.test/", True, None),
            ("u1", 4, 9000, "blur", None, None, None, None, None)]
    settings = spark.createDataFrame([("u1", True, ["  secret.test ", ""], 60)], SETTINGS)
    got = sorted((r.url, r.ts, r.dwell_ms) for r in
                 S.dwell_sessions(spark.createDataFrame(rows, SIG), settings).collect())
    # the stay after re-activation is credited to the previous page
    assert got == [("https://a.test/", 4000, 4000), ("https://a.test/", 9000, 3000)]


def test_scroll_speed_example(spark):
    rows = [("u1", 1, 0, "navigate", 1, 1, "https://a.test/", True, None),
            ("u1", 2, 500, "scroll", 1, 1, None, True, 100.0),
            ("u1", 3, 500, "scroll", 1, 1, None, True, 90.0),
            ("u1", 4, 3500, "scroll", 1, 1, None, True, 190.0)]
    got = [r.speed_px_per_s for r in S.scroll_speed(spark.createDataFrame(rows, SIG)).orderBy("seq").collect()]
    assert got == [200.0, 10000.0, 33.33]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_state_machines_agree_with_replay(spark, sf):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    sig = spark.read.parquet(f"{d}/browser_signals.parquet")
    st = spark.read.parquet(f"{d}/user_settings.parquet")
    psig, pst = sig.toPandas(), st.toPandas()
    want = [w[:5] for w in stays(psig, pst)]
    got = sorted(((r.user_id, r.seq, r.ts, r.tabId, r.dwell_ms) for r in S.dwell_sessions(sig, st).collect()),
                 key=repr)
    assert got == sorted(want, key=repr)
    want = tab_runs(psig)
    got = sorted(((r.user_id, r.tab_id, round(r.start_time.timestamp() * 1000),
                   round(r.end_time.timestamp() * 1000), r.duration_seconds, r.url)
                  for r in S.tab_intervals(sig).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("job,sql", [(PS.filter_trackable, PS.FILTER_TRACKABLE_SQL),
                                     (PS.scroll_speed, PS.SCROLL_SPEED_SQL)])
def test_signal_jobs_match_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sf001, sql)
    assert ok, msg


def test_signals_to_events_rerun_adds_nothing(spark, sf0001, tmp_path):
    path = str(tmp_path / "log")
    n1 = PS.signals_to_events(spark, sf0001, log_path=path).count()
    n2 = PS.signals_to_events(spark, sf0001, log_path=path).count()
    assert n1 == n2 > 0


def test_tab_counts_follow_a_timer_through_idle_minutes(spark):
    minute = 60_000
    runs = spark.createDataFrame([("u", 1, 0, 4 * minute), ("u", 2, 10 * minute, 11 * minute - 1),
                                  ("u", 3, 20 * minute, 21 * minute)],
                                 "user_id string, run_id long, started_ms long, ended_ms long")
    tabs = spark.createDataFrame([(1, 7), (1, 7), (1, 8)], "run_id long, tab_id long")
    signals = spark.createDataFrame(
        [("u", 1, 5, "create", 9), ("u", 1, 5, "create", 9), ("u", 2, 2 * minute, "remove", 7),
         ("u", 3, 2 * minute + 1, "remove", 8), ("u", 4, 9 * minute, "create", 1),
         ("u", 5, 20 * minute + 5, "create", 2)],
        "user_id string, seq long, ts long, kind string, tab_id long")
    rows = S.tab_count_samples(signals, runs, tabs).orderBy("ts").collect()
    assert [(r.ts // minute, r["count"]) for r in rows] == [(1, 3), (2, 2), (3, 1), (4, 1), (21, 1)]


def test_tab_counts_never_negative(spark, sf0001):
    rows = PS.tab_count_samples(spark, sf0001)
    assert rows.where("count < 0").count() == 0
    assert rows.count() > 0
