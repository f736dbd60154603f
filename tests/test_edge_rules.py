"""Hand-derived cases of rules that are easy to get wrong.  All rows are made up for these tests."""

import datetime as dt

from dwellkit.operators.accounts import settle_registrations
from dwellkit.operators.preprocess import fill_round_integer
from dwellkit.operators.sessions import dwell_sessions
from dwellkit.sources.uploads import flatten_event_batches, screen_batches

SIGNALS = ("user_id string, seq long, ts long, kind string, tab_id long, window_id long, url string, "
           "is_active boolean, scroll_y double")


def test_a_new_stay_replaces_the_running_one(spark):
    rows = [("u", 1, 0, "navigate", 1, 1, "http://a.example/", True, None),
            ("u", 2, 5000, "navigate", 2, 2, "http://b.example/", True, None),
            ("u", 3, 10000, "blur", None, None, None, None, None)]
    settings = spark.createDataFrame([], "user_id string, enabled boolean, exclude_hosts array<string>")
    found = dwell_sessions(spark.createDataFrame(rows, SIGNALS), settings).collect()
    assert [(r.seq, r.tabId, r.dwell_ms) for r in found] == [(3, 2, 5000)]


def test_bodies_must_be_json_as_a_whole(spark):
    good = '{"events":[{"type":"NaN","host":"{}","url":"[]","category":"Infinity","speed_px_per_s":"NaN"}]}'
    bodies = [good, good + " garbage", "{'events':[{'type':'x'}]}", good + "," + good, None]
    rows = [(str(i), dt.datetime(2025, 8, 4), "events", b, "u") for i, b in enumerate(bodies)]
    screened = screen_batches(spark.createDataFrame(
        rows, "batch_id string, received_at timestamp, format string, body string, user_id string"))
    assert [r.reason for r in screened.orderBy("batch_id").collect()] == [None] + ["unparsable"] * 4
    r = flatten_event_batches(screened.where("accepted")).first()
    assert (r.type, r.host, r.url, r.category, r.speed_px_per_s) == ("NaN", "{}", "[]", "Infinity", None)


def test_huge_numbers_pass(spark):
    df = spark.createDataFrame([(1e20,), (-1e20,), (2.5,), (None,)], "search_freq double")
    assert [r[0] for r in fill_round_integer(df, 3.0).collect()] == [2**63 - 1, -2**63, 2, 3]


def test_a_chain_of_registrations_is_settled_whole(spark):
    at = dt.datetime(2025, 8, 4)
    rows = [(i, at + dt.timedelta(seconds=i), f"u{i // 2}", f"t{(i + 1) // 2}") for i in range(12)]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, user_id string, api_token string")
    users = spark.createDataFrame([], "id long, user_id string, api_token string, created_at timestamp")
    accepted, rejected = settle_registrations(users, requests)
    settled = [r.request_id for r in accepted.collect()] + [r.request_id for r in rejected.collect()]
    assert set(settled) == set(range(12))
