import pytest

from dwellkit.operators import accounts as A
from dwellkit.plans import ingest as PI
from dwellkit.plans import insights as PN
from dwellkit.sources import uploads as U
from tests.oracle import compare

BATCH = "batch_id string, received_at timestamp, authorization string, format string, body string"
USERS = "id long, user_id string, api_token string, created_at timestamp"


def users(spark):
    # made-up accounts and tokens for the test
    return spark.createDataFrame([(1, "u1", "tok1", None)], USERS)


def batches(spark):
    from datetime import datetime
    t = datetime(2025, 9, 1, 0, 0, 0)
    rows = [
        ("b1", t, "Bearer tok1", "events", '{"events": []}'),
        ("b2", t, "Bearer tok1", "events", "{}"),
        ("b3", t, "Bearer tok1", "events", '{"events": [{}]}'),
        ("b4", t, "Bearer tok1", "events", '{"events": [{"ts": 0, "type": ""}, {"ts": "12", "dwell_ms": 1.5}]}'),
        ("b5", t, "Bearer tok1", "visits", "[]"),
        ("b6", t, "Bearer tok1", "visits",
         '[{"url": "https://a", "startTime": "2025-09-01T00:00:00Z", "endTime": "2025-09-01T00:01:00+09:00"},'
         ' {"url": "https://b", "endTime": "x"}]'),
        ("b7", t, "Bearer tok1", "events", '{"events": [1'),
        ("b8", t, "Bearer", "events", '{"events": [{}]}'),
        ("b9", t, "bearer tok1", "visits",
         '[{"url": "https://a", "startTime": "2025-09-01T00:00:00", "endTime": "08/01/2025 10:00", "tabId": "3"}]'),
        ("b10", t, "Bearer  tok1", "events", '{"events": [{}]}'),
        ("b11", t, "Bearer nope", "events", '{"events": "[1]"}'),
    ]
    return spark.createDataFrame(rows, BATCH)


def test_screening(spark):
    got = {r.batch_id: (r.accepted, r.reason, r.n_rows) for r in U.screen_batches(batches(spark)).collect()}
    assert got["b1"] == (False, "empty", 0)
    assert got["b2"] == (False, "not_array", 0)
    assert got["b3"] == (True, None, 1)
    assert got["b5"] == (True, None, 0)
    assert got["b6"] == (False, "missing_required", 0)
    assert got["b7"] == (False, "unparsable", 0)
    assert got["b11"] == (False, "not_array", 0)


@pytest.mark.parametrize("body, reason", [
    ('{"events":[{"ts":1}]}] x', "unparsable"), ('{"events":[{"ts":1}]}],[1', "unparsable"),
    ('{"events":[{"ts":1}]},2', "unparsable"), ('{"events":[{"ts":1}]} {}', "unparsable"),
    ("", "unparsable"), (" ", "unparsable"), (None, "unparsable"), ("nul", "unparsable"),
    ('{"events":[{"ts":1,"ts":2}],"a":1,"a":2}', None), (' {"events":[{}]} \n', None), ("null", "not_array"),
    ('"x"', "not_array"), ("3", "not_array"), ('{"events":[{"a":"]"}]}', None)])
def test_only_whole_json_bodies_are_accepted(spark, body, reason):
    """The bodies are made up; some close the list that a parser might put around them."""
    row = spark.createDataFrame([("b", None, None, "events", body)], BATCH)
    assert U.screen_batches(row).first().reason == reason


def test_tokens(spark):
    got = {r.batch_id: (r.token, r.status) for r in U.attribute_batches(batches(spark), users(spark)).collect()}
    assert got["b8"] == (None, "missing") and got["b10"] == (None, "missing")
    assert got["b9"] == ("tok1", "ok") and got["b11"] == ("nope", "unknown")


def test_event_defaults(spark):
    checked = U.screen_and_attribute(batches(spark), users(spark), "events")
    rows = {(r.batch_id, r.pos): r for r in U.flatten_event_batches(checked.where("landed")).collect()}
    empty = rows[("b3", 0)]
    assert empty.type == "unknown" and empty.ts == 1756684800000
    kept = rows[("b4", 0)]
    assert (kept.ts, kept.type) == (0, "")
    text = rows[("b4", 1)]
    assert (text.ts, text.dwell_ms, text.type) == (12, None, "unknown")


def test_visit_times(spark):
    checked = U.screen_and_attribute(batches(spark), users(spark), "visits")
    rows = U.flatten_visit_batches(checked.where("landed")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.start_time.isoformat().startswith("2025-09-01T00:00") and r.end_time is None
    assert r.tab_id == 3


def test_registration_chain(spark):
    from datetime import datetime
    reqs = spark.createDataFrame([
        (1, datetime(2025, 9, 1, 0, 0, 1), "x", "t1"),
        (2, datetime(2025, 9, 1, 0, 0, 2), "y", "t1"),
        (3, datetime(2025, 9, 1, 0, 0, 3), "y", "t2"),
        (4, datetime(2025, 9, 1, 0, 0, 4), "u1", "t9"),
        (5, datetime(2025, 9, 1, 0, 0, 5), "  ", "t8"),
        (6, datetime(2025, 9, 1, 0, 0, 6), "z", "tok1"),
    ], "request_id long, requested_at timestamp, user_id string, api_token string")
    table, rejected = A.register_users(users(spark), reqs)
    assert sorted(r.user_id for r in table.collect()) == ["u1", "x", "y"]
    assert {r.user_id: r.api_token for r in table.collect()}["y"] == "t2"
    assert sorted(r.request_id for r in rejected.collect()) == [2, 4, 5, 6]
    assert table.select("id").distinct().count() == 3


@pytest.mark.parametrize("job,sql", [
    (PI.screen_upload_batches, PI.SCREEN_UPLOAD_BATCHES_SQL),
    (PI.attribute_upload_batches, PI.ATTRIBUTE_UPLOAD_BATCHES_SQL),
    (PN.risk_bands, PN.RISK_BANDS_SQL),
])
def test_ingest_jobs_match_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sf001, sql)
    assert ok, msg


def test_landing_counts_agree_with_screening(spark, sf001):
    landed = PI.ingest_event_uploads(spark, sf001).count()
    screened = PI.screen_upload_batches(spark, sf001)
    attributed = PI.attribute_upload_batches(spark, sf001)
    expected = screened.join(attributed, "batch_id").where("format = 'events' AND accepted AND status = 'ok'") \
        .agg({"n_rows": "sum"}).first()[0]
    assert landed == expected
