import pytest
from pyspark.sql import functions as F

from dwellkit.functions.urls import host_of_url, is_trackable, scrub_url, site_category
from dwellkit.plans import privacy as PP
from tests.oracle import compare

CASES = [
    ("https://WWW.Google.com:443/search?q=a#b", "https://www.google.com/search", "www.google.com", "search"),
    ("https://news.google.com", "https://news.google.com/", "news.google.com", "search"),
    ("https://www.netflix.com/browse", "https://www.netflix.com/browse", "www.netflix.com", "sns"),
    ("https://www.youtube.com/watch?v=1", "https://www.youtube.com/watch", "www.youtube.com", "entertainment"),
    ("https://www.bbc.com/news#top", "https://www.bbc.com/news", "www.bbc.com", "news"),
    ("http://lab.example.edu:8080/", "http://lab.example.edu:8080/", "lab.example.edu", "education"),
    ("//x.com/a?b=1", "//x.com/a?b=1", "", "other"),
    ("HTTPS://WWW.A.example:443/p?q=1#f", "https://www.a.example/p", "www.a.example", "other"),
    ("https://u:p@WWW.A.example:443/x", "https://u:p@www.a.example/x", "www.a.example", "other"),
    ("chrome://newtab/", "chrome://newtab/", "newtab", "other"),
    ("https://", "https://", "", "other"),
    ("about:blank", "about:blank", "", "other"),
    ("https://a.example:/x", "https://a.example/x", "a.example", "other"),
    ("", "", "", "other"),
    (None, "", "", "other"),
    ("https://mail.google.com/x/ÄÖ?q", "https://mail.google.com/x/ÄÖ", "mail.google.com", "search"),
]


def test_url_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "url string")
    got = df.select(scrub_url(F.col("url")).alias("s"), host_of_url(F.col("url")).alias("h")) \
        .withColumn("c", site_category(F.col("h"))).collect()
    for (url, scrubbed, host, cat), row in zip(CASES, got):
        assert (row.s, row.h, row.c) == (scrubbed, host, cat), url


def test_trackable_prefixes(spark):
    df = spark.createDataFrame([("http://a",), ("https://a",), ("//a",), ("HTTP://a",),
                                ("chrome://a",), (None,)], "url string")
    assert [r[0] for r in df.select(is_trackable(F.col("url"))).collect()] == \
        [True, True, True, False, False, False]


@pytest.mark.parametrize("job,sql", [
    (PP.extract_hosts, PP.EXTRACT_HOSTS_SQL), (PP.categorize_sites, PP.CATEGORIZE_SITES_SQL),
    (PP.consent_filter, PP.CONSENT_FILTER_SQL), (PP.exclude_hosts, PP.EXCLUDE_HOSTS_SQL),
])
def test_privacy_jobs_match_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sf001, sql)
    assert ok, msg


def test_scrub_log_rerun_replaces_partitions(spark, sf0001, tmp_path):
    path = str(tmp_path / "log")
    n1 = PP.privacy_scrub_log(spark, sf0001, table_path=path).count()
    n2 = PP.privacy_scrub_log(spark, sf0001, table_path=path).count()
    assert n1 == n2 > 0


def test_scrub_log_forgets_dates_without_consent(spark, tmp_path):
    day = 86_400_000
    events = spark.createDataFrame(
        [(1, 0, "a"), (2, 5 * day, "b"), (3, 5 * day, "a"), (4, 9 * day, "b"), (5, None, "b")],
        "id long, ts long, user_id string").selectExpr("*", "'https://x.example/?q' AS url", "'x.example' AS host")
    events.write.parquet(f"{tmp_path}/raw_events.parquet")

    def ids(enabled):
        settings = spark.createDataFrame([("b", enabled, [])], "user_id string, enabled boolean, exclude_hosts array<string>")
        settings.write.mode("overwrite").parquet(f"{tmp_path}/user_settings.parquet")
        return sorted(r.id for r in PP.privacy_scrub_log(spark, str(tmp_path), f"{tmp_path}/log").collect())

    assert ids(True) == [1, 2, 3, 4, 5]
    assert ids(False) == [1, 3]
    assert ids(False) == [1, 3]
    assert ids(True) == [1, 2, 3, 4, 5]
