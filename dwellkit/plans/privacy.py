"""Privacy jobs over the event log: consent, exclusions, URL scrubbing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellkit.operators import privacy as P
from dwellkit.session import read_table, run_dir, spread
from dwellkit.sources.sinks import replace_partitions


def consent_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events of users with collection enabled (no settings row counts as enabled)."""
    return P.consent_filter(spread(read_table(spark, source_dir, "raw_events")),
                            read_table(spark, source_dir, "user_settings"))


def exclude_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events minus those on hosts the user excluded."""
    return P.exclude_hosts(spread(read_table(spark, source_dir, "raw_events")),
                           read_table(spark, source_dir, "user_settings"))


def scrub_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event's URL without query and fragment, normalised."""
    return P.scrubbed_urls(spread(read_table(spark, source_dir, "raw_events")))


def extract_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event's host parsed from its URL."""
    return P.url_hosts(spread(read_table(spark, source_dir, "raw_events")))


def categorize_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event's site category from its URL host."""
    return P.url_categories(spread(read_table(spark, source_dir, "raw_events")))


def privacy_scrub_log(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the shareable log partitioned by local date; a rerun replaces its partitions.

    Dates on which nobody consents any more are emptied.
    """
    path = table_path or f"{run_dir(spark, 'scrubbed_log')}/log"
    events = read_table(spark, source_dir, "raw_events")
    log = P.scrub_log(spread(events), read_table(spark, source_dir, "user_settings"))
    replace_partitions(log, path, "local_date", covered=P.with_local_date(events))
    return spark.read.parquet(path).select(*log.columns)


_SETTINGS_SQL = """
disabled AS (SELECT DISTINCT user_id FROM user_settings WHERE enabled = false),
excluded AS (
  SELECT DISTINCT user_id, trim(h, E' \\t\\n\\r\\x0b\\x0c') AS host
  FROM (SELECT user_id, unnest(exclude_hosts) AS h FROM user_settings)
  WHERE trim(h, E' \\t\\n\\r\\x0b\\x0c') <> '')"""

CONSENT_FILTER_SQL = f"""
WITH {_SETTINGS_SQL}
SELECT e.* FROM raw_events e WHERE e.user_id NOT IN (SELECT user_id FROM disabled)
"""

EXCLUDE_HOSTS_SQL = f"""
WITH {_SETTINGS_SQL}
SELECT e.* FROM raw_events e
WHERE NOT EXISTS (SELECT 1 FROM excluded x WHERE x.user_id = e.user_id AND x.host = e.host)
"""

EXTRACT_HOSTS_SQL = r"""
SELECT id, lower(regexp_replace(regexp_replace(
         regexp_extract(coalesce(url, ''), '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1),
         '^.*@', '', 's'), ':[0-9]*$', '')) AS host_of_url
FROM raw_events
"""

_HOST_EXPR = r"""lower(regexp_replace(regexp_replace(
         regexp_extract(coalesce(url, ''), '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1),
         '^.*@', '', 's'), ':[0-9]*$', ''))"""

CATEGORIZE_SITES_SQL = f"""
SELECT id, CASE
  WHEN regexp_matches(h, 'google\\..', 's') OR contains(h, 'bing.com') OR contains(h, 'duckduckgo.com')
       OR contains(h, 'search.naver.com') OR contains(h, 'search.daum.net') THEN 'search'
  WHEN contains(h, 'instagram.com') OR contains(h, 'facebook.com') OR contains(h, 'x.com')
       OR contains(h, 'twitter.com') OR contains(h, 'threads.net') OR contains(h, 'linkedin.com')
       OR contains(h, 'pinterest.com') OR contains(h, 'tiktok.com') THEN 'sns'
  WHEN contains(h, 'youtube.com') OR contains(h, 'netflix.com') OR contains(h, 'twitch.tv')
       OR contains(h, 'watcha.com') OR contains(h, 'wavve.com') OR contains(h, 'tving.com')
       THEN 'entertainment'
  WHEN contains(h, 'news.google.com') OR contains(h, 'news.naver.com') OR contains(h, 'media.daum.net')
       OR contains(h, 'bbc.com') OR contains(h, 'nytimes.com') OR contains(h, 'cnn.com') THEN 'news'
  WHEN contains(h, '.ac.kr') OR contains(h, '.edu') OR contains(h, 'wikipedia.org')
       OR contains(h, 'stackoverflow.com') OR contains(h, 'github.com') THEN 'education'
  ELSE 'other' END AS site_category
FROM (SELECT id, {_HOST_EXPR} AS h FROM raw_events)
"""
