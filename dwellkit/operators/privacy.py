"""Consent, host exclusion and URL scrubbing over event logs.

Settings are one row per user; both filters are anti-joins on the user (and
host), so Spark picks a broadcast only when the settings side measures small
and a shuffle join otherwise.  Neither filter reorders or deduplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.functions.numbers import strip_ws
from dwellkit.functions.time import DEFAULT_UTC_OFFSET_MS, day_to_date, local_day_index
from dwellkit.functions.urls import host_of_url, scrub_url, site_category


def disabled_users(settings: DataFrame) -> DataFrame:
    """Users whose settings switch collection off (null means the default, on)."""
    return settings.where(F.col("enabled") == F.lit(False)).select("user_id").distinct()


def consent_filter(events: DataFrame, settings: DataFrame) -> DataFrame:
    """Keep events of users with collection enabled; users without settings count as enabled."""
    return events.join(disabled_users(settings), "user_id", "left_anti").select(*events.columns)


def excluded_hosts(settings: DataFrame) -> DataFrame:
    """``(user_id, host)`` exclusion entries: trimmed, blanks dropped, distinct."""
    entries = settings.select("user_id", F.explode("exclude_hosts").alias("raw"))
    return entries.select("user_id", strip_ws(F.col("raw")).alias("host")) \
        .where(F.col("host") != "").distinct()


def exclude_hosts(events: DataFrame, settings: DataFrame, host_col: str = "host") -> DataFrame:
    """Drop events whose host exactly equals one of the user's exclusion entries.

    Matching is case-sensitive; null and '' hosts are never excluded.
    """
    ex = excluded_hosts(settings).withColumnRenamed("host", "_ex_host")
    cond = (events["user_id"] == ex["user_id"]) & (events[host_col] == ex["_ex_host"])
    return events.join(ex, cond, "left_anti").select(*events.columns)


def scrub_log(events: DataFrame, settings: DataFrame,
              utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """The shareable log: consenting users, excluded hosts removed, URLs scrubbed, ``local_date``."""
    kept = exclude_hosts(consent_filter(events, settings), settings)
    return with_local_date(kept.withColumn("url", scrub_url(F.col("url"))), utc_offset_ms)


def with_local_date(events: DataFrame, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Events with ``local_date``, the calendar date of ``ts``."""
    return events.withColumn("local_date", day_to_date(local_day_index(F.col("ts"), utc_offset_ms)))


def scrubbed_urls(events: DataFrame) -> DataFrame:
    """``id, scrubbed``: the privacy-scrubbed URL of every event."""
    return events.select("id", scrub_url(F.col("url")).alias("scrubbed"))


def url_hosts(events: DataFrame) -> DataFrame:
    """``id, host_of_url``: the host parsed from every event's URL."""
    return events.select("id", host_of_url(F.col("url")).alias("host_of_url"))


def url_categories(events: DataFrame) -> DataFrame:
    """``id, site_category``: the category of every event's URL host."""
    return events.select("id", site_category(host_of_url(F.col("url"))).alias("site_category"))
