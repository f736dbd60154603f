"""The nine behaviour metrics over any grouping of events.

All nine come from one fused plan: the events are pre-aggregated by
``(keys, host)`` into mergeable parts (sums, counts, a max), then ranked by
host within each group and summed once more.  That is one scan and two
exchanges, both over pre-aggregated rows, whatever the number of periods.
The per-group ranking holds one row per distinct host of the group, so a
heavy user costs no more memory than its number of hosts in a period.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.functions.numbers import minutes_2dp, round_half_up_2, safe_ratio
from dwellkit.functions.time import (
    DAY_MS, DEFAULT_UTC_OFFSET_MS, MONDAY_ANCHOR_DAYS, WEEK_DAYS, day_start_epoch_ms,
    day_to_date, local_hour, period_starts, timestamp_to_epoch_ms,
)
from dwellkit.functions.urls import host_of_url, site_category

METRIC_COLUMNS = [
    "total_usage", "late_night_ratio", "sns_ent_ratio", "session_length_max",
    "session_length_mean", "bounce_ratio", "avg_tab_cnt", "search_freq", "repeat_site_ratio",
]
SNS_ENT_CATEGORIES = ("sns", "entertainment")
BOUNCE_MAX_MS = 10_000
LATE_NIGHT_END_HOUR = 6
TOP_HOSTS = 5
#: Events for one task of a range join, about; more of them get more tasks, not larger ones.
TASK_EVENTS = 500_000


def _is_search_category(category: Column) -> Column:
    """'search' exactly, or seven or more characters starting 'search' in any ASCII case."""
    return F.coalesce(
        (category == "search")
        | ((F.length(category) >= 7) & (F.lower(F.substring(category, 1, 6)) == "search")),
        F.lit(False))


def host_parts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mergeable metric parts per ``keys + host``.

    ``events`` needs ``type, host, category, dwell_ms, count`` and
    ``hour``, the local hour of the event time.
    """
    is_dwell = F.col("type") == "dwell"
    dwell = F.when(is_dwell, F.col("dwell_ms"))
    return (events
            .groupBy(*keys, "host")
            .agg(F.count_if(is_dwell).alias("dwell_rows"),
                 F.sum(dwell).alias("host_ms"),
                 F.sum(F.when(F.col("hour") < LATE_NIGHT_END_HOUR, dwell)).alias("late_ms"),
                 F.sum(F.when(F.col("category").isin(*SNS_ENT_CATEGORIES), dwell)).alias("sns_ent_ms"),
                 F.max(dwell).alias("max_ms"),
                 F.count(dwell).alias("n_dwell"),
                 F.count_if(dwell <= BOUNCE_MAX_MS).alias("n_bounce"),
                 F.sum(F.when(F.col("type") == "tab_count", F.col("count"))).alias("tab_sum"),
                 F.count(F.when(F.col("type") == "tab_count", F.col("count"))).alias("tab_n"),
                 F.count_if((F.col("type") == "visit") & _is_search_category(F.col("category")))
                 .alias("n_search")))


def merge_parts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up parts of the same ``keys + host`` that were made from different events."""
    measures = [c for c in parts.columns if c not in (*keys, "host")]
    return parts.groupBy(*keys, "host").agg(
        *[(F.max if c == "max_ms" else F.sum)(c).alias(c) for c in measures])


def combine_parts(parts: DataFrame, keys: Sequence[str], top_k: int = TOP_HOSTS) -> DataFrame:
    """Merge host parts into the nine metrics per ``keys``."""
    by_host = Window.partitionBy(*keys).orderBy(
        F.desc(F.col("dwell_rows") > 0), F.desc(F.coalesce(F.col("host_ms"), F.lit(0))))
    ranked = parts.withColumn("host_rank", F.row_number().over(by_host))
    top = F.when((F.col("host_rank") <= top_k) & (F.col("dwell_rows") > 0),
                 F.coalesce(F.col("host_ms"), F.lit(0)))
    sums = ranked.groupBy(*keys).agg(
        F.sum("host_ms").alias("t_ms"), F.sum("late_ms").alias("l_ms"),
        F.sum("sns_ent_ms").alias("s_ms"), F.max("max_ms").alias("m_ms"),
        F.sum("n_dwell").alias("n_dwell"), F.sum("n_bounce").alias("n_bounce"),
        F.sum("tab_sum").alias("tab_sum"), F.sum("tab_n").alias("tab_n"),
        F.sum("n_search").alias("n_search"), F.sum(top).alias("top_ms"))
    return sums.select(*keys, *metric_expressions())


def metric_expressions() -> list[Column]:
    """The nine metrics from summed parts ``t_ms, l_ms, s_ms, m_ms, ...``."""
    t = F.coalesce(F.col("t_ms"), F.lit(0))
    n = F.col("n_dwell")
    return [
        minutes_2dp(t).alias("total_usage"),
        safe_ratio(F.col("l_ms"), t).alias("late_night_ratio"),
        safe_ratio(F.col("s_ms"), t).alias("sns_ent_ratio"),
        minutes_2dp(F.coalesce(F.col("m_ms"), F.lit(0))).alias("session_length_max"),
        F.when(n > 0, minutes_2dp(t.cast("double") / n)).otherwise(F.lit(0.0))
        .alias("session_length_mean"),
        safe_ratio(F.col("n_bounce"), n).alias("bounce_ratio"),
        F.when(F.col("tab_n") > 0,
               round_half_up_2(F.col("tab_sum").cast("double") / F.col("tab_n")))
        .otherwise(F.lit(0.0)).alias("avg_tab_cnt"),
        F.coalesce(F.col("n_search"), F.lit(0)).cast("long").alias("search_freq"),
        safe_ratio(F.col("top_ms"), t).alias("repeat_site_ratio"),
    ]


def grouped_metrics(events: DataFrame, keys: Sequence[str], top_k: int = TOP_HOSTS) -> DataFrame:
    """The nine metrics of every group of ``events`` (which needs ``hour``)."""
    return combine_parts(host_parts(events, keys), keys, top_k)


def assign_periods(events: DataFrame, period_days: int, anchor_days: int,
                   inclusive_end: bool = True,
                   utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Add ``period_day`` (local day number starting the period) and ``hour``.

    With ``inclusive_end`` an event exactly on a boundary is emitted twice,
    once per period; both copies keep the local hour of the real time.
    """
    ts = F.col("ts")
    return (events
            .withColumn("hour", local_hour(ts, utc_offset_ms))
            .withColumn("period_day", F.explode(
                period_starts(ts, period_days, anchor_days, inclusive_end, utc_offset_ms))))


METRIC_INPUT_COLUMNS = ["user_id", "ts", "type", "host", "category", "dwell_ms", "count"]


def period_metrics(events: DataFrame, period_days: int = 1, anchor_days: int = 0,
                   inclusive_end: bool = True, keys: Sequence[str] = ("user_id",),
                   utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Nine metrics per ``keys`` and local period (``period_day`` column).

    A group exists when at least one event of any type falls in its range.
    """
    cols = list(dict.fromkeys([*keys, *METRIC_INPUT_COLUMNS]))
    rows = assign_periods(events.select(*cols), period_days, anchor_days, inclusive_end,
                          utc_offset_ms)
    return grouped_metrics(rows, [*keys, "period_day"])


def daily_metrics(events: DataFrame, inclusive_end: bool = True,
                  utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Per user and local day: ``day``, ``day_start_ms`` and the nine metrics.

    With ``inclusive_end`` (the collector's ``BETWEEN``) an event exactly at
    local midnight counts in both adjacent days.
    """
    return daily_from_parts(daily_parts(events, inclusive_end, utc_offset_ms), utc_offset_ms)


DAILY_PART_KEYS = ["user_id", "period_day"]


def daily_parts(events: DataFrame, inclusive_end: bool = True,
                utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Mergeable parts of the daily metrics, per user, local day and host."""
    rows = assign_periods(events.select(*METRIC_INPUT_COLUMNS), 1, 0, inclusive_end, utc_offset_ms)
    return host_parts(rows, DAILY_PART_KEYS)


def daily_from_parts(parts: DataFrame, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """The daily metrics from parts, one for each user, day and host."""
    m = combine_parts(parts, DAILY_PART_KEYS)
    return m.select("user_id", day_to_date(F.col("period_day")).alias("day"),
                    day_start_epoch_ms(F.col("period_day"), utc_offset_ms).alias("day_start_ms"),
                    *METRIC_COLUMNS)


def weekly_metrics(events: DataFrame, inclusive_end: bool = True,
                   utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Per user and local Monday-based week: ``week_start`` and the nine metrics."""
    m = period_metrics(events, WEEK_DAYS, MONDAY_ANCHOR_DAYS, inclusive_end, ("user_id",),
                       utc_offset_ms)
    return m.select("user_id", day_to_date(F.col("period_day")).alias("week_start"),
                    *METRIC_COLUMNS)


def dense_daily_metrics(events: DataFrame, first_day: str, last_day: str,
                        utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Daily metrics for every active user and every date of a span; idle days are zeros.

    Users are those with an event in the closed range of a day of the span.
    Each user row is expanded into the span's dates by a generator (no
    join), then joined to the metrics on ``(user_id, day)``.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    daily = daily_metrics(events, True, utc_offset_ms).where(F.col("day").between(first, last))
    spine = daily.select("user_id").distinct() \
        .select("user_id", F.explode(F.sequence(first, last)).alias("day"))
    zeros = {c: (0 if c == "search_freq" else 0.0) for c in METRIC_COLUMNS}
    return (spine.join(daily.drop("day_start_ms"), ["user_id", "day"], "left")
            .fillna(zeros)
            .select("user_id", "day", *METRIC_COLUMNS))


def range_metrics(events: DataFrame, ranges: DataFrame, range_key: str,
                  utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Nine metrics of each range ``(range_key, user_id, start_ms, end_ms)``, closed at both ends.

    A range join without a cross product: each range is exploded into the
    UTC days it touches and joined to the events of that user and day, then
    filtered to the exact bounds.  Parts are made per range and day where the
    join leaves the rows, then added up per range.  Ranges with no events get
    zeros, and a false ``has_events``.
    """
    tasks = math.ceil(events.count() / TASK_EVENTS)
    enough = tasks <= int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(df: DataFrame, *keys: str) -> DataFrame:
        return df if enough else df.repartition(tasks, *keys)

    r = ranges.select(range_key, "user_id", "start_ms", "end_ms")
    buckets = r.withColumn("bucket", F.explode(F.sequence(
        F.floor(F.col("start_ms") / DAY_MS), F.floor(F.col("end_ms") / DAY_MS))))
    ev = events.select(*METRIC_INPUT_COLUMNS) \
        .withColumn("bucket", F.floor(F.col("ts") / DAY_MS)) \
        .withColumn("hour", local_hour(F.col("ts"), utc_offset_ms))
    day = ["user_id", "bucket"]
    joined = deal(ev, *day).join(deal(buckets, *day), day) \
        .where(F.col("ts").between(F.col("start_ms"), F.col("end_ms")))
    parts = host_parts(joined, [*day, range_key]).drop(*day)
    m = combine_parts(merge_parts(deal(parts, range_key), [range_key]), [range_key]) \
        .withColumn("has_events", F.lit(True))
    zeros = {c: (0 if c == "search_freq" else 0.0) for c in METRIC_COLUMNS} | {"has_events": False}
    return r.join(m, range_key, "left").fillna(zeros)


def top_hosts(events: DataFrame, inclusive_end: bool = True, k: int = TOP_HOSTS,
              utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Each user-day's ``k`` hosts with the most dwell time.

    Ties by host ascending, null host last; ``ms`` is null when all of a
    host's dwell rows are null.  The row-number filter lets Spark keep only
    ``k`` rows per group on the map side before the exchange.
    """
    dwell = events.where(F.col("type") == "dwell").select("user_id", "ts", "host", "dwell_ms")
    rows = dwell.withColumn("period_day", F.explode(
        period_starts(F.col("ts"), 1, 0, inclusive_end, utc_offset_ms)))
    per_host = rows.groupBy("user_id", "period_day", "host").agg(F.sum("dwell_ms").alias("ms"))
    w = Window.partitionBy("user_id", "period_day").orderBy(
        F.col("ms").desc_nulls_last(), F.col("host").asc_nulls_last())
    return (per_host.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("user_id", day_to_date(F.col("period_day")).alias("day"),
                    F.col("rank").cast("int").alias("rank"), "host", "ms"))


def interval_events(intervals: DataFrame) -> DataFrame:
    """Page intervals as events: a dwell and a visit of the page, both at the interval's end.

    Intervals without an end are left out.
    """
    host = host_of_url(F.col("url"))
    rows = intervals.where("end_time is not null").select(
        "user_id", timestamp_to_epoch_ms(F.col("end_time")).alias("ts"), host.alias("host"),
        site_category(host).alias("category"), (F.col("duration_seconds") * 1000).alias("ms"))
    return rows.select(
        "user_id", "ts", F.explode(F.array(F.lit("dwell"), F.lit("visit"))).alias("type"), "host",
        "category", F.col("ms").cast("long").alias("dwell_ms"), F.lit(None).cast("long").alias("count"))
