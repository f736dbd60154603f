"""Dashboard aggregates: dwell by part of day, weekly hours trend, positive-content share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.functions.numbers import safe_ratio
from dwellkit.functions.time import (
    DEFAULT_UTC_OFFSET_MS, MONDAY_ANCHOR_DAYS, WEEK_DAYS, day_to_date, local_day_index, local_hour,
    local_weekday,
    period_start_days,
)
from dwellkit.operators.sequence import running_sums

# Parts of the local day: (name, first hour, last hour).
DAYPARTS = [("dawn", 0, 5), ("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 20),
            ("night", 21, 23)]
POSITIVE_CATEGORIES = ("education", "news")
MS_PER_HOUR = 3_600_000.0


def _dwell(events: DataFrame) -> DataFrame:
    return events.where((F.col("type") == "dwell") & F.col("dwell_ms").isNotNull())


def daypart_profile(events: DataFrame, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Per user and part of day: percentage of the user's dwell time (all five parts listed)."""
    hour = local_hour(F.col("ts"), utc_offset_ms)
    sums = _dwell(events).groupBy("user_id").agg(
        F.sum("dwell_ms").alias("total"),
        *[F.sum(F.when(hour.between(lo, hi), F.col("dwell_ms"))).alias(name)
          for name, lo, hi in DAYPARTS])
    parts = F.array(*[F.struct(F.lit(name).alias("daypart"), F.col(name).alias("ms"))
                      for name, _, _ in DAYPARTS])
    rows = sums.select("user_id", "total", F.inline(parts))
    return rows.select("user_id", "daypart",
                       (F.lit(100.0) * safe_ratio(F.col("ms"), F.col("total"))).alias("pct"))


def weekly_usage_trend(events: DataFrame, first_week: str, n_weeks: int,
                       utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Hours per user and local week over ``n_weeks`` weeks from ``first_week`` (a Monday).

    Every active user gets every week (idle weeks 0); ``change`` is the
    difference from the week before, null for the first.  The lag runs over
    ``n_weeks`` rows per user.
    """
    first = F.datediff(F.lit(first_week).cast("date"), F.lit("1970-01-01").cast("date"))
    week = period_start_days(F.col("ts"), WEEK_DAYS, MONDAY_ANCHOR_DAYS, utc_offset_ms)
    last = first + F.lit(WEEK_DAYS * (n_weeks - 1))
    dw = _dwell(events.where(F.col("type") == "dwell")).withColumn("w", week) \
        .where(F.col("w").between(first, last))
    active = events.where(F.col("type") == "dwell").withColumn("w", week) \
        .where(F.col("w").between(first, last)).select("user_id").distinct()
    sums = dw.groupBy("user_id", "w").agg(F.sum("dwell_ms").alias("ms"))
    spine = active.select("user_id", F.explode(F.sequence(first, last, F.lit(WEEK_DAYS))).alias("w"))
    j = spine.join(sums, ["user_id", "w"], "left")
    hours = F.coalesce(F.col("ms"), F.lit(0)) / F.lit(MS_PER_HOUR)
    w = Window.partitionBy("user_id").orderBy("w")
    return j.select("user_id", "w", day_to_date(F.col("w")).alias("week_start"), hours.alias("hours")) \
        .withColumn("change", F.col("hours") - F.lag("hours").over(w)).drop("w")


def positive_content_share(events: DataFrame, categories: Sequence[str] = POSITIVE_CATEGORIES,
                           utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Share of dwell on ``categories`` per user, week and weekday, and per whole week.

    One rollup over ``(user, week, weekday)``; the user-only and grand-total
    levels are dropped.
    """
    dw = _dwell(events).select(
        "user_id", "dwell_ms", "category",
        day_to_date(period_start_days(F.col("ts"), WEEK_DAYS, MONDAY_ANCHOR_DAYS, utc_offset_ms))
        .alias("week_start"),
        local_weekday(F.col("ts"), utc_offset_ms).alias("weekday"))
    pos = F.when(F.col("category").isin(*categories), F.col("dwell_ms"))
    r = dw.rollup("user_id", "week_start", "weekday").agg(
        F.sum(pos).alias("p"), F.sum("dwell_ms").alias("t"),
        F.grouping_id().alias("g"))
    return r.where(F.col("g") <= 1).select(
        "user_id", "week_start", F.col("weekday").cast("int").alias("weekday"),
        safe_ratio(F.col("p"), F.col("t")).alias("share"))


def participant_coverage(users: DataFrame, events: DataFrame, questionnaires: DataFrame,
                         first_day: str, last_day: str,
                         utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Per user: active days of the span, longest gap, last active day and questionnaires.

    A gap is a run of days without events, also at either end of the span.
    """
    first, last = (F.unix_date(F.lit(d).cast("date")) for d in (first_day, last_day))
    active = (events.select("user_id", local_day_index(F.col("ts"), utc_offset_ms).cast("int").alias("day"))
              .where(F.col("day").between(first, last)).distinct()
              .groupBy("user_id").agg(F.array_sort(F.collect_list("day")).alias("days")))
    answered = questionnaires.groupBy("user_id").agg(F.count("*").alias("questionnaires"))
    days = F.coalesce(F.col("days"), F.array().cast("array<int>"))
    gaps = F.zip_with(F.concat(F.array(first - 1), days), F.concat(days, F.array(last + 1)),
                      lambda a, b: b - a - 1)
    return (users.select("user_id").join(active, "user_id", "left").join(answered, "user_id", "left")
            .select("user_id", F.size(days).cast("long").alias("active_days"),
                    F.array_max(gaps).cast("long").alias("longest_gap_days"),
                    day_to_date(F.array_max("days")).alias("last_active_day"),
                    F.coalesce("questionnaires", F.lit(0)).cast("long").alias("questionnaires")))


def correlations(rows: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """``metric, n, correlation``: Pearson's r of each column with ``target``.

    Null with fewer than two rows, or where either side never varies.
    """
    def correlation(c: str):
        varies = (F.min(c) < F.max(c)) & (F.min(target) < F.max(target))
        spread = F.stddev_pop(c) * F.stddev_pop(target)
        r = F.try_divide(F.covar_pop(c, target), spread)
        return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    wide = rows.agg(F.count("*").alias("n"), *(correlation(c).alias(c) for c in columns))
    return wide.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("metric"), F.col("n"), F.col(c).alias("correlation")) for c in columns))))


def dashboard_rows(users: DataFrame, cards: DataFrame, shares: DataFrame, dayparts: DataFrame,
                   trend: DataFrame, week: str) -> DataFrame:
    """One row per account with all that its dashboard shows in the week that starts on ``week``.

    Takes the results of ``guidance_cards``, ``positive_content_share``,
    ``daypart_profile`` and ``weekly_usage_trend``.  Band and message are null
    without a questionnaire, shares without dwell time; other figures are 0.
    """
    start, user = F.lit(week).cast("date"), "user_id"
    message = cards.where("position = 0").select(user, "band", F.col("body").alias("message"))
    days = {"positive_week": F.col("weekday").isNull(), **{f"positive_{d}": F.col("weekday") == d for d in range(1, 8)}}
    positive = shares.where(F.col("week_start") == start).groupBy(user).agg(
        *[F.max(F.when(day, F.col("share"))).alias(name) for name, day in days.items()])
    parts = [name for name, _, _ in DAYPARTS[1:] + DAYPARTS[:1]]
    profile = dayparts.groupBy(user).agg(*[F.max(F.when(F.col("daypart") == p, F.col("pct"))).alias(p) for p in parts])
    weeks = {f"hours_{ago}": F.date_sub(start, WEEK_DAYS * ago) for ago in range(4, -1, -1)}
    hours = trend.groupBy(user).agg(
        *[F.max(F.when(F.col("week_start") == day, F.col("hours"))).alias(name) for name, day in weeks.items()])
    rows = users.select(user).distinct()
    for part in (message, positive, profile, hours):
        rows = rows.join(part, user, "left")
    rows = rows.fillna(0.0, [*parts, *weeks])
    change = F.when(F.col("hours_1") > 0, 100 * (F.col("hours_0") - F.col("hours_1")) / F.col("hours_1"))
    return rows.select(user, "band", "message", *days, *parts, *weeks, change.alias("change_pct"))


def value_counts(rows: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """``keys, feature, value, n``: how often each value of each feature occurs, without nulls."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    return (rows.select(*keys, F.inline(pairs)).where("value is not null")
            .groupBy(*keys, "feature", "value").agg(F.count("*").alias("n")))


def distribution_distances(training: DataFrame, live: DataFrame, period: str, features: Sequence[str]) -> DataFrame:
    """Largest gap between the training and live distribution functions, per period and feature.

    0 for equal distributions, 1 for values that don't overlap, null without
    training values.  Running counts over the distinct values are split by
    size of the value, so no task holds a whole feature.
    """
    known = value_counts(training, [], features).withColumnRenamed("n", "train")
    seen = value_counts(live, [period], features).withColumnRenamed("n", "live")
    periods = live.select(period).distinct().select(
        period, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    both = periods.join(known, "feature").withColumn("live", F.lit(0)).unionByName(
        seen.withColumn("train", F.lit(0))).groupBy(period, "feature", "value").agg(
        F.sum("train").alias("train"), F.sum("live").alias("live"))
    both = both.withColumn("size", F.signum("value") * F.log1p(F.abs("value")) * 100)
    both = running_sums(both, [period, "feature"], ["value"],
                        {"train_to": F.col("train"), "live_to": F.col("live")}, bucket_ms=1, ts_col="size")
    totals = both.groupBy(period, "feature").agg(F.sum("train").alias("n_train"), F.sum("live").alias("n_live"))
    gap = F.abs(F.try_divide("train_to", "n_train") - F.try_divide("live_to", "n_live"))
    found = both.join(totals, [period, "feature"]).groupBy(period, "feature").agg(
        F.first("n_train").alias("n_train"), F.first("n_live").alias("n_live"), F.max(gap).alias("distance"))
    return periods.join(found, [period, "feature"], "left").select(
        period, "feature", F.coalesce("n_train", F.lit(0)).alias("n_train"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), "distance")
