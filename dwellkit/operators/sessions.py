"""Browser signals to events: page loads, foreground stays, tab runs, scrolls, tab counts.

The collector's per-tab state machines are re-expressed as lookups over a
many-user signal log ordered by ``(ts, seq)``: the page a tab shows is the
last recording navigate before a row, a stay ends at the next signal that
closes it, and so on.  Every lookup is split by user (or user and tab) and
hour (see ``sequence``), so no user's history lands in a single task.
Re-sent signals (equal ``user_id, seq``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.functions.numbers import round_half_up_2
from dwellkit.functions.urls import host_of_url, is_trackable, scrub_url, site_category
from dwellkit.operators.privacy import excluded_hosts
from dwellkit.operators.sequence import Lookup, carry_forward, lookups, running_sum

ORDER = ["ts", "seq"]
MIN_STAY_MS = 1000
SIGNAL_COLUMNS = ["user_id", "seq", "ts", "kind", "tab_id", "window_id", "url", "is_active",
                  "scroll_y"]


def distinct_signals(signals: DataFrame) -> DataFrame:
    """One row per ``(user_id, seq)``; re-sent copies are identical."""
    return signals.dropDuplicates(["user_id", "seq"])


def filter_trackable(signals: DataFrame) -> DataFrame:
    """Navigate signals with a web or protocol-relative URL, once per ``(user_id, seq)``."""
    nav = signals.where((F.col("kind") == "navigate") & is_trackable(F.col("url")))
    return distinct_signals(nav).select("user_id", "seq", "ts", "tab_id", "url", "is_active")


def _flag_excluded(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``page_host`` and ``excluded`` (host on the user's exclusion list)."""
    ex = excluded_hosts(settings).withColumnRenamed("host", "page_host") \
        .withColumn("excluded", F.lit(True))
    with_host = rows.withColumn("page_host", host_of_url(F.col("url")))
    return with_host.join(ex, ["user_id", "page_host"], "left") \
        .withColumn("excluded", F.coalesce(F.col("excluded"), F.lit(False)))


def visit_events(signals: DataFrame, settings: DataFrame) -> DataFrame:
    """One visit per trackable, non-excluded page load (reloads and background tabs included)."""
    loads = _flag_excluded(filter_trackable(signals), settings).where(~F.col("excluded"))
    return loads.select("user_id", "seq", "ts", scrub_url(F.col("url")).alias("url"),
                        F.col("page_host").alias("host"),
                        site_category(F.col("page_host")).alias("category"),
                        F.col("tab_id").alias("tabId"))


def dwell_sessions(signals: DataFrame, settings: DataFrame,
                   min_stay_ms: int = MIN_STAY_MS) -> DataFrame:
    """Foreground stays longer than ``min_stay_ms``, stamped with the closing signal.

    A stay opens on an activate or focus of a tab with a page, or a
    recording navigate of the active tab; it closes at the user's next
    activate, focus or blur, or the tab's next trackable navigate or remove,
    whichever comes first.  A stay that opens meanwhile replaces the running
    one, which then emits nothing.  Time on an untrackable page stays credited to the
    tab's previous page.  Stays never closed emit nothing.
    """
    s = distinct_signals(signals.select(*SIGNAL_COLUMNS))
    s = s.withColumn("trackable", (F.col("kind") == "navigate") & is_trackable(F.col("url")))
    s = _flag_excluded(s, settings)
    kind, tabbed = F.col("kind"), F.col("tab_id").isNotNull()
    recording = F.col("trackable") & ~F.col("excluded") & tabbed
    loads_active = recording & F.coalesce(F.col("is_active"), F.lit(False))
    here = F.struct("ts", "seq")
    s = lookups(s, "user_id", ORDER, {
        "shown": Lookup(F.when(recording, F.struct(F.col("url").alias("page")))
                        .when(kind == "remove", F.struct(F.lit(None).cast("string").alias("page"))),
                        within=("tab_id",), current=True),
        "user_close": Lookup(F.when(kind.isin("activate", "focus", "blur"), here), ahead=True),
        "tab_close": Lookup(F.when(F.col("trackable") | (kind == "remove"), here), ahead=True, within=("tab_id",)),
        # Other openings close the running stay themselves.
        "replaced": Lookup(F.when(loads_active, here), ahead=True)})
    s = s.withColumn("page", F.col("shown.page"))
    opens = tabbed & F.col("page").isNotNull() & (kind.isin("activate", "focus") | loads_active)
    stays = s.where(opens).withColumn("close", F.least("user_close", "tab_close"))
    stays = stays.where(F.col("close").isNotNull() & F.coalesce(F.col("replaced") >= F.col("close"), F.lit(True)))
    stays = stays.withColumn("dwell_ms", F.col("close.ts") - F.col("ts")) \
        .where(F.col("dwell_ms") > min_stay_ms)
    page_host = host_of_url(F.col("page"))
    return stays.select("user_id", F.col("close.seq").alias("seq"), F.col("close.ts").alias("ts"),
                        F.col("tab_id").alias("tabId"), scrub_url(F.col("page")).alias("url"),
                        page_host.alias("host"), site_category(page_host).alias("category"),
                        F.col("dwell_ms").cast("long").alias("dwell_ms"))


def tab_intervals(signals: DataFrame) -> DataFrame:
    """Page intervals of the simpler tracker: one per run on the same tab.

    Start signals are activate, focus and active navigate; blur ends the run.
    A run opens at the first start signal with an ``http`` URL in a stretch
    of consecutive start signals on one tab, and ends at the next blur or
    start signal on another tab.  Runs shorter than half a second are dropped.
    """
    s = distinct_signals(signals.select(*SIGNAL_COLUMNS))
    kind = F.col("kind")
    is_start = kind.isin("activate", "focus") | \
        ((kind == "navigate") & F.coalesce(F.col("is_active"), F.lit(False)))
    s = s.where(is_start | (kind == "blur")).withColumn("is_start", is_start)
    s = lookups(s, "user_id", ORDER, {
        "prev": Lookup(F.struct(F.col("is_start").alias("start"), F.col("tab_id").alias("tab")))})
    change = (~F.col("is_start") | F.col("prev").isNull() | ~F.col("prev.start")
              | ~F.col("prev.tab").eqNullSafe(F.col("tab_id")))
    http = F.col("is_start") & F.coalesce(F.col("url").startswith("http"), F.lit(False))
    here = F.struct("ts", "seq")
    s = lookups(s.withColumns({"change": change, "http": http}), "user_id", ORDER, {
        "block_start": Lookup(F.when(F.col("change"), here), current=True),
        "last_http": Lookup(F.when(F.col("http"), here)),
        "run_end": Lookup(F.when(F.col("change"), here), ahead=True)})
    runs = s.where(F.col("http") & (F.col("last_http").isNull()
                                    | (F.col("last_http") < F.col("block_start")))
                   & F.col("run_end").isNotNull())
    seconds = F.floor((F.col("run_end.ts") - F.col("ts")) / F.lit(1000.0) + F.lit(0.5))
    return runs.select("user_id", "tab_id", "window_id", "url",
                       F.timestamp_millis(F.col("ts")).alias("start_time"),
                       F.timestamp_millis(F.col("run_end.ts")).alias("end_time"),
                       seconds.cast("long").alias("duration_seconds")) \
        .where(F.col("duration_seconds") != 0)


def scroll_speed(signals: DataFrame) -> DataFrame:
    """Scroll speed per scroll signal against the tab's previous scroll or page load.

    ``abs(dy) / max(dt_seconds, 0.001)``, rounded half up to two decimals;
    a scroll with neither baseline before it is skipped.
    """
    s = distinct_signals(signals.select(*SIGNAL_COLUMNS)) \
        .where(F.col("kind").isin("scroll", "navigate") & F.col("tab_id").isNotNull())
    is_scroll = (F.col("kind") == "scroll") & F.col("scroll_y").isNotNull()
    base = F.when(is_scroll, F.struct(F.col("ts").alias("ts"), F.col("scroll_y").alias("y"))) \
        .when(F.col("kind") == "navigate", F.struct(F.col("ts").alias("ts"), F.lit(0.0).alias("y")))
    s = carry_forward(s, ["user_id", "tab_id"], ORDER, {"base": base}, include_current=False)
    s = s.where(is_scroll & F.col("base").isNotNull())
    dt = F.greatest((F.col("ts") - F.col("base.ts")) / F.lit(1000.0), F.lit(0.001))
    speed = round_half_up_2(F.abs(F.col("scroll_y") - F.col("base.y")) / dt)
    return s.select("user_id", "seq", "ts", "tab_id", speed.alias("speed_px_per_s"))


def tab_count_samples(signals: DataFrame, runs: DataFrame, run_tabs: DataFrame,
                      every_ms: int = 60_000) -> DataFrame:
    """Open tabs per user, sampled by a timer that starts with each collector run.

    A run starts from the tabs that were open then; its create and remove
    signals change the count.  Minutes without signals are sampled too, and
    runs shorter than the timer give no sample.  Signals outside any run are
    ignored; a user's runs do not overlap.
    """
    opened = run_tabs.groupBy("run_id").agg(F.count_distinct("tab_id").alias("delta"))
    runs = runs.select("user_id", "run_id", "started_ms", "ended_ms").join(opened, "run_id", "left")
    run = F.struct("run_id", "ended_ms").alias("run")
    starts = runs.select("user_id", F.col("started_ms").alias("ts"), F.lit(0).alias("step"),
                         F.lit(0).cast("long").alias("seq"), F.coalesce("delta", F.lit(0)).alias("delta"), run)
    first = F.col("started_ms") + every_ms
    ticks = runs.where(first <= F.col("ended_ms")).select(
        "user_id", F.explode(F.sequence(first, F.col("ended_ms"), F.lit(every_ms).cast("long"))).alias("ts"),
        F.lit(2).alias("step"), F.lit(0).cast("long").alias("seq"), F.lit(0).alias("delta"), run)
    changes = distinct_signals(signals.where(F.col("kind").isin("create", "remove"))).select(
        "user_id", "ts", F.lit(1).alias("step"), F.col("seq").cast("long").alias("seq"),
        F.when(F.col("kind") == "create", 1).otherwise(-1).alias("delta"),
        F.lit(None).cast("struct<run_id:bigint,ended_ms:bigint>").alias("run"))
    order = ["ts", "step", "seq"]
    rows = carry_forward(starts.unionByName(ticks).unionByName(changes), ["user_id"], order,
                         {"current": F.col("run")})
    rows = rows.where(F.col("ts") <= F.col("current.ended_ms")).withColumn("run_id", F.col("current.run_id"))
    counted = running_sum(rows, ["user_id", "run_id"], order, F.col("delta"), "open_tabs")
    return counted.where("step = 2").select(
        "user_id", "ts", F.lit("tab_count").alias("type"), F.col("open_tabs").cast("long").alias("count"))


EVENT_LOG_COLUMNS = ["user_id", "seq", "type", "ts", "url", "host", "category", "tabId",
                     "dwell_ms", "speed_px_per_s"]


def signals_to_events(signals: DataFrame, settings: DataFrame) -> DataFrame:
    """Dwell, visit and scroll events of consenting users, as the collector would send them."""
    from dwellkit.operators.privacy import consent_filter
    # deduplicate once and cut the lineage: three operators read these rows
    sig = distinct_signals(consent_filter(signals.select(*SIGNAL_COLUMNS), settings)).checkpoint(eager=True)
    dwell = dwell_sessions(sig, settings).withColumn("type", F.lit("dwell")) \
        .withColumn("speed_px_per_s", F.lit(None).cast("double"))
    visit = visit_events(sig, settings).withColumn("type", F.lit("visit")) \
        .withColumn("dwell_ms", F.lit(None).cast("long")) \
        .withColumn("speed_px_per_s", F.lit(None).cast("double"))
    scroll = scroll_speed(sig).withColumnRenamed("tab_id", "tabId").withColumn("type", F.lit("scroll"))
    for c, t in [("url", "string"), ("host", "string"), ("category", "string"), ("dwell_ms", "long")]:
        scroll = scroll.withColumn(c, F.lit(None).cast(t))
    return dwell.select(*EVENT_LOG_COLUMNS).unionByName(visit.select(*EVENT_LOG_COLUMNS)) \
        .unionByName(scroll.select(*EVENT_LOG_COLUMNS))
