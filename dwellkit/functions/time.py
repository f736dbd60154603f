"""Local calendar periods over epoch-millisecond event times.

Local time is a fixed offset from UTC (the study zone, UTC+9, has no
daylight saving), so days and weeks are plain integer arithmetic on epoch
milliseconds: no time-zone lookup, and every expression stays in generated
code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
WEEK_DAYS = 7
# Unix day 0 (1970-01-01) was a Thursday; Monday 1970-01-05 is day 4.
MONDAY_ANCHOR_DAYS = 4
DEFAULT_UTC_OFFSET_MS = 9 * HOUR_MS


def local_ms(ts: Column, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """Epoch ms shifted to local wall-clock ms."""
    return ts + F.lit(utc_offset_ms)


def local_day_index(ts: Column, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """Local day number (days since 1970-01-01 local)."""
    return F.floor(local_ms(ts, utc_offset_ms) / F.lit(DAY_MS)).cast("int")


def local_hour(ts: Column, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """Local hour of day, 0-23."""
    return F.floor(F.pmod(local_ms(ts, utc_offset_ms), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def local_weekday(ts: Column, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """ISO weekday of the local date: 1 = Monday to 7 = Sunday."""
    return (F.pmod(local_day_index(ts, utc_offset_ms) - F.lit(MONDAY_ANCHOR_DAYS),
                   F.lit(WEEK_DAYS)) + F.lit(1)).cast("int")


def period_start_days(ts: Column, period_days: int, anchor_days: int,
                      utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """Local day number starting the period that holds ``ts`` (half-open)."""
    day = local_day_index(ts, utc_offset_ms)
    return (day - F.pmod(day - F.lit(anchor_days), F.lit(period_days))).cast("int")


def period_starts(ts: Column, period_days: int = 1, anchor_days: int = 0,
                  inclusive_end: bool = True,
                  utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """Array of the local period starts (day numbers) whose range holds ``ts``.

    Periods are ``period_days`` long and start on days congruent to
    ``anchor_days``.  With ``inclusive_end`` a period covers the closed range
    ``[start, end]``, so an event exactly on a boundary belongs to the period
    it starts and to the one it ends; the array then has two entries.
    """
    start = period_start_days(ts, period_days, anchor_days, utc_offset_ms)
    if not inclusive_end:
        return F.array(start)
    on_boundary = (F.pmod(local_ms(ts, utc_offset_ms), F.lit(DAY_MS)) == 0) & \
        (F.pmod(local_day_index(ts, utc_offset_ms) - F.lit(anchor_days), F.lit(period_days)) == 0)
    return F.when(on_boundary, F.array(start, start - F.lit(period_days))).otherwise(F.array(start))


def day_to_date(day_index: Column) -> Column:
    """Local day number to a DATE."""
    return F.date_from_unix_date(day_index)


def day_start_epoch_ms(day_index: Column, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """Epoch ms of the local midnight starting a local day."""
    return day_index.cast("long") * F.lit(DAY_MS) - F.lit(utc_offset_ms)


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant."""
    return F.timestamp_millis(ms)


def timestamp_to_epoch_ms(ts: Column) -> Column:
    """TIMESTAMP instant to epoch milliseconds."""
    return F.unix_millis(ts.cast("timestamp"))
