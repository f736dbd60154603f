"""Order-dependent lookups that stay split for heavy keys.

"The last matching row before me" and "the next matching row after me"
within a key (a user, or a user's tab) are the building blocks of the
session operators.  A plain window partitioned by the key would put a
heavy user's whole history into one task, so rows are dealt by key and span
of event time (an hour by default):

1. each span is summed up as a step: its last match for rows that look back,
   its first one for rows that look ahead;
2. the steps are combined in order, one row per key and active span, which
   tells what each span is entered and left with;
3. these values join the span's rows as one more row at its start and end, and
   windows within the span do the rest.

All lookups of a call share the steps, and the rows are shuffled twice however
many there are.  Even a key holding a third of all rows spreads its work over
as many tasks as it has hours.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000


@dataclass(frozen=True)
class Lookup:
    """A value to take from the nearest earlier row (or later, with ``ahead``) where it is not null.

    ``within`` are columns that row must share besides the key; ``current``
    lets a row find its own value.
    """
    value: Column
    ahead: bool = False
    within: tuple[str, ...] = ()
    current: bool = False


def lookups(df: DataFrame, key: str, order: Sequence[str], wanted: Mapping[str, Lookup],
            bucket_ms: int = DEFAULT_BUCKET_MS, ts_col: str = "ts") -> DataFrame:
    """Add each lookup's value for every row, among the rows of its ``key`` by ``order``."""
    span, place = "_span", "_place"
    held = {name: f"_v_{name}" for name in wanted}
    rows = df.withColumns({span: F.floor(F.col(ts_col) / F.lit(bucket_ms)), place: F.lit(0),
                           **{held[n]: look.value for n, look in wanted.items()}}).repartition(key, span)
    position = F.struct(*order)
    everything = rows
    for within in dict.fromkeys(look.within for look in wanted.values()):
        own = {n: look for n, look in wanted.items() if look.within == within}
        steps = rows.groupBy(key, span, *within).agg(*[
            (F.min_by if look.ahead else F.max_by)(held[n], F.when(F.col(held[n]).isNotNull(), position)).alias(n)
            for n, look in own.items()])
        spans = Window.partitionBy(key, *within).orderBy(span)
        before = spans.rowsBetween(Window.unboundedPreceding, -1)
        after = spans.rowsBetween(1, Window.unboundedFollowing)
        carried = steps.select(key, span, *within, *[
            (F.first(n, ignorenulls=True).over(after) if look.ahead else F.last(n, ignorenulls=True).over(before))
            .alias(held[n]) for n, look in own.items()])
        for side, ahead in ((-1, False), (1, True)):
            names = [held[n] for n, look in own.items() if look.ahead == ahead]
            if names:
                edge = carried.where(" or ".join(f"{n} is not null" for n in names)) \
                    .select(key, span, *within, *names, F.lit(side).alias(place))
                everything = everything.unionByName(edge, allowMissingColumns=True)
    found = {}
    for name, look in wanted.items():
        near = 0 if look.current else 1 if look.ahead else -1
        frame = (near, Window.unboundedFollowing) if look.ahead else (Window.unboundedPreceding, near)
        window = Window.partitionBy(key, span, *look.within).orderBy(place, *order).rowsBetween(*frame)
        found[name] = (F.first if look.ahead else F.last)(held[name], ignorenulls=True).over(window)
    return everything.select("*", *[c.alias(n) for n, c in found.items()]).where(F.col(place) == 0) \
        .drop(span, place, *held.values())


def carry_forward(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                  values: Mapping[str, Column], include_current: bool = True,
                  bucket_ms: int = DEFAULT_BUCKET_MS, ts_col: str = "ts") -> DataFrame:
    """Add each named value of the last row (within ``keys``, by ``order_cols``) where it is non-null."""
    wanted = {n: Lookup(v, within=tuple(keys[1:]), current=include_current) for n, v in values.items()}
    return lookups(df, keys[0], order_cols, wanted, bucket_ms, ts_col)


def running_sums(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                 values: Mapping[str, Column], bucket_ms: int = DEFAULT_BUCKET_MS,
                 ts_col: str = "ts") -> DataFrame:
    """Add running sums of several values within ``keys`` in order, split by time bucket."""
    bucket = "_bucket"
    names = list(values)
    base = df.withColumn(bucket, F.floor(F.col(ts_col) / F.lit(bucket_ms)))
    for n in names:
        base = base.withColumn(f"_v_{n}", F.coalesce(values[n], F.lit(0)))
    w_local = Window.partitionBy(*keys, bucket).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, 0)
    local = base.select(*base.columns, *[F.sum(f"_v_{n}").over(w_local).alias(f"_l_{n}") for n in names])
    totals = base.groupBy(*keys, bucket).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    w_carry = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, bucket, *[F.coalesce(F.sum(f"_t_{n}").over(w_carry), F.lit(0))
                                           .alias(f"_c_{n}") for n in names])
    out = local.join(carry, [*keys, bucket], "left")
    out = out.select(*[c for c in df.columns],
                     *[(F.col(f"_l_{n}") + F.col(f"_c_{n}")).alias(n) for n in names])
    return out


def running_sum(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: Column,
                name: str, bucket_ms: int = DEFAULT_BUCKET_MS, ts_col: str = "ts") -> DataFrame:
    """Add the running sum of ``value`` within ``keys`` in order, split by time bucket."""
    return running_sums(df, keys, order_cols, {name: value}, bucket_ms, ts_col)
