"""Event-log cleaning: copies of one event that a collector sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_COLUMNS = ("received_at", "id")


def first_arrivals(events: DataFrame) -> DataFrame:
    """The first row to arrive of each set of events that differ only in id and arrival time.

    Null equals null.  Copies are combined before the shuffle, so an event sent
    very often is no hot spot.
    """
    content = [c for c in events.columns if c not in ARRIVAL_COLUMNS]
    kept = events.groupBy(*content).agg(F.min(F.struct(*ARRIVAL_COLUMNS)).alias("first"))
    return kept.select(*(F.col(f"first.{c}").alias(c) if c in ARRIVAL_COLUMNS else F.col(c)
                         for c in events.columns))


def removed_per_user(before: DataFrame, after: DataFrame) -> DataFrame:
    """``user_id, removed`` for the users who lost rows; reads one column of each table."""
    sizes = before.select("user_id", F.lit(1).alias("n")).unionAll(
        after.select("user_id", F.lit(-1).alias("n")))
    return sizes.groupBy("user_id").agg(F.sum("n").alias("removed")).where("removed > 0")
