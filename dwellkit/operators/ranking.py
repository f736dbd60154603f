"""Exact positions without a single-task window.

``row_positions`` numbers a table's rows as they lie in its files, and
``sequence_numbers`` numbers rows 1, 2, 3, ... in a total order.  The latter
sorts with range partitioning, takes each row's offset inside its sorted
partition from ``monotonically_increasing_id`` (partition index in the high
bits), counts the rows of each partition, and adds the running total of the
preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.session import run_dir

_PARTITION_SHIFT = 33


def row_positions(df: DataFrame, name: str = "row_pos") -> DataFrame:
    """Add each row's position in its table: files by path, rows as they lie in a file.

    The position comes from the files alone, so it is the same however Spark
    splits them, and for one file as for several with the same rows in the
    same order.  Rows that don't come straight from Parquet files get an
    increasing number in the order they are read.
    """
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias(name))
    except AnalysisException:
        return df.withColumn(name, F.monotonically_increasing_id())
    if len(df.inputFiles()) < 2:
        return placed.drop("_file")
    files = placed.groupBy("_file").agg((F.max(name) + 1).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    # Stored, so that Spark knows its size when it picks the join.
    path = run_dir(df.sparkSession, "row_starts")
    starts.write.parquet(path)
    return (placed.join(df.sparkSession.read.parquet(path), "_file")
            .select(*df.columns, (F.col("_start") + F.col(name)).alias(name)))


def sequence_numbers(df: DataFrame, order: Sequence[Column | str], name: str = "seq") -> DataFrame:
    """Add consecutive numbers 1..n following ``order`` (which must be a total order)."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    counts = sorted(tuple(r) for r in ordered.groupBy(part).count().collect())
    starts = [0, *accumulate(n for _, n in counts)]
    starts = df.sparkSession.createDataFrame(
        [(p, start) for (p, _), start in zip(counts, starts)], "_part long, _start long")
    local = F.col("_mid") - F.shiftleft("_part", _PARTITION_SHIFT) + 1
    return (ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")  # one row per partition
            .withColumn(name, F.col("_start") + local).drop("_mid", "_part", "_start"))
