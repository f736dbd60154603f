"""Reading the feature sheet from CSV files with header lines."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_COLUMNS = ("user_id", "period_start", "period_end", "depression_label", "site")


def read_feature_csv(spark: SparkSession, path: str, features: list[str]) -> DataFrame:
    """Read feature CSV files by header name; every cell stays text, so bad ones can be counted.

    Files may order their columns differently and hold further ones.  Quotes
    inside cells are doubled, and backslashes are plain text.  Empty cells are
    null.  Text columns that a file lacks are null; a missing feature column
    raises ``ValueError``.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    headers = (lines.where("file_block_start = 0").withColumn("place", F.monotonically_increasing_id())
               .groupBy("file_path").agg(F.min_by("value", "place").alias("header")).collect())
    files = defaultdict(list)  # one reader for all files with the same header
    for row in headers:
        files[row.header].append(row.file_path)
    if not files:
        raise ValueError(f"no feature rows below {path}")
    parts = []
    for paths in files.values():
        part = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .csv(paths))
        missing = [c for c in features if c not in part.columns]
        if missing:
            raise ValueError(f"missing feature columns: {missing} in {paths[0]}")
        parts.append(part.select(*(
            F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if c in part.columns
            else F.lit(None).cast("string").alias(c) for c in (*TEXT_COLUMNS, *features))))
    return reduce(DataFrame.unionByName, parts)
