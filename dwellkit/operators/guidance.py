"""PHQ-9 risk bands and guidance cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW_MAX = 9
MEDIUM_MAX = 14


def risk_band(score: Column) -> Column:
    """'low' up to 9, 'medium' 10-14, 'high' from 15; null stays null."""
    return F.when(score <= LOW_MAX, F.lit("low")).when(score <= MEDIUM_MAX, F.lit("medium")) \
        .when(score.isNotNull(), F.lit("high"))


def risk_bands(phq9: DataFrame) -> DataFrame:
    """Each questionnaire with its band."""
    return phq9.select("submission_id", "user_id", "total_score",
                       risk_band(F.col("total_score")).alias("band"))


def latest_per_user(phq9: DataFrame) -> DataFrame:
    """Each user's latest questionnaire by date, ties to the highest id (one aggregate, no window)."""
    return phq9.groupBy("user_id").agg(F.max_by(
        F.struct("submission_id", "submission_date", "total_score"),
        F.struct("submission_date", "submission_id")).alias("s")) \
        .select("user_id", "s.submission_id", "s.submission_date", "s.total_score")


def guidance_cards(phq9: DataFrame, cards: DataFrame) -> DataFrame:
    """The band message and ordered cards for each user's latest questionnaire.

    The card table is a fixed handful of rows per band; Spark broadcasts it
    when its measured size allows.
    """
    latest = latest_per_user(phq9).withColumn("band", risk_band(F.col("total_score")))
    return latest.join(cards, "band").select("user_id", "submission_id", "band",
                                             F.col("position").cast("int").alias("position"),
                                             "title", "body")
