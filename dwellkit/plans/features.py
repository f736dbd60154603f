"""Feature-sheet jobs: validation, cleaning, scaling and training preparation.

The sheet is text; every job starts from the same coercion so that all
rules see the same numbers.  Rows are identified by ``user_id`` and the
``period_start`` text, and by their position in the sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.functions.numbers import strip_ws
from dwellkit.operators import preprocess as PP
from dwellkit.operators import validation as V
from dwellkit.session import read_table, run_dir
from dwellkit.sources.feature_sheet import read_feature_csv
from dwellkit.sources.sinks import export_csv

LABEL = "depression_label"


def sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feature_sheet")


def coerced_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.coerce(sheet(spark, source_dir))


def load_feature_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load feature CSV files into one typed table for validation, training and scoring."""
    rows = V.coerce(read_feature_csv(spark, csv_path, V.FEATURES), with_position=False)
    label = strip_ws(F.col(LABEL))
    path = f"{run_dir(spark, 'feature_csv')}/features"
    rows.select(F.coalesce("user_id", F.lit("")).alias("user_id"), "period_start", "period_end", *V.FEATURES,
                F.when(label.isin("0", "1"), label.cast("int")).alias(LABEL), "site").write.parquet(path)
    return spark.read.parquet(path)


def coerce_feature_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature column: missing, failed and converted cell counts."""
    return V.conversion_counts(coerced_sheet(spark, source_dir))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the sheet has each of the ten required feature columns."""
    cols = set(sheet(spark, source_dir).columns)
    return spark.createDataFrame([(c, c in cols) for c in V.FEATURES], "column string, present boolean")


def _failures_for(spark: SparkSession, source_dir: str, rule: V.Rule) -> DataFrame:
    f = V.failures(coerced_sheet(spark, source_dir))
    return f.where(F.col("rule") == rule.rule).select(*V.ID_COLUMNS, "column", "reason", "value")


def ratio_bound_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose ratio features fall outside [0, 1]."""
    return _failures_for(spark, source_dir, V.RATIO_RULE)


def negative_value_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with negative values in the six non-ratio features."""
    return _failures_for(spark, source_dir, V.NEGATIVE_RULE)


def integer_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose search count has a fractional part."""
    return _failures_for(spark, source_dir, V.INTEGER_RULE)


def max_mean_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose longest session is shorter than their mean session."""
    return _failures_for(spark, source_dir, V.MAX_MEAN_RULE)


def zero_usage_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with no daily usage but a non-zero ratio feature."""
    return _failures_for(spark, source_dir, V.ZERO_USAGE_RULE)


def weekly_daily_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of rows whose weekly usage is below daily usage (warning only)."""
    c = coerced_sheet(spark, source_dir)
    return c.agg(V.weekly_warning_count(c).alias("count")).select(
        F.lit(V.WEEKLY_DAILY_COLUMN).alias("column"), F.lit(V.WEEKLY_RULE).alias("rule"),
        F.lit("warning").alias("type"), F.col("count").cast("long").alias("count"))


def validation_failures(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """The ordered failure log; written as CSV with a header when not empty."""
    log = V.failure_log(coerced_sheet(spark, source_dir))
    path = out_path or f"{run_dir(spark, 'validation_failures')}/failures_csv"
    export_csv(log.orderBy("seq"), path, skip_empty=True)
    return log


def validation_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column and rule, the number of failing rows, typed problem or warning."""
    return V.issues(coerced_sheet(spark, source_dir))


def validate_sheet(spark: SparkSession, raw: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Validate a text sheet end to end, writing coerced rows, issues and failures below ``out_dir``."""
    missing = V.missing_columns(raw)
    coerced = V.coerce(raw).checkpoint(eager=True)
    coerced.drop(*[c for c in coerced.columns if "__" in c]).write.mode("overwrite") \
        .parquet(f"{out_dir}/coerced")
    V.issues(coerced).write.mode("overwrite").parquet(f"{out_dir}/issues")
    export_csv(V.failure_log(coerced).orderBy("seq"), f"{out_dir}/failures_csv", skip_empty=True)
    rep = V.report(coerced, n_missing_columns=len(missing)).checkpoint(eager=True)
    rep.write.mode("overwrite").json(f"{out_dir}/report")
    if strict:
        row = rep.first()
        if row["problems"] > 0:
            raise ValueError(f"feature validation failed: {row.asDict()}")
    return rep


def validate_feature_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report of the landed feature sheet: problems, warnings, failure records, pass or fail."""
    return validate_sheet(spark, sheet(spark, source_dir), run_dir(spark, "validation"))


def _filled(spark: SparkSession, source_dir: str) -> tuple[DataFrame, dict]:
    c = coerced_sheet(spark, source_dir)
    return c, PP.batch_medians(c)


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage and session-length features with nulls filled by the column median."""
    c, med = _filled(spark, source_dir)
    return PP.fill_medians(c, med).select(*V.ID_COLUMNS, *PP.MEDIAN_FEATURES)


def impute_search_freq(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search counts filled with their median and rounded half to even."""
    c, med = _filled(spark, source_dir)
    return PP.fill_round_integer(c, med[PP.INTEGER_FEATURE]).select(*V.ID_COLUMNS, PP.INTEGER_FEATURE)


def clip_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratio features with nulls as 0 and values clamped to [0, 1]."""
    return PP.clip_ratios(coerced_sheet(spark, source_dir)).select(*V.ID_COLUMNS, *V.RATIO_FEATURES)


def repair_session_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imputed session max and mean, swapped where the max is smaller."""
    c, med = _filled(spark, source_dir)
    return PP.repair_session_order(PP.fill_medians(c, med)).select(
        *V.ID_COLUMNS, "session_length_max", "session_length_mean")


def select_model_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten cleaned model inputs in training order, tab count off."""
    c, med = _filled(spark, source_dir)
    return PP.clean(c, med)


def standardize_features(spark: SparkSession, source_dir: str, stats_path: str | None = None) -> DataFrame:
    """Fit and apply z-scores; the fitted means and scales are saved, never rows."""
    model, scaled = PP.fit_preprocessor(coerced_sheet(spark, source_dir))
    model.save(spark, stats_path or f"{run_dir(spark, 'standardize')}/stats")
    return scaled.select(*V.ID_COLUMNS, *V.FEATURES)


def labelled(coerced: DataFrame) -> DataFrame:
    """Rows whose label, trimmed, is '0' or '1', with an integer ``depression_label``."""
    lab = strip_ws(F.col(LABEL))
    return coerced.where(lab.isin("0", "1")).withColumn(LABEL, lab.cast("int"))


def unlabelled(coerced: DataFrame) -> DataFrame:
    """Rows to score: label null or not '0'/'1' after trimming."""
    lab = strip_ws(F.col(LABEL))
    return coerced.where(~F.coalesce(lab.isin("0", "1"), F.lit(False)))


def training_rows(coerced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into (kept, quarantined); quarantined rows carry their reasons."""
    lab = labelled(coerced)
    bad = V.failing_rows(lab)
    # Materialise the flag: the rule expressions are large, and filtering
    # and joining on them directly makes constraint inference explode.
    flagged = lab.withColumn("_bad", bad).checkpoint(eager=True)
    kept = flagged.where(~F.col("_bad")).drop("_bad")
    quarantined = flagged.where(F.col("_bad")).drop("_bad")
    reasons = V.failures(quarantined).groupBy("row_pos").agg(
        F.array_sort(F.collect_set("reason")).alias("reasons"))
    quarantined = quarantined.join(reasons, "row_pos", "left")
    return kept, quarantined


def prepare_training_features(spark: SparkSession, source_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Labelled rows without invalid ones, cleaned and scaled with statistics of those rows."""
    out = out_dir or run_dir(spark, "training_features")
    kept, quarantined = training_rows(coerced_sheet(spark, source_dir))
    quarantined.select(*V.ID_COLUMNS, "row_pos", "reasons").write.mode("overwrite") \
        .parquet(f"{out}/quarantine")
    model, scaled = PP.fit_preprocessor(kept)
    model.save(spark, f"{out}/preprocessor")
    return scaled.select(*V.ID_COLUMNS, *V.FEATURES, F.col(LABEL).cast("int").alias(LABEL))


def apply_preprocessor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unlabelled rows cleaned with their own medians and scaled with the training fit."""
    coerced = coerced_sheet(spark, source_dir)
    kept, _ = training_rows(coerced)
    model, _ = PP.fit_preprocessor(kept)
    return model.transform(unlabelled(coerced), medians="batch").select(*V.ID_COLUMNS, *V.FEATURES)


def approx_impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median fill values with bounded rank error, from a quantile sketch."""
    return PP.approx_medians(coerced_sheet(spark, source_dir), PP.MEDIAN_FEATURES)


# DuckDB statements (views named as the tables).
_WS = r"'^\s+|\s+$'"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"


def _coerce_sql(c: str) -> str:
    t = f"regexp_replace({c}, {_WS}, '', 'g')"
    return (f"CASE WHEN {c} IS NULL OR {t} IN {_MISSING} THEN NULL "
            f"WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END")


COERCED_SHEET_SQL = ("SELECT user_id, period_start, depression_label, "
                     + ", ".join(f"{_coerce_sql(c)} AS {c}" for c in V.FEATURES)
                     + " FROM feature_sheet")

COERCE_FEATURE_NUMBERS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column,
  count(*) FILTER (WHERE {c} IS NULL OR regexp_replace({c}, {_WS}, '', 'g') IN {_MISSING}) AS missing,
  count(*) FILTER (WHERE NOT ({c} IS NULL OR regexp_replace({c}, {_WS}, '', 'g') IN {_MISSING})
                   AND ({_coerce_sql(c)}) IS NULL) AS failed,
  count({_coerce_sql(c)}) AS converted FROM feature_sheet""" for c in V.FEATURES)


def _fail_sql(cols, reason, cond, value="{c}") -> str:
    parts = [f"SELECT user_id, period_start, '{c}' AS column, '{reason}' AS reason, "
             f"CAST({value.format(c=c)} AS DOUBLE) AS value FROM c WHERE {cond.format(c=c)}"
             for c in cols]
    return f"WITH c AS ({COERCED_SHEET_SQL}) " + " UNION ALL ".join(parts)


RATIO_BOUND_FAILURES_SQL = _fail_sql(V.RATIO_FEATURES, "ratio_out_of_bounds", "{c} < 0 OR {c} > 1")
NEGATIVE_VALUE_FAILURES_SQL = _fail_sql(V.NONNEGATIVE_FEATURES, "negative_value", "{c} < 0")
INTEGER_FAILURES_SQL = _fail_sql(["search_freq"], "non_integer_value", "{c} <> floor({c})")
MAX_MEAN_FAILURES_SQL = (
    f"WITH c AS ({COERCED_SHEET_SQL}) SELECT user_id, period_start, "
    "'session_length_max/session_length_mean' AS column, 'max_less_than_mean' AS reason, "
    "session_length_max - session_length_mean AS value FROM c "
    "WHERE session_length_max < session_length_mean")
ZERO_USAGE_FAILURES_SQL = _fail_sql(
    V.RATIO_FEATURES, "daily_zero_but_ratio_nonzero",
    "coalesce(total_usage_daily, 0) = 0 AND {c} <> 0")
WEEKLY_DAILY_WARNINGS_SQL = (
    f"WITH c AS ({COERCED_SHEET_SQL}) SELECT 'total_usage_weekly/daily' AS column, "
    "'weekly>=daily' AS rule, 'warning' AS type, "
    "CAST(count(*) FILTER (WHERE total_usage_weekly + 1e-9 < total_usage_daily) AS BIGINT) AS count "
    "FROM c")
IMPUTE_MEDIAN_SQL = (
    f"WITH c AS ({COERCED_SHEET_SQL}), m AS (SELECT "
    + ", ".join(f"median({c}) AS m_{c}" for c in PP.MEDIAN_FEATURES)
    + " FROM c) SELECT user_id, period_start, "
    + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in PP.MEDIAN_FEATURES)
    + " FROM c, m")
IMPUTE_SEARCH_FREQ_SQL = (
    f"WITH c AS ({COERCED_SHEET_SQL}), m AS (SELECT median(search_freq) AS m FROM c) "
    "SELECT user_id, period_start, CAST(round_even(coalesce(search_freq, m), 0) AS BIGINT) AS search_freq "
    "FROM c, m")
CLIP_RATIOS_SQL = (
    f"WITH c AS ({COERCED_SHEET_SQL}) SELECT user_id, period_start, "
    + ", ".join(f"least(greatest(coalesce({c}, 0), 0), 1) AS {c}" for c in V.RATIO_FEATURES)
    + " FROM c")
REPAIR_SESSION_ORDER_SQL = (
    f"WITH c AS ({COERCED_SHEET_SQL}), m AS (SELECT median(session_length_max) AS a, "
    "median(session_length_mean) AS b FROM c), f AS (SELECT user_id, period_start, "
    "coalesce(session_length_max, a) AS mx, coalesce(session_length_mean, b) AS mn FROM c, m) "
    "SELECT user_id, period_start, CASE WHEN mx < mn THEN mn ELSE mx END AS session_length_max, "
    "CASE WHEN mx < mn THEN mx ELSE mn END AS session_length_mean FROM f")


VALIDATION_ISSUES_SQL = f"""
WITH conv AS ({COERCE_FEATURE_NUMBERS_SQL}),
fails AS (
  SELECT "column", 'ratio_out_of_bounds(0~1)' AS rule FROM ({RATIO_BOUND_FAILURES_SQL})
  UNION ALL SELECT "column", 'negative_value' FROM ({NEGATIVE_VALUE_FAILURES_SQL})
  UNION ALL SELECT "column", 'integer_required' FROM ({INTEGER_FAILURES_SQL})
  UNION ALL SELECT "column", 'max>=mean' FROM ({MAX_MEAN_FAILURES_SQL})
  UNION ALL SELECT "column", 'daily_zero => ratio_zero' FROM ({ZERO_USAGE_FAILURES_SQL})
), all_issues AS (
  SELECT "column", 'type_conversion_failed' AS rule, CAST(failed AS BIGINT) AS count, 'problem' AS type FROM conv
  UNION ALL SELECT "column", rule, CAST(count(*) AS BIGINT), 'problem' FROM fails GROUP BY ALL
  UNION ALL SELECT "column", rule, count, type FROM ({WEEKLY_DAILY_WARNINGS_SQL})
)
SELECT * FROM all_issues WHERE count > 0
"""
