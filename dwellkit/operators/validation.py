"""Feature-sheet validation: coercion, rule failures, issue counts and the report.

The sheet arrives as text.  Every rule is a column predicate, and all
failures of all rules come out of one pass over the coerced rows as an
array of (rule, column, value) records that is filtered and exploded; the
issue counts and the report are one aggregate over that log.  Only the
one-row report reaches the driver, and only in strict mode.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.functions.numbers import is_missing_text, parse_decimal
from dwellkit.operators.ranking import row_positions, sequence_numbers

FEATURES = ["total_usage_daily", "total_usage_weekly", "late_night_ratio", "sns_ent_ratio",
            "session_length_max", "session_length_mean", "bounce_ratio", "avg_tab_cnt",
            "search_freq", "repeat_site_ratio"]
RATIO_FEATURES = ["late_night_ratio", "sns_ent_ratio", "bounce_ratio", "repeat_site_ratio"]
NONNEGATIVE_FEATURES = ["total_usage_daily", "total_usage_weekly", "session_length_max",
                        "session_length_mean", "avg_tab_cnt", "search_freq"]
INTEGER_FEATURES = ["search_freq"]
MAX_MEAN_COLUMN = "session_length_max/session_length_mean"
WEEKLY_DAILY_COLUMN = "total_usage_weekly/daily"
ID_COLUMNS = ["user_id", "period_start"]


@dataclass(frozen=True)
class Rule:
    """One validation rule: its issue label and the reason its failure records carry."""
    rule: str
    reason: str


RATIO_RULE = Rule("ratio_out_of_bounds(0~1)", "ratio_out_of_bounds")
NEGATIVE_RULE = Rule("negative_value", "negative_value")
INTEGER_RULE = Rule("integer_required", "non_integer_value")
MAX_MEAN_RULE = Rule("max>=mean", "max_less_than_mean")
ZERO_USAGE_RULE = Rule("daily_zero => ratio_zero", "daily_zero_but_ratio_nonzero")
WEEKLY_RULE = "weekly>=daily"
CONVERSION_RULE = "type_conversion_failed"


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns each rule checks; defaults are the model's ten features."""
    features: tuple = tuple(FEATURES)
    ratios: tuple = tuple(RATIO_FEATURES)
    nonnegative: tuple = tuple(NONNEGATIVE_FEATURES)
    integers: tuple = tuple(INTEGER_FEATURES)


DEFAULT_SPEC = FeatureSpec()


def missing_columns(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    """Required feature columns absent from the sheet (exact, case-sensitive names)."""
    return [c for c in spec.features if c not in df.columns]


def coerce(sheet: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, with_position: bool = True) -> DataFrame:
    """Feature cells to doubles (missing and unparsable cells null), plus per-cell flags.

    Adds ``row_pos`` (the row's place in its table; not on streams) and, per feature ``c``,
    ``c__missing`` and ``c__failed`` booleans.
    """
    df = row_positions(sheet) if with_position else sheet
    present = [c for c in spec.features if c in sheet.columns]
    texts = {c: F.col(c).cast("string") for c in present}
    missing = {c: is_missing_text(texts[c]) for c in present}
    flags = df.select(*[F.col(c) for c in df.columns if c not in present],
                      *[texts[c].alias(f"{c}__text") for c in present],
                      *[missing[c].alias(f"{c}__missing") for c in present])
    # the parse of each cell is written once and its failure flag derived from it
    parsed = flags.select(*[F.col(c) for c in flags.columns if not c.endswith("__text")],
                          *[F.when(~F.col(f"{c}__missing"), parse_decimal(F.col(f"{c}__text")))
                            .alias(c) for c in present])
    out = parsed.select(*parsed.columns,
                        *[(~F.col(f"{c}__missing") & F.col(c).isNull()).alias(f"{c}__failed")
                          for c in present])
    return out.select(*[c for c in sheet.columns if c in out.columns or c in present],
                      *[c for c in out.columns if c not in sheet.columns])


def conversion_counts(coerced: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """``column, missing, failed, converted`` for every present feature column (one aggregate)."""
    cols = [c for c in spec.features if f"{c}__missing" in coerced.columns]
    aggs = []
    for c in cols:
        aggs += [F.count_if(F.col(f"{c}__missing")).alias(f"{c}__m"),
                 F.count_if(F.col(f"{c}__failed")).alias(f"{c}__f"),
                 F.count_if(F.col(c).isNotNull()).alias(f"{c}__c")]
    wide = coerced.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__m").alias("missing"),
                              F.col(f"{c}__f").alias("failed"), F.col(f"{c}__c").alias("converted"))
                     for c in cols])
    return wide.select(F.inline(rows))


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def failure_records(coerced: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> list[Column]:
    """Candidate failure records (null when the rule passes), in log order."""
    recs = []

    def rec(order: int, column: str, rule: Rule, cond: Column, value: Column) -> Column:
        return F.when(cond, F.struct(F.lit(order).alias("rule_order"), F.lit(column).alias("column"),
                                     F.lit(rule.rule).alias("rule"), F.lit(rule.reason).alias("reason"),
                                     value.cast("double").alias("value")))

    n = 0
    for c in _present(coerced, spec.ratios):
        recs.append(rec(n, c, RATIO_RULE, (F.col(c) < 0) | (F.col(c) > 1), F.col(c)))
        n += 1
    for c in _present(coerced, spec.nonnegative):
        recs.append(rec(n, c, NEGATIVE_RULE, F.col(c) < 0, F.col(c)))
        n += 1
    for c in _present(coerced, spec.integers):
        recs.append(rec(n, c, INTEGER_RULE, F.col(c) % 1 != 0, F.col(c)))
        n += 1
    if {"session_length_max", "session_length_mean"} <= set(coerced.columns):
        mx, mean = F.col("session_length_max"), F.col("session_length_mean")
        recs.append(rec(n, MAX_MEAN_COLUMN, MAX_MEAN_RULE, mx < mean, mx - mean))
        n += 1
    if "total_usage_daily" in coerced.columns:
        zero = F.coalesce(F.col("total_usage_daily"), F.lit(0.0)) == 0
        for c in _present(coerced, spec.ratios):
            recs.append(rec(n, c, ZERO_USAGE_RULE, zero & (F.col(c) != 0), F.col(c)))
            n += 1
    return recs


def failures(coerced: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
             id_cols: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Long-format failures: ``row_pos``, ids, ``rule_order, column, rule, reason, value``."""
    recs = failure_records(coerced, spec)
    if not recs:
        schema = "rule_order int, column string, rule string, reason string, value double"
        return coerced.select("row_pos", *id_cols).where(F.lit(False)).select(
            "row_pos", *id_cols, F.inline(F.array().cast(f"array<struct<{schema}>>")))
    arr = F.filter(F.array(*recs), lambda x: x.isNotNull())
    return coerced.select("row_pos", *id_cols, F.inline(arr))


def failure_log(coerced: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                id_cols: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """The ordered failure log with ``seq`` 1, 2, 3 by rule, column and row position."""
    f = failures(coerced, spec, id_cols)
    numbered = sequence_numbers(f, ["rule_order", "row_pos"], "seq")
    return numbered.select("seq", *id_cols, "column", "reason", "value")


def weekly_warning_count(coerced: DataFrame) -> Column:
    """Rows whose weekly usage is below daily usage (a warning only)."""
    return F.count_if(F.col("total_usage_weekly") + F.lit(1e-9) < F.col("total_usage_daily"))


def issues(coerced: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """``column, rule, count, type`` for every (column, rule) with a non-zero count."""
    fails = failures(coerced, spec, []).groupBy("column", "rule") \
        .agg(F.count("*").alias("count")).withColumn("type", F.lit("problem"))
    conv = conversion_counts(coerced, spec).select(
        "column", F.lit(CONVERSION_RULE).alias("rule"), F.col("failed").alias("count"),
        F.lit("problem").alias("type"))
    out = conv.unionByName(fails)
    if {"total_usage_weekly", "total_usage_daily"} <= set(coerced.columns):
        warn = coerced.agg(weekly_warning_count(coerced).alias("count")).select(
            F.lit(WEEKLY_DAILY_COLUMN).alias("column"), F.lit(WEEKLY_RULE).alias("rule"), "count",
            F.lit("warning").alias("type"))
        out = out.unionByName(warn)
    return out.where(F.col("count") > 0)


def report(coerced: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, n_missing_columns: int = 0) -> DataFrame:
    """One row: ``problems, warnings, failed_rows_count, summary``."""
    iss = issues(coerced, spec).select("type", "count")
    n_records = failures(coerced, spec, []).agg(F.count("*").alias("count")) \
        .select(F.lit("record").alias("type"), "count")
    both = iss.unionByName(n_records)

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("count"))), F.lit(0)).cast("long")

    totals = both.agg((total("problem") + F.lit(n_missing_columns)).alias("problems"),
                      total("warning").alias("warnings"), total("record").alias("failed_rows_count"))
    return totals.withColumn("summary", F.when(F.col("problems") > 0, F.lit("fail"))
                             .otherwise(F.lit("pass")))


def failing_rows(coerced: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """True for rows with a conversion failure or any failure record (quarantine rule)."""
    conv = [F.col(f"{c}__failed") for c in spec.features if f"{c}__failed" in coerced.columns]
    recs = failure_records(coerced, spec)
    cond = F.lit(False)
    for c in conv:
        cond = cond | c
    if recs:
        cond = cond | F.exists(F.array(*recs), lambda x: x.isNotNull())
    return cond
