import pytest
from pyspark.sql import functions as F

from dwellkit.operators import preprocess as PP
from dwellkit.operators import validation as V
from dwellkit.plans import features as PF
from tests.oracle import compare

COLS = ["user_id", "period_start", "total_usage_daily", "total_usage_weekly", "late_night_ratio",
        "sns_ent_ratio", "session_length_max", "session_length_mean", "bounce_ratio", "avg_tab_cnt",
        "search_freq", "repeat_site_ratio"]


def golden_sheet(spark):
    rows = [("u1", "2025-09-01", "180", "900", "0.2", "0.4", "60", "20", "0.3", "3", "25", "0.6"),
            ("u2", "2025-09-01", "0", "0", "0.1", "0.0", "0", "0", "0.0", "0", "0", "0.2"),
            ("u3", "2025-09-01", "240", "1200", "1.2", "-0.1", "10", "15", "0.05", "-2", "10", "0.3")]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLS))


def test_golden_failure_log(spark):
    log = V.failure_log(V.coerce(golden_sheet(spark))).orderBy("seq").collect()
    got = [(r.seq, r.user_id, r.column, r.reason, r.value) for r in log]
    assert got == [
        (1, "u3", "late_night_ratio", "ratio_out_of_bounds", 1.2),
        (2, "u3", "sns_ent_ratio", "ratio_out_of_bounds", -0.1),
        (3, "u3", "avg_tab_cnt", "negative_value", -2.0),
        (4, "u3", "session_length_max/session_length_mean", "max_less_than_mean", -5.0),
        (5, "u2", "late_night_ratio", "daily_zero_but_ratio_nonzero", 0.1),
        (6, "u2", "repeat_site_ratio", "daily_zero_but_ratio_nonzero", 0.2),
    ]
    rep = V.report(V.coerce(golden_sheet(spark))).first()
    assert (rep.problems, rep.warnings, rep.failed_rows_count, rep.summary) == (6, 0, 6, "fail")


def test_coercion_tokens(spark):
    cells = ["1", " 2.5 ", "NA", "", "null", "NaN", "abc", "1d", "1,234.5", "-", ".5", "1e1", None]
    df = spark.createDataFrame([(c,) for c in cells], "total_usage_daily string")
    got = V.coerce(df).select("total_usage_daily", "total_usage_daily__missing",
                              "total_usage_daily__failed").collect()
    assert [r[0] for r in got] == [1.0, 2.5, None, None, None, None, None, None, None, None, 0.5, 10.0, None]
    assert [r[2] for r in got] == [False, False, False, False, False, False, True, True, True, True,
                                   False, False, False]


def test_cleaning_hand_derived(spark):
    rows = [("10", "70", "-0.1", "1.5", "10", "15", "3"), ("20", "70", "1.2", "2.5", "30", "5", None),
            (None, "70", None, "3.5", None, "25", "-2"), ("abc", "70", "0.5", None, "20", "20", "8")]
    cols = ["total_usage_daily", "total_usage_weekly", "late_night_ratio", "search_freq",
            "session_length_max", "session_length_mean", "avg_tab_cnt"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    for c in ["sns_ent_ratio", "bounce_ratio", "repeat_site_ratio"]:
        df = df.withColumn(c, F.col("late_night_ratio"))
    df = df.withColumn("user_id", F.lit("u")).withColumn("period_start", F.lit("p"))
    coerced = V.coerce(df)
    model, scaled = PP.fit_preprocessor(coerced)
    clean = PP.clean(coerced, PP.batch_medians(coerced), keep=["row_pos"]).orderBy("row_pos").collect()
    assert [r.total_usage_daily for r in clean] == [10, 20, 15, 15]
    assert [r.search_freq for r in clean] == [2, 2, 4, 2]
    assert [r.late_night_ratio for r in clean] == [0, 1, 0, 0.5]
    assert [(r.session_length_max, r.session_length_mean) for r in clean] == \
        [(15, 10), (30, 5), (25, 20), (20, 20)]
    assert [r.avg_tab_cnt for r in clean] == [0, 0, 0, 0]
    z = [r.total_usage_daily for r in scaled.orderBy("row_pos").collect()]
    assert z == pytest.approx([-1.414214, 1.414214, 0, 0], abs=1e-6)
    assert {r.total_usage_weekly for r in scaled.collect()} == {0.0}


def test_preprocessor_round_trip(spark, tmp_path):
    p = PP.Preprocessor({"search_freq": 2.0}, {"total_usage_daily": 1.0}, {"total_usage_daily": 2.0})
    p.save(spark, str(tmp_path / "pre"))
    assert PP.Preprocessor.load(spark, str(tmp_path / "pre")) == p


def test_unfitted_preprocessor_raises(spark):
    with pytest.raises(RuntimeError):
        PP.Preprocessor().transform(V.coerce(golden_sheet(spark)))


@pytest.mark.parametrize("job,sql", [
    (PF.coerce_feature_numbers, PF.COERCE_FEATURE_NUMBERS_SQL),
    (PF.ratio_bound_failures, PF.RATIO_BOUND_FAILURES_SQL),
    (PF.negative_value_failures, PF.NEGATIVE_VALUE_FAILURES_SQL),
    (PF.integer_failures, PF.INTEGER_FAILURES_SQL),
    (PF.max_mean_failures, PF.MAX_MEAN_FAILURES_SQL),
    (PF.zero_usage_failures, PF.ZERO_USAGE_FAILURES_SQL),
    (PF.weekly_daily_warnings, PF.WEEKLY_DAILY_WARNINGS_SQL),
    (PF.impute_median, PF.IMPUTE_MEDIAN_SQL),
    (PF.impute_search_freq, PF.IMPUTE_SEARCH_FREQ_SQL),
    (PF.clip_ratios, PF.CLIP_RATIOS_SQL),
    (PF.repair_session_order, PF.REPAIR_SESSION_ORDER_SQL),
])
def test_sheet_jobs_match_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sf001, sql)
    assert ok, msg


def test_failure_log_sequence_is_dense_and_ordered(spark, sf001):
    log = PF.validation_failures(spark, sf001).orderBy("seq").collect()
    assert [r.seq for r in log] == list(range(1, len(log) + 1))


def test_strict_validation_raises(spark, tmp_path):
    with pytest.raises(ValueError):
        PF.validate_sheet(spark, golden_sheet(spark), str(tmp_path / "v"), strict=True)


def test_approx_median_rank_bound(spark, sf001):
    coerced = V.coerce(spark.read.parquet(f"{sf001}/feature_sheet.parquet"))
    for r in PP.approx_medians(coerced, PP.MEDIAN_FEATURES).collect():
        vals = sorted(x[0] for x in coerced.select(r.column).dropna().collect())
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.fill]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)


def test_feature_csv_is_read_by_header_name(spark, tmp_path):
    features = ",".join(V.FEATURES)
    text = '" a, ""b""\\\n\u00e9 "'
    (tmp_path / "a.csv").write_text(f"user_id,{features},depression_label,site\n"
                                    f"{text},1,2,0.5,x,,6,7,8,9,0.1, 1 ,s\n")
    (tmp_path / "b.csv").write_text(f"more,{','.join(reversed(V.FEATURES))},user_id\n"
                                    "z,10,9,8,7,6,5,4,3,2,1,\n")
    first, second = PF.load_feature_csv(spark, str(tmp_path)).orderBy(F.desc("user_id")).collect()
    if first.user_id == "":
        first, second = second, first
    assert first.user_id == ' a, "b"\\\n\u00e9 ' and first.depression_label == 1 and first.site == "s"
    assert [first[c] for c in V.FEATURES] == [1, 2, 0.5, None, None, 6, 7, 8, 9, 0.1]
    assert second.user_id == "" and [second[c] for c in V.FEATURES] == list(range(1, 11))
    (tmp_path / "c.csv").write_text("user_id,search_freq\nu,1\n")
    with pytest.raises(ValueError, match="bounce_ratio"):
        PF.load_feature_csv(spark, str(tmp_path))
