import pytest
from dwellkit.plans import evaluation as PE
from tests.oracle import compare

SCHEMA = "model_version string, risk_proba double, depression_label int"


def four_scores(spark):
    rows = [("m", 0.1, 0), ("m", 0.35, 1), ("m", 0.4, 0), ("m", 0.8, 1),
            ("m", None, 1), ("m", 0.9, None), ("empty", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("job,sql", [
    (PE.pr_curve, PE.PR_CURVE_SQL), (PE.best_f1_threshold, PE.BEST_F1_THRESHOLD_SQL),
    (PE.threshold_metrics, PE.THRESHOLD_METRICS_SQL), (PE.roc_auc, PE.ROC_AUC_SQL),
    (PE.average_precision, PE.AVERAGE_PRECISION_SQL), (PE.confusion_matrix, PE.CONFUSION_MATRIX_SQL),
    (PE.calibration_report, PE.CALIBRATION_REPORT_SQL),
])
def test_evaluation_matches_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sf001, sql)
    assert ok, msg
