"""Evaluation jobs over stored predictions (``risk_scores``), per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellkit.operators import evaluation as E
from dwellkit.session import read_table, run_dir
from dwellkit.sources.sinks import write_json


def _scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "risk_scores")


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall and F1 at every distinct stored score."""
    return E.pr_curve(_scores(spark, source_dir)).select(
        "model_version", "threshold", "precision", "recall", "f1")


def best_f1_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The score that maximizes F1 per version, ties to the lowest."""
    return E.best_f1_threshold(_scores(spark, source_dir))


def threshold_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 at threshold 0.5."""
    return E.threshold_metrics(_scores(spark, source_dir), 0.5)


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area under the ROC curve per version."""
    return E.roc_auc(_scores(spark, source_dir))


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average precision (pr_auc) per version."""
    return E.average_precision(_scores(spark, source_dir))


def calibration_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether stored probabilities match the observed share of positives, per version."""
    return E.calibration_report(_scores(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts at each version's best-F1 threshold."""
    return E.confusion_matrix(_scores(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support at 0.5."""
    return E.classification_report(_scores(spark, source_dir), 0.5)


def evaluate_model_versions(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Compare model versions; the metrics are written as a one-row-per-version JSON dataset."""
    path = out_path or f"{run_dir(spark, 'model_versions')}/metrics_json"
    write_json(E.evaluate_versions(_scores(spark, source_dir)), path)
    return spark.read.schema(
        "model_version string, n long, threshold double, f1 double, accuracy double, "
        "precision double, recall double, roc_auc double, pr_auc double, tn long, fp long, "
        "fn long, tp long").json(path)


_COUNTS_SQL = """
counts AS (
  SELECT model_version, risk_proba AS threshold,
         count(*) FILTER (WHERE depression_label = 1) AS pos,
         count(*) FILTER (WHERE depression_label <> 1) AS neg
  FROM risk_scores WHERE risk_proba IS NOT NULL AND depression_label IS NOT NULL
  GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model_version) AS P,
         sum(neg) OVER (PARTITION BY model_version) AS N
  FROM counts WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), curve AS (
  SELECT model_version, threshold, tp / (tp + fp) AS precision,
         CASE WHEN P > 0 THEN tp / P ELSE 1.0 END AS recall, pos, neg, tp, fp, P, N FROM cum
), curve2 AS (
  SELECT *, 2 * precision * recall / greatest(precision + recall, 1e-12) AS f1 FROM curve
)"""

PR_CURVE_SQL = f"WITH {_COUNTS_SQL} SELECT model_version, threshold, precision, recall, f1 FROM curve2"

BEST_F1_THRESHOLD_SQL = f"""WITH {_COUNTS_SQL},
best AS (SELECT model_version, arg_max(threshold, (f1, -threshold)) AS threshold, max(f1) AS f1
         FROM curve2 GROUP BY ALL)
SELECT v.model_version, coalesce(b.threshold, 0.5) AS threshold, coalesce(b.f1, 0.0) AS f1
FROM (SELECT DISTINCT model_version FROM risk_scores) v LEFT JOIN best b USING (model_version)"""

THRESHOLD_METRICS_SQL = """
WITH c AS (
  SELECT model_version,
    count(*) FILTER (WHERE depression_label = 1 AND risk_proba >= 0.5) AS tp,
    count(*) FILTER (WHERE depression_label <> 1 AND risk_proba >= 0.5) AS fp,
    count(*) FILTER (WHERE depression_label = 1 AND risk_proba < 0.5) AS fn,
    count(*) FILTER (WHERE depression_label <> 1 AND risk_proba < 0.5) AS tn
  FROM risk_scores GROUP BY ALL
)
SELECT model_version, 0.5 AS threshold,
  CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0.0 END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c"""

ROC_AUC_SQL = """
WITH u AS (SELECT * FROM risk_scores WHERE risk_proba IS NOT NULL AND depression_label IS NOT NULL),
pairs AS (
  SELECT p.model_version,
         sum(CASE WHEN p.risk_proba > n.risk_proba THEN 1.0
                  WHEN p.risk_proba = n.risk_proba THEN 0.5 ELSE 0.0 END) AS w
  FROM u p JOIN u n ON p.model_version = n.model_version
  WHERE p.depression_label = 1 AND n.depression_label <> 1 GROUP BY ALL
), t AS (SELECT model_version, count(*) FILTER (WHERE depression_label = 1) AS P,
                count(*) FILTER (WHERE depression_label <> 1) AS N FROM u GROUP BY ALL)
SELECT v.model_version, CASE WHEN t.P > 0 AND t.N > 0 THEN coalesce(pairs.w, 0) / (t.P * t.N) END AS roc_auc
FROM (SELECT DISTINCT model_version FROM risk_scores) v
LEFT JOIN t USING (model_version) LEFT JOIN pairs USING (model_version)"""

AVERAGE_PRECISION_SQL = f"""WITH {_COUNTS_SQL},
ap AS (SELECT model_version, sum(pos * precision) / max(P) AS s, max(P) AS P FROM curve2 GROUP BY ALL)
SELECT v.model_version, CASE WHEN ap.P > 0 THEN ap.s END AS pr_auc
FROM (SELECT DISTINCT model_version FROM risk_scores) v LEFT JOIN ap USING (model_version)"""

CONFUSION_MATRIX_SQL = f"""WITH {_COUNTS_SQL},
best AS (SELECT v.model_version, coalesce(arg_max(threshold, (f1, -threshold)), 0.5) AS threshold
         FROM (SELECT DISTINCT model_version FROM risk_scores) v LEFT JOIN curve2 c USING (model_version)
         GROUP BY ALL)
SELECT b.model_version, b.threshold,
  count(*) FILTER (WHERE r.depression_label <> 1 AND r.risk_proba < b.threshold) AS tn,
  count(*) FILTER (WHERE r.depression_label <> 1 AND r.risk_proba >= b.threshold) AS fp,
  count(*) FILTER (WHERE r.depression_label = 1 AND r.risk_proba < b.threshold) AS fn,
  count(*) FILTER (WHERE r.depression_label = 1 AND r.risk_proba >= b.threshold) AS tp
FROM best b LEFT JOIN risk_scores r ON r.model_version = b.model_version
  AND r.risk_proba IS NOT NULL AND r.depression_label IS NOT NULL
GROUP BY ALL"""

CALIBRATION_REPORT_SQL = """
WITH s AS (
  SELECT model_version, risk_proba AS p, depression_label AS y,
         (SELECT count(*) FROM range(1, 10) t(k) WHERE risk_proba >= k / 10.0::DOUBLE)::INT AS bin
  FROM risk_scores
  WHERE risk_proba IS NOT NULL AND NOT isnan(risk_proba) AND depression_label IS NOT NULL
), b AS (
  SELECT model_version, bin, count(*) AS n, avg(p) AS mean_proba, avg(y) AS observed_rate
  FROM s GROUP BY ALL
), v AS (
  SELECT model_version, avg((p - y) * (p - y)) AS brier FROM s GROUP BY ALL
), e AS (
  SELECT model_version, sum(n * abs(observed_rate - mean_proba)) / sum(n) AS calibration_error
  FROM b GROUP BY ALL
)
SELECT b.*, brier, calibration_error FROM b JOIN v USING (model_version) JOIN e USING (model_version)
"""
