"""Evaluation jobs over stored model predictions, per model version and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.operators import evaluate as Ev
from ratewise.plans.common import reported
from ratewise.sources.tables import distinct_by_key, read_table

GROUP = ["version_id", "split"]


def _preds(spark, folder):
    return read_table(spark, folder, "eval_predictions")


def classification_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, macro-F1 and weighted F1 per model version and split."""
    return Ev.classification_metrics(_preds(spark, folder), GROUP)


def confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction counts per true and predicted rating, zero cells included."""
    return Ev.confusion_matrix(_preds(spark, folder), GROUP)


def class_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    return Ev.class_report(_preds(spark, folder), GROUP)


def _test_pairs(spark, folder):
    test = _preds(spark, folder).filter(F.col("split") == "test")
    return Ev.score_pairs(test, ["version_id"])


def roc_micro_job(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-averaged ROC area of each version's test probabilities."""
    return Ev.roc_auc_micro(_test_pairs(spark, folder), ["version_id"])


def pr_micro_job(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-averaged average precision of each version's test probabilities."""
    return Ev.average_precision_micro(_test_pairs(spark, folder), ["version_id"])


def misclassified_job(spark: SparkSession, folder: str, n: int = 200, out: str | None = None) -> DataFrame:
    """Up to 200 wrong test predictions per version (smallest ids) with their review text, also written to ``out`` as CSV."""
    test = _preds(spark, folder).filter(F.col("split") == "test")
    wrong = Ev.first_wrong(test, ["version_id"], "review_id", n)
    wanted = wrong.select("review_id").distinct()
    texts = read_table(spark, folder, "reviews").select("review_id", "reviewText").join(wanted, "review_id", "left_semi")
    texts = distinct_by_key(texts, "review_id")
    found = wrong.join(texts, "review_id", "left").select("version_id", "review_id", "label", "prediction", "reviewText")
    return reported(found, "misclassified", out, "csv")
