"""Shared starting points for the review jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.operators import reviews as R
from ratewise.operators.drift import value_counts
from ratewise.operators.entities import to_long
from ratewise.operators.materialize import keep
from ratewise.session import scratch_path
from ratewise.sources.splits import write_report
from ratewise.sources.tables import distinct_by_key, read_table


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of the export with ``clean_text``, re-exported lines included."""
    return R.valid_reviews(read_table(spark, folder, "reviews"))


def valid_columns(spark: SparkSession, folder: str, *columns) -> DataFrame:
    """``review_id`` and ``columns`` of each valid review.

    Repeated lines are identical copies, so texts are measured first and only
    the chosen columns are shuffled to drop the copies.
    """
    return distinct_by_key(valid_lines(spark, folder).select(R.ID_COL, *columns), R.ID_COL)


def read_valid_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid reviews with ``clean_text``, for jobs that return or tokenise the text."""
    return distinct_by_key(valid_lines(spark, folder), R.ID_COL)


def valid_split(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid reviews with ``clean_text`` and the ``split`` column."""
    return R.with_split(read_valid_reviews(spark, folder))


def clean_featured(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reviews with split and the text measurements and sentiment of the cleaned text, without the texts."""
    rows = R.with_clean_features(valid_lines(spark, folder), read_table(spark, folder, "lexicon"))
    return R.with_split(distinct_by_key(rows.drop(R.TEXT_COL, "clean_text", "summary"), R.ID_COL))


def drift_values(spark: SparkSession, folder: str, features=None) -> DataFrame:
    """(expected, feature, value) of every valid review; ``expected`` marks train rows."""
    rows = clean_featured(spark, folder).withColumn("expected", F.col("split") == "train")
    return to_long(rows, features or R.DRIFT_FEATURES, keep=["expected"])


def drift_sides(spark: SparkSession, folder: str, features=None) -> tuple[DataFrame, DataFrame]:
    """Counted values (feature, value, cnt) of both sides: train rows as expected, val and test as actual."""
    counts = keep(value_counts(drift_values(spark, folder, features), ["expected"]))
    return counts.filter("expected").drop("expected"), counts.filter("NOT expected").drop("expected")


def reported(report: DataFrame, name: str, out: str | None = None, fmt: str = "json") -> DataFrame:
    """``report``, after writing it to ``out``; by default to a new folder beside the checkpoints."""
    report = keep(report)
    write_report(report, out or scratch_path(report.sparkSession, name), fmt)
    return report
