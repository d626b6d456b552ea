"""Read the project's Parquet tables from a folder.

Each table lives at ``<folder>/<name>.parquet``.  Schemas are declared so a
malformed file fails fast instead of silently changing column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEWS_SCHEMA = (
    "review_id BIGINT, reviewText STRING, overall INT, reviewerID STRING, asin STRING, "
    "unixReviewTime BIGINT, reviewTime STRING, reviewerName STRING, summary STRING, helpful STRING"
)

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "lexicon": "term STRING, polarity DOUBLE, subjectivity DOUBLE, intensity DOUBLE, kind STRING",
    "encoder_pieces": "piece STRING, vector ARRAY<DOUBLE>",
    "encoder_weights": "name STRING, n_cols INT, weights ARRAY<DOUBLE>",
    "request_log": (
        "event_id BIGINT, ts TIMESTAMP, logged_at TIMESTAMP, request_id STRING, method STRING, "
        "endpoint STRING, status INT, duration_sec DOUBLE, error_type STRING, model_name STRING, n_texts INT"
    ),
    "prediction_log": (
        "pred_id BIGINT, event_id BIGINT, ts TIMESTAMP, model_name STRING, position INT, "
        "label INT, probs ARRAY<DOUBLE>"
    ),
    "scoring_requests": "req_id BIGINT, received_at TIMESTAMP, endpoint STRING, body STRING",
    "eval_predictions": (
        "eval_id BIGINT, version_id BIGINT, review_id BIGINT, split STRING, label INT, "
        "prediction INT, probs ARRAY<DOUBLE>"
    ),
    "model_versions": (
        "version_id BIGINT, model_name STRING, model_kind STRING, dag_id STRING, "
        "execution_date TIMESTAMP, registered_at TIMESTAMP, val_macro_f1 DOUBLE, "
        "test_macro_f1 DOUBLE, test_accuracy DOUBLE, stage STRING, params STRING"
    ),
    "trials": (
        "trial_id BIGINT, study STRING, model_kind STRING, number INT, state STRING, value DOUBLE, "
        "params MAP<STRING,STRING>, started_at TIMESTAMP, finished_at TIMESTAMP"
    ),
    "task_runs": (
        "log_id BIGINT, dag_id STRING, task_id STRING, execution_date TIMESTAMP, "
        "duration_sec DECIMAL(10,2), status STRING, logged_at TIMESTAMP"
    ),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """A pattern that matches this table alone; a stream accepts a single file only by pattern."""
    return os.path.join(folder, f"[{name[0]}]{name[1:]}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (unknown tables as stored)."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``.

    For tables whose repeated keys are promised to be identical copies
    (re-exported lines, re-delivered events) any survivor is the same row.
    """
    return df.dropDuplicates([key])


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The review table with re-exported lines removed (one row per review_id)."""
    return distinct_by_key(read_table(spark, folder, "reviews"), "review_id")


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the first column when it is an unnamed index ('', '_c0' or 'Unnamed...')."""
    if not df.columns:
        return df
    first = df.columns[0]
    if first in ("", "_c0") or first.startswith("Unnamed"):
        return df.drop(first)
    return df
