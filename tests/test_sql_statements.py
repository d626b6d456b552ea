"""Jobs against plain-SQL statements of the same results, evaluated by DuckDB."""

from __future__ import annotations

import os

import pytest

from ratewise.plans import evaluate as ev
from ratewise.plans import quality as qu
from ratewise.plans import sql_statements as S
from ratewise.plans import runs as ru
from ratewise.plans import service as sv
from ratewise.plans import splits as sp
from ratewise.plans import text as tx
from tests.helpers import duckdb_rows, spark_rows

TABLES = ["reviews", "eval_predictions", "request_log", "prediction_log", "task_runs", "trials",
          "model_versions"]

CASES = [
    ("clean_text", tx.clean_text_job, S.CLEAN_TEXT),
    ("text_features", tx.text_features_job, S.TEXT_FEATURES),
    ("filter_valid", tx.filter_valid_job, S.FILTER_VALID),
    ("select_model_columns", tx.select_model_columns_job, S.SELECT_MODEL_COLUMNS),
    ("random_split", sp.random_split_job, S.RANDOM_SPLIT),
    ("cap_per_class", sp.cap_per_class_job, S.CAP_PER_CLASS),
    ("stratified_split", sp.stratified_split_job, S.STRATIFIED_SPLIT),
    ("stratified_folds", sp.stratified_folds_job, S.STRATIFIED_FOLDS),
    ("union_splits", sp.union_splits_job, S.UNION_SPLITS),
    ("sample_rows", sp.sample_rows_job, S.SAMPLE_ROWS),
    ("user_stats", sp.user_stats_job, S.USER_STATS),
    ("item_stats", sp.item_stats_job, S.ITEM_STATS),
    ("attach_entity_stats", sp.attach_entity_stats_job, S.ATTACH_ENTITY_STATS),
    ("label_distribution", sp.label_distribution_job, S.LABEL_DISTRIBUTION),
    ("stage_counts", sp.stage_counts_job, S.STAGE_COUNTS),
    ("check_required", qu.check_required_job, S.CHECK_REQUIRED),
    ("check_text", qu.check_text_job, S.CHECK_TEXT),
    ("count_duplicates", qu.count_duplicates_job, S.COUNT_DUPLICATES),
    ("classification_metrics", ev.classification_metrics_job, S.CLASSIFICATION_METRICS),
    ("class_report", ev.class_report_job, S.CLASS_REPORT),
    ("confusion_matrix", ev.confusion_matrix_job, S.CONFUSION_MATRIX),
    ("misclassified", ev.misclassified_job, S.MISCLASSIFIED),
    ("request_counts", sv.request_counts_job, S.REQUEST_COUNTS),
    ("throughput", sv.throughput_job, S.THROUGHPUT),
    ("error_mix", sv.error_mix_job, S.ERROR_MIX),
    ("prediction_mix", sv.prediction_mix_job, S.PREDICTION_MIX),
    ("upsert_run_log", ru.upsert_run_log_job, S.UPSERT_RUN_LOG),
    ("task_duration_stats", ru.task_duration_stats_job, S.TASK_DURATION_STATS),
    ("select_best", ru.select_best_job, S.SELECT_BEST),
    ("top_trials", ru.top_trials_job, S.TOP_TRIALS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, name, job, sql):
    folder = os.path.join(data_root, scale)
    got = spark_rows(job(spark, folder))
    want = duckdb_rows(folder, sql, TABLES)
    assert len(got) == len(want)
    assert got == want
