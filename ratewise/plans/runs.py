"""Run-history and model-choice jobs: task runs, model metrics, trial selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import trials as Tr
from ratewise.sources import runlog as RL
from ratewise.plans.common import reported
from ratewise.sources.tables import read_table


def upsert_run_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The merged run table (one row per dag, task and execution date)."""
    return RL.run_table(RL.merge_run_events(None, read_table(spark, folder, "task_runs")))


def task_duration_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, outcomes and durations per DAG and task from the merged run table."""
    return RL.task_duration_stats(upsert_run_log_job(spark, folder))


def append_model_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long metric rows (validation and test) per registered model version."""
    rows = RL.model_metric_rows(read_table(spark, folder, "model_versions"))
    return rows.select("version_id", "dag_id", "execution_date", "model_name", "metric_name",
                       "metric_value", "split")


def select_best_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best tuned trial and whether it replaces the production model."""
    return Tr.select_best(read_table(spark, folder, "trials"), read_table(spark, folder, "model_versions"))


def top_trials_job(spark: SparkSession, folder: str, k: int = 20, out: str | None = None) -> DataFrame:
    """The 20 best scored trials of the winning study with their parameters, also written to ``out`` as JSON."""
    trials = read_table(spark, folder, "trials")
    return reported(Tr.top_trials(trials, Tr.best_trial(trials), k), "top-trials", out)
