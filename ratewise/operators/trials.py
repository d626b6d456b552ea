"""Choosing among tuning trials and the registered production model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def scored_trials(trials: DataFrame, complete_only: bool = True) -> DataFrame:
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    if complete_only:
        ok = ok & (F.col("state") == "COMPLETE")
    return trials.filter(ok)


def best_trial(trials: DataFrame) -> DataFrame:
    """The scored trial with the largest value; ties by earlier start, then smaller id (0 or 1 row)."""
    return scored_trials(trials).orderBy(F.desc("value"), F.asc("started_at"), F.asc("trial_id")).limit(1)


def incumbent(versions: DataFrame, stage: str = "Production") -> DataFrame:
    """The latest-registered model version in ``stage`` (ties by larger id); 0 or 1 row."""
    return (versions.filter(F.col("stage") == stage)
                    .orderBy(F.desc("registered_at"), F.desc("version_id")).limit(1))


def select_best(trials: DataFrame, versions: DataFrame) -> DataFrame:
    """Winner trial, the incumbent and whether the winner replaces it (one row, or none)."""
    win = best_trial(trials)
    inc = incumbent(versions)
    inc_id = inc.select("version_id").scalar()
    inc_val = inc.select("val_macro_f1").scalar()
    out = win.select("trial_id", "study", "model_kind", "value",
                     inc_id.alias("incumbent_version_id"), inc_val.alias("incumbent_value"))
    replace = (F.col("incumbent_version_id").isNull() | F.col("incumbent_value").isNull()
               | F.isnan("incumbent_value") | (F.col("value") > F.col("incumbent_value")))
    return out.withColumn("replace", replace)


def top_trials(trials: DataFrame, study: DataFrame, k: int = 20) -> DataFrame:
    """Best ``k`` scored trials (any state) of the study in ``study`` (one row with a ``study``)."""
    rows = scored_trials(trials, complete_only=False).join(study.select("study"), "study", "left_semi")
    top = rows.orderBy(F.desc("value"), F.asc("number")).limit(k)
    w = Window.orderBy(F.desc("value"), F.asc("number"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "study", "number", "value", "params")
