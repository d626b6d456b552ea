"""Training, tuning and evaluation jobs for the rating classifiers.

Rows are the valid reviews with their split (train / val / test).  The design
matrix (TF-IDF text block and standardised numeric block) and the model are
always fitted on the fitting rows only, so validation and test rows never
change the fitted state.
"""

from __future__ import annotations

import json
import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratewise.operators import evaluate as Ev
from ratewise.operators import features as Fe
from ratewise.operators import models as M
from ratewise.operators.entities import baseline_stats
from ratewise.operators.materialize import keep
from ratewise.operators.reviews import DRIFT_FEATURES
from ratewise.operators.sampling import stratified_folds
from ratewise.plans.common import reported
from ratewise.plans.text import ENGLISH_STOP_WORDS
from ratewise.plans.vectors import model_rows
from ratewise.session import scratch_path
from ratewise.sources.bundle import Bundle, save_bundle

PARAMS_TYPE = "map<string,string>"
log = logging.getLogger(__name__)


def _classes(rows: DataFrame) -> list[int]:
    """Ascending labels of the fitting rows (a handful of ratings)."""
    return sorted(r[0] for r in rows.select("overall").distinct().collect())


def _design_params(params: dict) -> dict:
    p = {**M.DESIGN_DEFAULTS, **(params or {})}
    return {"size": int(p["max_features"]), "text_weight": float(p["text_weight"]),
            "numeric_weight": float(p["numeric_weight"])}


def fit_on(rows: DataFrame, fit_filter, kind: str, params: dict | None = None,
           stop_words=ENGLISH_STOP_WORDS, seed: int = M.SEED):
    """Fit design and model on ``rows.filter(fit_filter)``; returns (state, model, classes)."""
    params = params or {}
    fit_rows = rows.filter(fit_filter)
    state = Fe.fit_design(fit_rows, stop_words, **_design_params(params))
    classes = _classes(fit_rows)
    train = M.in_fixed_order(Fe.design_vectors(fit_rows, state).select("review_id", "overall", "features"))
    model = M.fit(kind, params, train, classes, len(state.names), seed)
    return state, model, classes


def predict_rows(rows: DataFrame, kind: str, state, model, classes, keep_cols=("review_id",)) -> DataFrame:
    return M.predict(kind, model, Fe.design_vectors(rows, state), classes, list(keep_cols))


def fit_and_predict(spark: SparkSession, folder: str, kind: str, params: dict | None = None) -> DataFrame:
    """Fit on train rows and predict test rows: (review_id, prediction, probs)."""
    rows = model_rows(spark, folder)
    state, model, classes = fit_on(rows, F.col("split") == "train", kind, params)
    pred = predict_rows(rows.filter(F.col("split") == "test"), kind, state, model, classes)
    return pred.select("review_id", "prediction", "probs")


def fit_logreg_job(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic regression fitted on train rows; test predictions and probabilities."""
    return fit_and_predict(spark, folder, "logreg")


def fit_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest fitted on train rows; test predictions and probabilities."""
    return fit_and_predict(spark, folder, "random_forest")


def fit_boosted_job(spark: SparkSession, folder: str) -> DataFrame:
    """One boosted-tree ensemble per rating against the rest; test predictions and probabilities."""
    return fit_and_predict(spark, folder, "hist_gb")


def fit_mlp_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-hidden-layer perceptron fitted on train rows; test predictions and probabilities."""
    return fit_and_predict(spark, folder, "mlp")


def holdout_macro_f1(rows: DataFrame, kind: str, params: dict | None = None) -> float:
    """Fit on train rows, macro-F1 on val rows."""
    state, model, classes = fit_on(rows, F.col("split") == "train", kind, params)
    val = rows.filter(F.col("split") == "val")
    pred = predict_rows(val, kind, state, model, classes, ("review_id", "overall"))
    m = Ev.classification_metrics(pred.withColumnRenamed("overall", "label"), [])
    row = m.first()
    return float(row["macro_f1"]) if row else 0.0


def _params_map(params: dict) -> dict:
    return {k: json.dumps(v) if isinstance(v, (bool, list, dict)) else str(v) for k, v in sorted(params.items())}


def holdout_score_job(spark: SparkSession, folder: str, kinds=M.KINDS) -> DataFrame:
    """Validation macro-F1 of default configurations fitted on the train rows."""
    rows = model_rows(spark, folder)
    out = []
    for kind in kinds:
        params = {**M.DEFAULT_PARAMS[kind], **M.DESIGN_DEFAULTS}
        out.append((kind, _params_map(params), holdout_macro_f1(rows, kind, params)))
    return spark.createDataFrame(out, f"model_kind string, params {PARAMS_TYPE}, macro_f1 double")


def cross_validate_job(spark: SparkSession, folder: str, kind: str = "logreg", k: int = 5) -> DataFrame:
    """Macro-F1 per fold with everything refitted outside the fold, plus the mean (fold null)."""
    rows = model_rows(spark, folder)
    folds = stratified_folds(rows.filter(F.col("split") == "train").select("review_id", "overall"), k)
    rows = keep(rows.filter(F.col("split") == "train").join(folds.select("review_id", "fold"), "review_id"))
    params = {**M.DEFAULT_PARAMS[kind], **M.DESIGN_DEFAULTS}
    scores = []
    for f in range(k):
        state, model, classes = fit_on(rows, F.col("fold") != f, kind, params)
        pred = predict_rows(rows.filter(F.col("fold") == f), kind, state, model, classes, ("review_id", "overall"))
        m = Ev.classification_metrics(pred.withColumnRenamed("overall", "label"), []).first()
        scores.append((kind, f, float(m["macro_f1"]) if m else 0.0))
    scores.append((kind, None, sum(s[2] for s in scores) / k))
    return spark.createDataFrame(scores, "model_kind string, fold int, macro_f1 double")


def search_params(spark: SparkSession, rows: DataFrame, kinds=("logreg", "random_forest", "mlp"),
                  trials: int = 3, time_limit_s: float = 2400.0, study_prefix: str = "rating",
                  trials_path: str | None = None, seed: int = M.SEED) -> DataFrame:
    """Random search per kind within a trial budget and time limit; value = holdout macro-F1.

    With ``trials_path`` every trial is appended there as it ends.  A rerun
    counts those trials towards its budget, runs only the missing ones and
    returns both.
    """
    ddl = (f"study string, model_kind string, number int, params {PARAMS_TYPE}, value double, "
           "state string")
    studies = {kind: f"{study_prefix}-{kind}" for kind in kinds}
    out = []
    if trials_path:
        spark.createDataFrame([], ddl).write.mode("append").parquet(trials_path)  # so that a first run finds a table
        recorded = (spark.read.schema(ddl).parquet(trials_path)
                    .filter(F.col("study").isin(*studies.values()) & (F.col("number") < trials)))
        out = [tuple(r) for r in recorded.collect()]  # at most ``trials`` for each kind
    done = {(study, number) for study, _, number, *_ in out}
    for kind, study in studies.items():
        start = time.time()
        for number in range(trials):
            if (study, number) in done:
                continue
            if time.time() - start > time_limit_s:
                break
            params = M.sample_params(kind, number, seed)
            try:
                value, state = holdout_macro_f1(rows, kind, params), "COMPLETE"
            except Exception:
                log.exception("trial %d of %s failed", number, study)
                value, state = None, "FAIL"
            out.append((study, kind, number, _params_map(params), value, state))
            if trials_path:
                spark.createDataFrame(out[-1:], ddl).coalesce(1).write.mode("append").parquet(trials_path)
    return spark.createDataFrame(out, ddl)


def search_params_job(spark: SparkSession, folder: str, trials_path: str | None = None) -> DataFrame:
    """Random parameter search per model kind, scored by validation macro-F1.

    Trials are kept in a table at ``trials_path``; a search that names the same table goes on where the last one ended.
    """
    res = search_params(spark, model_rows(spark, folder), trials_path=trials_path or scratch_path(spark, "trials"))
    return res.select("model_kind", "number", "params", "value", "state")


def refit_and_test(rows: DataFrame, kind: str, params: dict | None = None):
    """Fit on train + val, predict test; returns (state, model, classes, predictions)."""
    state, model, classes = fit_on(rows, F.col("split").isin("train", "val"), kind, params)
    pred = predict_rows(rows.filter(F.col("split") == "test"), kind, state, model, classes,
                        ("review_id", "overall"))
    return state, model, classes, pred.withColumnRenamed("overall", "label")


def refit_best_job(spark: SparkSession, folder: str, kind: str = "logreg", params: dict | None = None,
                   root: str | None = None) -> DataFrame:
    """Refit on train plus validation rows, evaluate once on the test rows, and save the model as a bundle below ``root``."""
    rows, params = model_rows(spark, folder), params or {**M.DEFAULT_PARAMS[kind], **M.DESIGN_DEFAULTS}
    state, model, classes, pred = refit_and_test(rows, kind, params)
    m = keep(Ev.classification_metrics(pred, []))
    sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    metrics = {f"test_{name}": m.first()[name] for name in ("accuracy", "macro_f1", "weighted_f1")}
    baseline = baseline_stats(rows.filter(F.col("split").isin("train", "val")), DRIFT_FEATURES)
    save_bundle(spark, root or scratch_path(spark, "bundles"),
                Bundle(kind, params, classes, state, model, metrics, sizes, baseline=baseline))
    return m.select(F.lit(kind).alias("model_kind"), F.col("n").alias("n_test"), "accuracy", "macro_f1",
                    "weighted_f1")


def feature_importances_job(spark: SparkSession, folder: str, kind: str = "logreg", k: int = 50,
                            out: str | None = None) -> DataFrame:
    """Top 50 design features by mean absolute coefficient (or tree importance), also written to ``out`` as JSON."""
    rows = model_rows(spark, folder)
    state, model, _ = fit_on(rows, F.col("split") == "train", kind)
    imp = M.importances(kind, model, state.names)
    df = spark.createDataFrame([(i, n, v) for i, (n, v) in enumerate(imp)],
                               "position int, feature string, importance double")
    top = df.orderBy(F.desc("importance"), F.asc("position")).limit(k)
    w = Window.orderBy(F.desc("importance"), F.asc("position"))
    return reported(top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance"), "importances", out)
