"""Scoring jobs: train and bundle a model, score payload texts in batch.

Payload texts go through the same cleaning, measurements and design matrix as
training rows; supplied numeric values override computed ones.  Rejected
requests and texts are written to a reject table with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.functions.text import clean_text
from ratewise.operators import entities as E
from ratewise.operators import evaluate as Ev
from ratewise.operators import features as Fe
from ratewise.operators import models as M
from ratewise.operators import requests as Rq
from ratewise.operators.reviews import DRIFT_FEATURES
from ratewise.plans.models import fit_on, predict_rows, refit_and_test
from ratewise.plans.text import ENGLISH_STOP_WORDS
from ratewise.plans.vectors import model_rows
from ratewise.session import scratch_path
from ratewise.sources import bundle as B
from ratewise.sources.requests import parse_requests
from ratewise.sources.tables import read_table
from ratewise.operators.materialize import keep


def train_bundle(spark: SparkSession, folder: str, kind: str = "logreg", params: dict | None = None) -> B.Bundle:
    """Fit ``kind`` on train rows and collect what scoring and monitoring need."""
    rows = model_rows(spark, folder)
    params = params or {**M.DEFAULT_PARAMS[kind], **M.DESIGN_DEFAULTS}
    state, model, classes = fit_on(rows, F.col("split") == "train", kind, params)
    test = predict_rows(rows.filter(F.col("split") == "test"), kind, state, model, classes,
                        ("review_id", "overall")).withColumnRenamed("overall", "label")
    m = Ev.classification_metrics(test, []).first()
    metrics = {"test_accuracy": m["accuracy"], "test_macro_f1": m["macro_f1"],
               "test_weighted_f1": m["weighted_f1"]} if m else {}
    sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    return B.Bundle(kind, params, classes, state, model, metrics, sizes, baseline=training_baseline(rows, "train"))


def training_baseline(rows: DataFrame, *splits: str) -> DataFrame:
    """Statistics of the text features over the rows a model was fitted on, to judge later input by."""
    return E.baseline_stats(rows.filter(F.col("split").isin(*splits)), DRIFT_FEATURES)


def score_texts(accepted_features: DataFrame, bundle: B.Bundle, key_cols=("req_id", "position")) -> DataFrame:
    """(keys..., label, probs) for rows with ``text`` and the numeric model inputs."""
    rows = accepted_features.withColumn("clean_text", clean_text("text"))
    rows = Fe.with_terms(rows, bundle.state.stop_words or ENGLISH_STOP_WORDS)
    pred = M.predict(bundle.kind, bundle.model, Fe.design_vectors(rows, bundle.state), bundle.classes,
                     list(key_cols))
    return pred.select(*key_cols, F.col("prediction").alias("label"), "probs")


def scored_requests(spark: SparkSession, requests: DataFrame, lexicon: DataFrame, bundle: B.Bundle):
    """(predictions, rejects) for a table of raw payloads."""
    rejects = keep(Rq.reject_requests(requests))
    accepted = Rq.accepted_texts(parse_requests(requests), rejects)
    return score_texts(Rq.scoring_features(accepted, lexicon, extra=("text",)), bundle), rejects


def write_scores(predictions: DataFrame, rejects: DataFrame, out: str) -> DataFrame:
    """Write both tables below ``out``, rejects with their reasons; returns the written predictions."""
    predictions.write.mode("overwrite").parquet(f"{out.rstrip('/')}/predictions")
    rejects.write.mode("overwrite").parquet(f"{out.rstrip('/')}/rejects")
    return predictions.sparkSession.read.parquet(f"{out.rstrip('/')}/predictions")


def score_batch_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Labels and class probabilities for accepted payload texts from a model fitted here, written with the rejects to ``out``."""
    scored = scored_requests(spark, read_table(spark, folder, "scoring_requests"), read_table(spark, folder, "lexicon"),
                             train_bundle(spark, folder))
    return write_scores(*scored, out or scratch_path(spark, "score-batch"))


def score_requests(spark: SparkSession, requests: DataFrame, lexicon: DataFrame, bundle_path: str,
                   out: str) -> DataFrame:
    """Batch job: score with the saved bundle; write predictions and rejects under ``out``."""
    bundle = B.load_bundle(spark, bundle_path)
    return write_scores(*scored_requests(spark, requests, lexicon, bundle), out)


def model_bundle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save as a versioned bundle, load it back; one row describing the loaded bundle."""
    bundle = train_bundle(spark, folder)
    root = scratch_path(spark, "bundles")
    path = B.save_bundle(spark, root, bundle)
    loaded = B.load_bundle(spark, path)
    import json
    return spark.createDataFrame([(path, loaded.kind, json.dumps(loaded.params, sort_keys=True),
                                   [int(c) for c in loaded.classes], len(loaded.state.vocabulary),
                                   json.dumps(loaded.metrics, sort_keys=True),
                                   json.dumps(loaded.split_sizes, sort_keys=True))],
                                 "path string, model_kind string, params string, classes array<int>, "
                                 "vocabulary_size int, metrics string, split_sizes string")


def score_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch scoring with a saved bundle; predictions and rejects written, predictions returned."""
    bundle = train_bundle(spark, folder)
    root = scratch_path(spark, "score-requests")
    path = B.save_bundle(spark, f"{root}/bundles", bundle)
    return score_requests(spark, read_table(spark, folder, "scoring_requests"),
                          read_table(spark, folder, "lexicon"), path, f"{root}/out")


def train_best(spark: SparkSession, folder: str, root: str, kinds=("logreg", "random_forest", "mlp"),
               trials: int = 3) -> DataFrame:
    """Tune each kind, pick the best by validation macro-F1, refit on train + val,
    evaluate once on test and save the bundle under ``root``.  One summary row."""
    import json
    from ratewise.plans.models import search_params
    rows = model_rows(spark, folder)
    found = search_params(spark, rows, kinds, trials).filter(F.col("state") == "COMPLETE")
    best = found.orderBy(F.desc("value"), F.asc("model_kind"), F.asc("number")).first()
    if best is None:
        return spark.createDataFrame([], "model_kind string, params string, val_macro_f1 double, "
                                         "test_accuracy double, test_macro_f1 double, "
                                         "test_weighted_f1 double, bundle string")
    kind = best["model_kind"]
    params = {k: json.loads(v) if v in ("true", "false") else _number(v) for k, v in best["params"].items()}
    state, model, classes, pred = refit_and_test(rows, kind, params)
    m = Ev.classification_metrics(pred, []).first()
    metrics = {"val_macro_f1": best["value"], "test_accuracy": m["accuracy"], "test_macro_f1": m["macro_f1"],
               "test_weighted_f1": m["weighted_f1"]}
    sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    path = B.save_bundle(spark, root, B.Bundle(kind, params, classes, state, model, metrics, sizes,
                                                  baseline=training_baseline(rows, "train", "val")))
    return spark.createDataFrame(
        [(kind, json.dumps(params, sort_keys=True), best["value"], m["accuracy"], m["macro_f1"],
          m["weighted_f1"], path)],
        "model_kind string, params string, val_macro_f1 double, test_accuracy double, "
        "test_macro_f1 double, test_weighted_f1 double, bundle string")


def _number(v: str):
    try:
        return int(v)
    except ValueError:
        try:
            return float(v)
        except ValueError:
            return v


def train_best_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each kind, pick the best, refit on train plus validation, test once, save the bundle."""
    return train_best(spark, folder, scratch_path(spark, "train-best"))
