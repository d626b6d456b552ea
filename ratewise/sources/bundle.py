"""Versioned model bundles: the fitted model plus everything needed to score and monitor.

A bundle folder holds
  * ``model/``     the classifier (``save`` / ``load``),
  * ``meta/``      one JSON row: kind, parameters, classes, design state, input
                   and output schema, metrics and split sizes,
  * ``baseline/``  per-feature baseline statistics of the training rows.
Everything is written with Spark writers, so the bundle can live on any
storage the cluster reaches.  Bundles are numbered ``v<n>`` under a root.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegressionModel, MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession

from ratewise.operators.features import DesignState
from ratewise.operators.trees import TreesModel
from ratewise.sources.runlog import filesystem

MODEL_CLASSES = {
    "logreg": LogisticRegressionModel,
    "random_forest": TreesModel,
    "hist_gb": TreesModel,
    "mlp": MultilayerPerceptronClassificationModel,
}

INPUT_SCHEMA = {"text": "string", "numeric": ["text_len", "word_count", "kindle_freq", "avg_word_length",
                                               "sentiment", "user_avg_len", "user_review_count",
                                               "item_avg_len", "item_review_count"]}
OUTPUT_SCHEMA = {"label": "int", "probs": "array<double>"}


@dataclass
class Bundle:
    kind: str
    params: dict
    classes: list
    state: DesignState
    model: object
    metrics: dict
    split_sizes: dict
    path: str | None = None
    baseline: DataFrame | None = None
    input_schema: dict = field(default_factory=lambda: dict(INPUT_SCHEMA))
    output_schema: dict = field(default_factory=lambda: dict(OUTPUT_SCHEMA))


def next_version(spark: SparkSession, root: str) -> str:
    fs, p = filesystem(spark, root)
    n = 0
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                n = max(n, int(name[1:]) + 1)
    return f"{root.rstrip('/')}/v{n}"


def save_bundle(spark: SparkSession, root: str, bundle: Bundle) -> str:
    """Write ``bundle`` as the next version under ``root``; returns its path."""
    path = next_version(spark, root)
    bundle.model.save(f"{path}/model")
    meta = {"kind": bundle.kind, "params": bundle.params, "classes": bundle.classes,
            "state": bundle.state.to_dict(), "input_schema": bundle.input_schema, "output_schema": bundle.output_schema,
            "metrics": bundle.metrics, "split_sizes": bundle.split_sizes}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
        f"{path}/meta")
    if bundle.baseline is not None:
        bundle.baseline.write.mode("overwrite").parquet(f"{path}/baseline")
    bundle.path = path
    return path


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """The bundle as it was saved; ``baseline`` is null only if it was saved without one."""
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    model = MODEL_CLASSES[meta["kind"]].load(f"{path}/model")
    fs, saved = filesystem(spark, f"{path}/baseline")
    baseline = spark.read.parquet(f"{path}/baseline") if fs.exists(saved) else None
    return Bundle(meta["kind"], meta["params"], meta["classes"], DesignState(**meta["state"]), model,
                  meta["metrics"], meta["split_sizes"], path, baseline, meta["input_schema"], meta["output_schema"])
