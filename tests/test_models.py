"""Model fitting on the smallest tables: valid probabilities, reproducibility, save and load."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratewise.plans.models import fit_on, predict_rows
from ratewise.plans.scoring import train_bundle
from ratewise.plans.vectors import model_rows
from ratewise.sources import bundle as B
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def rows(spark, small):
    return model_rows(spark, small)


def test_logreg_probabilities_and_labels(spark, rows):
    state, model, classes = fit_on(rows, F.col("split") == "train", "logreg")
    pred = predict_rows(rows.filter(F.col("split") == "test"), "logreg", state, model, classes).collect()
    assert pred
    for r in pred:
        assert abs(sum(r["probs"]) - 1) < 1e-6 and all(0 <= p <= 1 for p in r["probs"])
        assert r["prediction"] == classes[r["probs"].index(max(r["probs"]))]


def test_fitted_state_ignores_other_splits(spark, rows):
    a = fit_on(rows, F.col("split") == "train", "logreg")
    altered = rows.withColumn("overall", F.when(F.col("split") == "train", F.col("overall")).otherwise(F.lit(1)))
    b = fit_on(altered, F.col("split") == "train", "logreg")
    assert a[0].vocabulary == b[0].vocabulary and a[0].means == b[0].means
    assert np.allclose(a[1].coefficientMatrix.toArray(), b[1].coefficientMatrix.toArray())


def test_forest_is_the_same_however_its_rows_are_stored(spark, rows):
    found = []
    for stored in (rows, rows.repartition(7, "overall")):
        state, model, classes = fit_on(stored, F.col("split") == "train", "random_forest", {"n_estimators": 20, "max_depth": 6})
        pred = predict_rows(rows.filter(F.col("split") == "test"), "random_forest", state, model, classes)
        found.append([r.probs for r in pred.orderBy("review_id").collect()])
    assert found[0] and np.allclose(*found)


def test_bundle_round_trip(spark, small, tmp_dir):
    bundle = train_bundle(spark, small)
    path = B.save_bundle(spark, tmp_dir, bundle)
    loaded = B.load_bundle(spark, path)
    rows = model_rows(spark, small).filter(F.col("split") == "test")
    before = predict_rows(rows, bundle.kind, bundle.state, bundle.model, bundle.classes)
    after = predict_rows(rows, loaded.kind, loaded.state, loaded.model, loaded.classes)
    assert spark_rows(before, 9) == spark_rows(after, 9)
    assert B.next_version(spark, tmp_dir).endswith("/v1")


def test_search_resumes_after_a_stop(spark, tmp_dir, monkeypatch):
    from ratewise.plans import models as jobs

    scored = []

    def stopped(rows, kind, params):
        if len(scored) == 1:
            raise KeyboardInterrupt
        scored.append(params)
        return 0.5

    def search():
        return jobs.search_params(spark, None, kinds=("logreg", "mlp"), trials=2, trials_path=f"{tmp_dir}/trials").collect()

    monkeypatch.setattr(jobs, "holdout_macro_f1", stopped)
    with pytest.raises(KeyboardInterrupt):
        search()
    monkeypatch.setattr(jobs, "holdout_macro_f1", lambda rows, kind, params: scored.append(params) or 0.6)
    found = {(r["model_kind"], r["number"]): r["value"] for r in search()}
    assert found == {("logreg", 0): 0.5, ("logreg", 1): 0.6, ("mlp", 0): 0.6, ("mlp", 1): 0.6}
    assert len(scored) == 4 and len(search()) == 4 and len(scored) == 4



def test_importances_are_ranked_and_written(spark, small, tmp_dir):
    from ratewise.plans.models import feature_importances_job
    for kind in ("logreg", "random_forest"):
        found = feature_importances_job(spark, small, kind, out=f"{tmp_dir}/{kind}").orderBy("rank").collect()
        values = [r.importance for r in found]
        assert [r["rank"] for r in found] == list(range(1, 51)) and values == sorted(values, reverse=True) and values[-1] >= 0
        assert spark.read.json(f"{tmp_dir}/{kind}").count() == 50


def test_refit_is_saved_with_its_baseline(spark, small, tmp_dir):
    from ratewise.plans.models import refit_best_job
    row = refit_best_job(spark, small, root=tmp_dir).first()
    bundle = B.load_bundle(spark, f"{tmp_dir}/v0")
    assert bundle.metrics["test_macro_f1"] == pytest.approx(row["macro_f1"]) and bundle.baseline.count() == 5


def test_fitting_leaves_no_copy_of_its_rows(spark, rows):
    """Folds and trials fit one model after another, so what each leaves behind would add up."""
    from pathlib import Path
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def left() -> tuple[int, int]:
        return sum(p.is_file() for p in folder.rglob("*")), spark.sparkContext._jsc.getPersistentRDDs().size()

    before = left()
    fit_on(rows, F.col("split") == "train", "logreg", {"max_iter": 3})
    assert left() == before
