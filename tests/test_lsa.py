"""Latent semantic analysis against numpy's singular value decomposition."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors

from ratewise.operators import lsa
from ratewise.plans.lsa import fit_lsa, lsa_project_job


def test_directions_and_projections_equal_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 12)) * (rng.random((60, 12)) < 0.4)
    x[7] = 0
    rows = [(i, Vectors.sparse(12, {j: float(v) for j, v in enumerate(r) if v})) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, ["review_id", "tfidf"])
    v, values = lsa.fit_directions(spark, df, "tfidf", 5)
    _, wanted, directions = np.linalg.svd(x, full_matrices=False)
    assert np.allclose(values, wanted[:5]) and np.allclose(np.abs(v), np.abs(directions[:5].T))
    assert (v[np.abs(v).argmax(axis=0), range(5)] > 0).all()
    found = np.zeros((60, 5))
    for r in lsa.project(df, "tfidf", v).collect():
        found[r.review_id, r.component] = r.value
    assert np.allclose(found, x @ v)


def test_components_are_named_by_their_largest_loadings(spark):
    v = np.array([[0.9, 0.0], [-0.3, 0.5], [0.3, -0.6], [0.1, 0.5], [0.0, 0.1]])
    names = lsa.component_names(lsa.directions_table(spark, v, list("abcde"))).collect()
    assert {r.component: r.name for r in names} == {0: "svd_0[a,b,c...]", 1: "svd_1[c,b,d...]"}


def test_job_covers_every_review_and_saves_its_directions(spark, small, tmp_dir):
    found = lsa_project_job(spark, small, k=20, out=f"{tmp_dir}/v")
    vectors, v, saved = fit_lsa(spark, small, 20, f"{tmp_dir}/again")
    assert found.count() == vectors.count() * 20
    assert spark.read.parquet(f"{tmp_dir}/v").count() == saved.count() == np.count_nonzero(v)


def test_directions_take_a_few_jobs_whatever_their_number(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 120)) * (rng.random((200, 120)) < 0.1)
    rows = [(i, Vectors.sparse(120, {j: float(v) for j, v in enumerate(r) if v})) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, ["review_id", "tfidf"])
    spark.sparkContext.setJobGroup("directions", "fit")
    try:
        _, values = lsa.fit_directions(spark, df, "tfidf", 20)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert np.allclose(values, np.linalg.svd(x, compute_uv=False)[:20])
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("directions")) <= 6
