"""Latent semantic analysis jobs over the training TF-IDF matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.operators import lsa as L
from ratewise.operators import vectorize as V
from ratewise.operators.materialize import stored
from ratewise.plans.vectors import tfidf_vectors
from ratewise.session import scratch_path

DEFAULT_COMPONENTS = 100


def fit_lsa(spark: SparkSession, folder: str, k: int, out: str | None = None,
            size: int = V.TFIDF_DEFAULT_TERMS) -> tuple[DataFrame, np.ndarray, DataFrame]:
    """(review_id, tfidf) of all valid reviews, the fitted directions as a matrix, and as the table written to ``out``."""
    vectors, vocabulary = tfidf_vectors(spark, folder, size)
    vectors = stored(vectors, "tfidf")
    train = vectors.filter(F.col("split") == "train")
    v, _ = L.fit_directions(spark, train, "tfidf", max(1, min(k, train.count() - 1, len(vocabulary) - 1)))
    out = out or scratch_path(spark, "lsa-directions")
    L.directions_table(spark, v, vocabulary).write.parquet(out)
    return vectors, v, spark.read.parquet(out)


def lsa_project_job(spark: SparkSession, folder: str, k: int = DEFAULT_COMPONENTS, out: str | None = None) -> DataFrame:
    """Each valid review's TF-IDF vector projected on the leading training singular directions, which are saved to ``out``."""
    vectors, v, _ = fit_lsa(spark, folder, k, out)
    return L.project(vectors, "tfidf", v)


def component_terms_job(spark: SparkSession, folder: str, k: int = DEFAULT_COMPONENTS) -> DataFrame:
    """A name per latent component from its three largest-loading terms."""
    return L.component_names(fit_lsa(spark, folder, k)[2])
