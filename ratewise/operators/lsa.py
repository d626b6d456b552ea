"""Latent semantic analysis of TF-IDF vectors (uncentred truncated SVD).

The right singular vectors are the eigenvectors of the terms' Gram matrix.  Tasks
add up their rows' part of it in one pass, and Spark sums those; its size follows
the vocabulary, never the rows.  Each direction's sign is fixed so its
largest-magnitude loading is positive.  A review is projected inside its row:
the directions go to every task, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F


#: Tasks that each hold a Gram matrix, and rows whose term pairs are formed at once.
GRAM_TASKS, GRAM_ROWS = 24, 1000


def gram_matrix(vectors: DataFrame, col: str) -> np.ndarray:
    """The upper half of X'X for the rows X of a column of sparse vectors."""
    size = vectors.select(F.unwrap_udt(col)["size"]).first()[0]

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for whole in batches:
            for batch in (whole.slice(at, GRAM_ROWS) for at in range(0, whole.num_rows, GRAM_ROWS)):
                terms, weights = batch.columns
                sizes, terms, weights = np.diff(np.asarray(terms.offsets)), np.asarray(terms.flatten()), np.asarray(weights.flatten())
                entries = np.arange(len(terms))
                rest = np.repeat(np.cumsum(sizes), sizes) - entries  # each entry meets itself and the later ones of its row
                left = np.repeat(entries, rest)
                right = np.arange(len(left)) - np.repeat(np.cumsum(rest) - rest, rest) + left
                np.add.at(gram.reshape(-1), terms[left].astype(np.int64) * size + terms[right], weights[left] * weights[right])
        for row in np.flatnonzero(gram.any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([gram[row, row:]])], names=["row", "products"])

    def total(parts: pa.Table) -> pa.Table:
        products = sum(np.asarray(x.values) for x in parts["products"])
        return pa.table({"row": parts["row"].slice(0, 1), "products": pa.array([products])})

    sparse, result = F.unwrap_udt(col), "row int, products array<double>"
    parts = vectors.select(sparse["indices"].alias("terms"), sparse["values"].alias("weights")).coalesce(GRAM_TASKS).mapInArrow(part, result)
    gram = np.zeros((size, size))
    for batch in parts.groupBy("row").applyInArrow(total, result).toArrow().to_batches():
        for row, products in zip(batch["row"].to_pylist(), batch["products"]):
            gram[row, row:] = np.asarray(products.values)
    return gram


def fit_directions(spark: SparkSession, train_vectors: DataFrame, col: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(V as terms x k array, singular values) of the training matrix, signs fixed; fewer than ``k`` if its rank is lower."""
    values, v = np.linalg.eigh(gram_matrix(train_vectors, col), UPLO="U")
    values, v = values[::-1][:k], v[:, ::-1][:, :k].copy()
    found = values > values[0] * len(v) * np.finfo(float).eps
    values, v = values[found], v[:, found]
    for c in range(v.shape[1]):
        j = int(np.argmax(np.abs(v[:, c])))
        if v[j, c] < 0:
            v[:, c] = -v[:, c]
    return v, np.sqrt(values)


def directions_table(spark: SparkSession, v: np.ndarray, terms: list[str]) -> DataFrame:
    """(term_index, term, component, loading) for the non-zero loadings."""
    rows = [(int(i), terms[i], int(c), float(v[i, c])) for i, c in zip(*np.nonzero(v))]
    return spark.createDataFrame(rows, "term_index int, term string, component int, loading double")


def project(rows: DataFrame, col: str, v: np.ndarray, key: str = "review_id") -> DataFrame:
    """(key, component, value) for every component: the vector in ``col`` times the directions, inside its row."""
    shared = rows.sparkSession.sparkContext.broadcast(v)

    @F.arrow_udf("array<double>")
    def dot(terms: pa.Array, weights: pa.Array) -> pa.Array:
        sizes = np.diff(np.asarray(terms.offsets))
        out, row = np.zeros((len(terms), shared.value.shape[1])), np.repeat(np.arange(len(sizes)), sizes)
        parts = shared.value[np.asarray(terms.flatten())] * np.asarray(weights.flatten())[:, None]
        filled = np.flatnonzero(sizes)
        if len(filled):
            out[filled] = np.add.reduceat(parts, np.searchsorted(row, filled), axis=0)
        ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))

    sparse = F.unwrap_udt(col)
    return rows.select(key, F.posexplode(dot(sparse["indices"], sparse["values"])).alias("component", "value"))


def component_names(directions: DataFrame, top: int = 3) -> DataFrame:
    """'svd_<i>[t1,t2,t3...]' from the terms with the largest |loading| (ties by term)."""
    w = Window.partitionBy("component").orderBy(F.desc(F.abs("loading")), F.asc("term"))
    top_terms = directions.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= top)
    agg = top_terms.groupBy("component").agg(F.array_sort(F.collect_list(F.struct("r", "term"))).alias("t"))
    return agg.select(F.col("component").cast("int"), F.concat(
        F.lit("svd_"), F.col("component").cast("string"), F.lit("["),
        F.concat_ws(",", F.transform("t", lambda s: s["term"])), F.lit("...]")).alias("name"))
