"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order.  Each pivot has an
inverted file of the vectors that count it among their nearest, and at which
place.  Vectors whose orders agree are near each other: a query reads the files
of its own pivots, adds up Spearman's footrule distance to every vector posted
there, and compares its exact values with the closest share only.

Every tile of the table keeps an index of its own.  Its pivots are directions
of at most PIVOTS / 2 of its rows, made orthogonal, and their opposites.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.vector_tiles import first_by_score, is_finite, matrix, one_row_per_id, search_tiles

PIVOTS, POSTED = 128, 32
#: Rows compared exactly: this share of a tile and so many times the wanted neighbours besides.
SHARE, SPARE = 0.05, 15
#: Rows that agree with the query this far (1: the same order) are always compared, however many there are.
CLOSE = 0.7


class PermutationIndex:
    """The inverted files of the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, pivots: int = PIVOTS, posted: int = POSTED):
        sample = np.random.default_rng(5).permutation(len(vectors))[:pivots // 2]
        axes = np.linalg.qr(vectors[sample].T)[0].T
        self.pivots = np.concatenate([axes, -axes])
        self.posted = min(posted, len(self.pivots))
        self.vectors, self.files = vectors, np.ascontiguousarray(self.places(vectors).T)
        self.levels = np.repeat(np.arange(self.posted + 1, dtype=np.uint16)[:, None], len(vectors), axis=1)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """How early each pivot comes among the nearest of each vector: from ``posted`` for the nearest down to 1, else 0."""
        nearest = np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, :self.posted]
        places = np.zeros((len(vectors), len(self.pivots)), np.uint16)
        np.put_along_axis(places, nearest, np.arange(self.posted, 0, -1, dtype=np.uint16)[None], axis=1)
        return places

    def candidates(self, places: np.ndarray, least: int) -> np.ndarray:
        """The ``least`` rows of smallest footrule distance to a query's ``places``, with all that are as close or CLOSE.

        The distance, the sum of |a - b| over all pivots, is a constant less twice the sum of min(a, b).
        """
        agreement, common = np.zeros((2, len(self.vectors)), np.uint16)
        for pivot in np.flatnonzero(places):
            agreement += np.minimum(self.files[pivot], self.levels[places[pivot]], out=common)
        if least >= len(agreement):
            return np.arange(len(agreement))
        bound = np.partition(agreement, -least)[-least]
        return np.flatnonzero(agreement >= min(bound, CLOSE * places.sum(dtype=np.int64)))


def nearest_in_tile(k: int, share: float):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(rows) and len(queries):
            index, ids, wanted = PermutationIndex(matrix(rows)), np.asarray(rows["vec_id"]), matrix(queries)
            least = int(share * len(ids)) + SPARE * k + 1
            for query, vector, places in zip(queries["vec_id"].to_pylist(), wanted, index.places(wanted)):
                near = index.candidates(places, least)
                near = near[ids[near] != query]
                scores = (index.vectors[near] * vector).sum(axis=1)  # equal vectors get equal sums, wherever they stand
                if len(near) > k:
                    top = scores >= np.partition(scores, -k)[-k]
                    near, scores = near[top], scores[top]
                first = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(first), query), ids[near[first]], scores[first]))
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner product to each row of ``queries``.

    One row per query and neighbour: query_id, rank from 1, vec_id and score (in
    double precision), ties to the smaller vec_id.  All other rows are returned
    if there are fewer than ``k``.  A larger ``share`` finds more of the true
    neighbours and takes longer; at 1 the search is exact.  Without a part are
    null ids, and vectors that are null, zero or hold null or non-finite values;
    rows that repeat an id count once.  A row is no neighbour of its own id.
    """
    def clean(df: DataFrame) -> DataFrame:
        usable = df.select(F.col("vec_id").cast("bigint"), "embedding").filter(is_finite(F.col("embedding")))
        return one_row_per_id(usable.filter(F.exists("embedding", lambda x: x != 0)))

    found = search_tiles(clean(vectors), clean(queries), nearest_in_tile(k, share), "query_id bigint, vec_id bigint, score double")
    return first_by_score(found, ["query_id"], "vec_id", "score", k).select("query_id", "rank", "vec_id", "score")
