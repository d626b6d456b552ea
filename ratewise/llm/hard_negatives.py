"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

Both steps, finding an anchor's positives and then the negatives just below
them, look for the highest scores among some rows.  They run as threshold
joins.  An inverted index lists the rows by dimension, but leaves out the first
dimensions of a row as long as their norm is too small to lift a score to the
threshold by themselves.  A search adds up partial scores from the lists and
drops every row whose remaining norm cannot reach the threshold any more.  The
threshold falls, and the lists grow, until each window is full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.vector_tiles import TILE_VALUES, first_by_score, is_finite, matrix, one_row_per_id, search_tiles
from ratewise.operators.materialize import keep

#: Neighbouring dimensions that share a list.
STEP = 8
#: The threshold as a share of the highest score that norms allow: by what it falls, and where it gives way to reading all rows.
FALL, LEAST = 0.65, 0.05
#: Share of the rows below which their full scores are cheaper than further lists.
FEW = 0.02


class NormBoundIndex:
    """Rows by dimension, complete for scores of at least ``bound`` times a query's norm; all values are whole numbers."""

    def __init__(self, vectors: np.ndarray, bound: float):
        self.dimensions = np.argsort((vectors ** 2).sum(axis=0), kind="stable")  # weak ones first, to leave out many
        self.starts = np.arange(0, vectors.shape[1], STEP)
        norms = self.norms_before(vectors[:, self.dimensions])
        left_out = (norms[:, 1:] < bound).sum(axis=1)
        self.rows = np.argsort(left_out, kind="stable")
        self.vectors, self.norms, self.left_out = vectors[self.rows][:, self.dimensions], norms[self.rows], left_out[self.rows]
        self.listed = np.searchsorted(self.left_out, np.arange(len(self.starts)), side="right")
        self.lists = [np.ascontiguousarray(self.vectors[:n, start:start + STEP].T) for start, n in zip(self.starts, self.listed)]

    def norms_before(self, vectors: np.ndarray) -> np.ndarray:
        """For each list and beyond the last: the norm of all dimensions before it."""
        squares = np.add.reduceat(vectors ** 2, self.starts, axis=1)
        return np.sqrt(np.cumsum(np.pad(squares, ((0, 0), (1, 0))), axis=1))

    def at_least(self, queries: np.ndarray, thresholds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query: the rows that score its threshold or more, and their scores."""
        queries = queries[:, self.dimensions]
        norms, partial = self.norms_before(queries), np.zeros((len(queries), len(self.rows)))
        possible = np.ones(partial.shape, bool)
        for i in range(len(self.starts) - 1, -1, -1):
            partial[:, :self.listed[i]] += queries[:, self.starts[i]:self.starts[i] + STEP] @ self.lists[i]
            if 2 * i <= len(self.starts):
                edges = [0, *self.listed[i:], len(self.rows)]
                for before, (begin, end) in enumerate(zip(edges, edges[1:]), i):
                    rest = np.outer(norms[:, before], self.norms[begin:end, before])
                    possible[:, begin:end] = partial[:, begin:end] + rest > thresholds[:, None] - 0.5
                if possible.mean() < FEW:
                    break
        for query, threshold, alive in zip(queries, thresholds, map(np.flatnonzero, possible)):
            scores = self.vectors[alive] @ query
            found = scores >= threshold
            yield self.rows[alive[found]], scores[found]


def search_falling(vectors: np.ndarray, queries: np.ndarray, take: Callable[[int, np.ndarray, np.ndarray, float], bool]) -> None:
    """Search with ever lower thresholds until ``take`` (query, rows, scores, threshold) is content with what it gets."""
    longest, share, todo = np.sqrt((vectors ** 2).sum(axis=1).max()), FALL, np.arange(len(queries))
    norms, batch = np.sqrt((queries ** 2).sum(axis=1)), max(TILE_VALUES // len(vectors), 1)
    while len(todo):
        bound = share * longest if share >= LEAST else 0
        index, left = NormBoundIndex(vectors, bound), []
        thresholds = bound * norms if bound else np.full(len(queries), -np.inf)
        for part in (todo[i:i + batch] for i in range(0, len(todo), batch)):
            for q, found in zip(part, index.at_least(queries[part], thresholds[part])):
                if not take(q, *found, thresholds[q]) and bound:
                    left.append(q)
        todo, share = np.array(left, int), share * FALL


def search_in_tile(columns: list[str], choose: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A search of one tile; ``choose`` (query, ids, labels, scores, threshold) gives its rows of ``columns``, and whether that is all.

    It gets the rows by falling score, ties by id.
    """
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list[tuple]] = [[] for _ in range(len(queries))]
        if len(rows) and len(queries):
            ids, labels, anchors = np.asarray(rows["vec_id"]), np.asarray(rows["label"]), queries.drop(["embedding"]).to_pylist()

            def take(q: int, near: np.ndarray, scores: np.ndarray, threshold: float) -> bool:
                order = np.lexsort((ids[near], -scores))
                near = near[order]
                found[q], full = choose(anchors[q], ids[near], labels[near], scores[order].astype(np.int64), threshold)
                return full

            search_falling(matrix(rows), matrix(queries), take)
        values = list(zip(*(row for part in found for row in part))) or [[]] * len(columns)
        return pa.table([pa.array(v, pa.int64()) for v in values], names=columns)

    return search


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """The hardest negatives of each row of ``anchors`` among ``vectors`` (both: vec_id, embedding, label).

    Components are multiplied by ``scale`` and rounded down, so scores (inner
    products) are whole numbers and ties are exact; they go to the smaller
    vec_id.  An anchor's positives are its ``positives`` best other rows of the
    same label.  For each, the ``negatives`` best rows of other labels follow
    whose score is between ``low`` and ``high`` percent of the positive's: close
    enough to be hard, far enough not to be unlabelled positives.  One row per
    anchor, positive and negative: anchor_id, positive_id, rank from 1,
    negative_id, positive_score, negative_score.  Windows with fewer rows give
    them all.  Rows with a null id, label or vector, or with null or non-finite
    components, take no part; rows that repeat an id count once.  Scores are
    exact up to 2^53.
    """
    def clean(df: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        usable = df.filter(is_finite(F.col("embedding")) & F.col("label").isNotNull() & (F.size("embedding") > 0))
        return one_row_per_id(usable.select(F.col("vec_id").cast("bigint"), whole.alias("embedding"), "label"))

    def same_label(anchor, ids, labels, scores, threshold):
        chosen = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))[:positives]
        return [(anchor["vec_id"], int(ids[i]), int(scores[i])) for i in chosen], len(chosen) == positives

    def other_labels(anchor, ids, labels, scores, threshold):
        rows, full, other = [], True, labels != anchor["label"]
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            chosen = np.flatnonzero(other & (low * score <= 100 * scores) & (100 * scores <= high * score))[:negatives]
            full &= len(chosen) == negatives or 100 * threshold <= low * score or score < 0
            rows += [(anchor["vec_id"], positive["positive_id"], int(ids[i]), score, int(scores[i])) for i in chosen]
        return rows, full

    def found(queries: DataFrame, columns: list[str], choose: Callable) -> DataFrame:
        return search_tiles(rows, queries, search_in_tile(columns, choose), ", ".join(f"{c} bigint" for c in columns))

    rows, queries = clean(vectors), clean(anchors)
    pairs = first_by_score(found(queries, ["vec_id", "positive_id", "positive_score"], same_label),
                           ["vec_id"], "positive_id", "positive_score", positives)
    of_anchor = pairs.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = found(keep(queries.join(of_anchor, "vec_id")),
                 ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], other_labels)
    return first_by_score(hard, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
