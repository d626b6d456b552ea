"""A text quality classifier: averaged word and subword vectors with a softmax, trained by stochastic gradient descent.

Features of a text are its words, how far back each word occurred last (up to
three words) and all runs of three to five bytes that do not span words, hashed
to rows of one table of vectors.  A text is the mean of
its features' vectors, and a linear layer with a softmax gives the classes.
Once trained, a feature's vector only ever acts through its product with that
layer, so scoring keeps one number for each feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ratewise.llm.inputs import text_buffer
from ratewise.llm.words import hash_words, mix

BITS, DIMENSIONS = 18, 8
#: Labelled texts of each class to learn from.
SAMPLE = 1500
SLICE_BYTES, SLICE_ROWS = 1 << 19, 1000


def subword_slots(data: np.ndarray, size: int) -> np.ndarray:
    """The table row of each run of ``size`` bytes in which only the ends may be white space; -1 for other runs."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int32)
    code, inside = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(size):
        byte = data[k:k + n]
        code = code << np.uint64(8) | byte
        if 0 < k < size - 1:
            inside &= byte > 32
    slots = (code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size) >> np.uint64(64 - BITS)).astype(np.int32)
    slots[~inside] = -1
    return slots


def text_slots(texts: pa.Array):
    """Yields (table rows, offset of each text's rows) for every kind of feature, slice by slice of the texts."""
    words, word_offsets = hash_words(texts)
    yield (mix(words, 7) >> np.uint64(64 - BITS)).astype(np.int32), word_offsets
    echo = np.zeros(len(words), np.uint64)
    for back in (3, 2, 1):
        echo[back:][words[back:] == words[:-back]] = back
    yield (mix(echo, 8) >> np.uint64(64 - BITS)).astype(np.int32), word_offsets
    data, offsets = text_buffer(texts)
    for begin in range(int(offsets[0]), int(offsets[-1]), SLICE_BYTES):
        end = min(begin + SLICE_BYTES, int(offsets[-1]))
        cuts = np.clip(offsets, begin, end) - begin
        for size in (3, 4, 5):
            slots = subword_slots(data[begin:end + size - 1], size)
            for cut in cuts[1:-1]:  # no run from one text into the next
                slots[max(cut - size + 1, 0):cut] = -1
            tail = int(offsets[-1]) - begin
            slots = slots[:max(min(len(slots), tail - size + 1), 0)]
            yield slots, np.minimum(cuts, len(slots))


@dataclass
class QualityModel:
    """One number for each feature, and the bias: what they add to the log-odds of the good class."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for slots, offsets in text_slots(texts):
            used = slots >= 0
            sums = np.r_[0.0, np.cumsum(np.where(used, self.weights[slots], 0), dtype=np.float64)]
            counts = np.r_[0, np.cumsum(used)]
            total += np.diff(sums[offsets])
            count += np.diff(counts[offsets])
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -40, 40)))


def fit(texts: list[str | None], labels: list[int], epochs: int = 5, rate: float = 2.0, seed: int = 1) -> QualityModel:
    """Learn vectors and the output layer by stochastic gradient descent, one text at a time."""
    rng = np.random.default_rng(seed)
    bags = []
    for text in texts:
        slots = np.concatenate([s[s >= 0] for s, _ in text_slots(pa.array([text], pa.string()))])
        rows, counts = np.unique(slots, return_counts=True)
        bags.append((rows, (counts / max(len(slots), 1)).astype(np.float32)))
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            rows, shares = bags[i]
            step = np.float32(rate * (1 - done / steps))
            mean = shares @ vectors[rows]
            odds = mean @ layer + bias
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            vectors[rows] -= step * np.outer(shares, back)
            done += 1
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that training never sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from at most ``sample`` documents of each class of ``labels`` (doc_id, quality), none of them held out.

    The sample is drawn by a hash of the id.  Without labels of both classes
    every text scores the share of good ones (0.5 without any).
    """
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality")) \
        .filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).dropDuplicates(["doc_id"])
    chosen = [usable.filter(F.col("quality") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # at most twice the sample
    rows = documents.select("doc_id", "text").join(chosen, "doc_id") \
        .select("doc_id", "quality", "text").toArrow().sort_by([("doc_id", "ascending")])
    classes = rows["quality"].to_pylist()
    if len(set(classes)) < 2:
        share = (sum(classes) + 1) / (len(classes) + 2)
        return QualityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    return fit(rows["text"].to_pylist(), classes)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that ``text`` is good; empty and null texts get the model's bias."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(texts.slice(begin, SLICE_ROWS)) for begin in range(0, len(texts), SLICE_ROWS)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """One row per row of ``documents``: held_out, score, and whether the score reaches ``threshold``."""
    model = fit_quality(documents, labels, sample)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
