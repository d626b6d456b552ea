"""Cross-entropy difference: does a document read more like chosen text than like the rest of the corpus?

Two word-bigram models, one of the target and one of the background, share one
vocabulary with room for every word of the corpus, and one smoothing.  The
background's counts are scaled to the target's size, so that the models match.
Each document is scored without its own counts.

Every word and every pair of words keeps a count of its own, so the models grow
with the corpus and no task holds one whole.  The documents lie in parts of
bounded size, each of target or of background.  A part sends its counts to
buckets of hashes and gets back, in the same order, what the other parts add.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.inputs import bounded_broadcast
from ratewise.llm.words import hash_words, mix

#: Text of a part; a longer document makes its part longer.
PART_BYTES = 8 << 20
#: Weight of the bigram's own frequency against the word's.
PAIR_WEIGHT = 0.6


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, is_target) to the words on either side, once per batch."""
    for batch in batches:
        sizes, target = np.diff(hash_words(batch.column(0))[1]), batch.column(1).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_pydict({"target": [int(sizes[target].sum())], "background": [int(sizes[~target].sum())]})


def count_terms(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(different hashes in order, their counts, place among them of all words and then all pairs, words of each text).

    Pairs are a word with the one before it; a text's first word follows a start mark.
    """
    words, offsets = hash_words(texts.combine_chunks())
    before = np.r_[np.uint64(0), words[:-1]] if len(words) else words
    before[offsets[:-1][np.diff(offsets) > 0]] = 0
    hashes, places, counts = np.unique(np.r_[words, mix(before * np.uint64(3) + words)], return_inverse=True, return_counts=True)
    return hashes, counts, places, np.diff(offsets)


def add_others(bucket: pa.Table) -> pa.Table:
    """Each part's counts in one bucket to what the other parts count for the same terms, on either side."""
    hashes, counts = (bucket[name].combine_chunks() for name in ("hashes", "counts"))
    offsets = hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
    own = counts.flatten().to_numpy()
    target = np.repeat(bucket["is_target"].to_numpy(), np.diff(offsets))
    _, places = np.unique(hashes.flatten().to_numpy(), return_inverse=True)
    added = {}
    for name, mine in (("target", own * target), ("background", own * ~target)):
        others = np.bincount(places, mine)[places].astype(np.int64) - mine
        added[name] = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(others, pa.int64()))
    return pa.table({"part": bucket["part"], "is_target": bucket["is_target"], "bucket": bucket["bucket"], **added})


def text_losses(counts: np.ndarray, sizes: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """Mean loss per word of each text under both models.

    ``counts`` has a row for each model and a column for each word, then each pair, of the texts.
    """
    n, first = int(sizes.sum()), (np.cumsum(sizes) - sizes)[sizes > 0]
    out = np.zeros((2, len(sizes)))
    for side in (0, 1):
        left = counts[side] * (totals[0] / totals[1] if side and all(totals) else 1.0)
        word, pair = left[:n], left[n:]
        context = np.r_[0.0, word[:-1]] if n else word
        context[first] = 0
        alone = (word + 0.5) / (totals[0] + 0.5 * sum(totals))
        loss = -np.log(PAIR_WEIGHT * np.minimum(pair / np.maximum(context, 1), 1) + (1 - PAIR_WEIGHT) * alone)
        out[side] = np.bincount(np.repeat(np.arange(len(sizes)), sizes), loss, len(sizes)) / np.maximum(sizes, 1)
    return out


def score_by_target(documents: DataFrame, target: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per row of ``documents``: words, loss per word under both models, and ``score``, the difference.

    ``target`` holds the doc_id of the chosen documents.  Below 0 a document
    reads more like them than like the rest.  A text without words scores 0.
    """
    chosen = target.select("doc_id").distinct().withColumn("is_target", F.lit(True))
    marked = documents.select("doc_id", "text").join(bounded_broadcast(chosen), "doc_id", "left") \
        .select("doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    totals = tuple(n or 0 for n in marked.select("text", "is_target").mapInArrow(count_words, "target bigint, background bigint")
                   .agg(F.sum("target"), F.sum("background")).first())
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 2
    target_parts = max(1, round(parts * totals[0] / max(sum(totals), 1)))
    part = F.pmod(F.xxhash64("doc_id", "text"), F.when(F.col("is_target"), target_parts).otherwise(max(1, parts - target_parts)))
    dealt = marked.select(part.alias("part"), "is_target", "doc_id", "text")

    def count(docs: pa.Table) -> pa.Table:
        hashes, counts, _, _ = count_terms(docs["text"])
        bucket = (hashes // np.uint64(2**64 // parts + 1)).astype(np.int64)
        begins = np.flatnonzero(np.diff(bucket, prepend=-1))
        offsets = pa.array(np.r_[begins, len(bucket)], pa.int32())
        return pa.table({"part": docs["part"].take(np.zeros(len(begins), int)), "is_target": docs["is_target"].take(np.zeros(len(begins), int)),
                         "bucket": bucket[begins], "hashes": pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),
                         "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32))})

    def score(docs: pa.Table, others: pa.Table) -> pa.Table:
        _, counts, places, sizes = count_terms(docs["text"])
        owner = np.tile(np.repeat(np.arange(len(sizes)), sizes), 2)
        _, where, many = np.unique(owner * len(counts) + places, return_inverse=True, return_counts=True)
        others = others.sort_by("bucket")
        sides = np.stack([others[name].combine_chunks().flatten().to_numpy()[places] for name in ("target", "background")]) \
            if len(places) else np.zeros((2, 0))
        sides[0 if docs["is_target"][0].as_py() else 1] += counts[places] - many[where]
        near, far = text_losses(sides, sizes, totals)
        return pa.table({"doc_id": docs["doc_id"], "n_words": sizes.astype(np.int64), "target_loss": near,
                         "background_loss": far, "score": near - far})

    key = ["part", "is_target"]
    others = dealt.groupBy(*key).applyInArrow(count, "part bigint, is_target boolean, bucket bigint, hashes array<bigint>, counts array<int>") \
        .groupBy("bucket").applyInArrow(add_others, "part bigint, is_target boolean, bucket bigint, target array<bigint>, background array<bigint>")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(
        score, f"doc_id {kind}, n_words bigint, target_loss double, background_loss double, score double")
