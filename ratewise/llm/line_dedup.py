"""Remove passages of whole lines that repeat across documents.

Texts are cut into chunks of neighbouring lines that begin where content says
so.  A rolling hash moves over the lines' hashes, half a passage wide; in every
stretch of half a passage a chunk begins where that hash is the smallest.
Inserted or missing lines elsewhere move no such boundary, so
a passage that two documents share holds an equal chunk in both, wherever it
stands.  Chunks that occur once rule out nearly everything.  Around the others
the match is extended line by line: from each line one window reaches forward,
and another one back, over just as many lines as make a passage.  Windows with
equal digests are then compared byte by byte.  Equal windows
cover a repeated passage whole; the first of them stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ratewise.llm.inputs import bounded_broadcast, text_buffer
from ratewise.operators.materialize import keep

#: Words of a passage.
PASSAGE_WORDS = 50
#: Factor of the rolling hash, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(max(n - 1, 0), base, np.uint64)], dtype=np.uint64)[:n]


def rolling_hashes(hashes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each place, 32 bits of the polynomial hash of ``hashes`` from there to its ``after``.

    Moving on, values leave at one end and enter at the other, so each is used twice however wide the stretches are.
    """
    n = len(hashes)
    sums = np.r_[np.uint64(0), np.cumsum(hashes.astype(np.uint64) * powers(FACTOR, n), dtype=np.uint64)]
    return ((sums[np.minimum(after, n)] - sums[:-1]) * powers(INVERSE, n) >> np.uint64(32)).astype(np.int64)


def digest_of(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


class Lines:
    """The lines of a text that hold words; other lines only ever go along with them."""

    def __init__(self, data: np.ndarray):
        bounds = np.r_[0, np.flatnonzero(data == 10) + 1, len(data) + 1]
        inside = data > 32
        words = np.searchsorted(np.flatnonzero(inside & ~np.r_[False, inside[:-1]]), bounds)
        self.number = np.flatnonzero(np.diff(words))
        self.begin, self.end = bounds[self.number], bounds[self.number + 1] - 1
        self.words = np.r_[words[self.number], words[-1]]
        self.raw = data.tobytes()

    def ahead(self, words: int) -> np.ndarray:
        """For each line, the line after the fewest that hold ``words`` words from it on; beyond the last if there are too few."""
        return np.searchsorted(self.words, self.words[:-1] + words)

    def chunks(self) -> tuple[np.ndarray, np.ndarray]:
        """(first line, line after the last) of each content-defined chunk."""
        after, n = self.ahead(PASSAGE_WORDS // 2), len(self.number)
        full = np.flatnonzero(after <= n)
        if not len(full):
            return full, full
        hashes = np.array([crc32(self.raw[a:b]) for a, b in zip(self.begin.tolist(), self.end.tolist())], np.int64)
        ranked = np.r_[rolling_hashes(hashes, after) << 31 | np.arange(n), np.int64(2**63 - 1)]  # of equal stretches the first
        smallest = np.minimum.reduceat(ranked, np.c_[full, after[full]].ravel())[::2] & (1 << 31) - 1
        first = np.unique(smallest)
        first = first[after[first] <= n]
        return first, after[first]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """(first line, line after the last) of the shortest passages from each line on and up to each line."""
        ahead, lines, n = self.ahead(PASSAGE_WORDS), np.arange(len(self.number)), len(self.words)
        back = np.searchsorted(self.words, self.words[1:] - PASSAGE_WORDS, "right") - 1
        pairs = np.unique(np.r_[(lines * n + ahead)[ahead < n], (back * n + lines + 1)[back >= 0]])
        return pairs // n, pairs % n

    def digests(self, first: np.ndarray, after: np.ndarray, digest: Callable[[bytes], bytes] = digest_of) -> list[bytes]:
        return [digest(self.raw[a:b]) for a, b in zip(self.begin[first].tolist(), self.end[after - 1].tolist())]


def digest_runs(choose: Callable[[Lines, pa.Scalar | None], tuple[np.ndarray, np.ndarray]], digest_one: Callable[[bytes], bytes]):
    """(doc_id, text, more) to (doc_id, first line, line after the last, both halves of a digest) of the chosen runs of lines."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                data, offsets = text_buffer(batch.column(1))
                rows, begins, ends, digests = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
                for row in range(batch.num_rows):
                    lines = Lines(data[offsets[row]:offsets[row + 1]])
                    first, after = choose(lines, batch.column(2)[row] if batch.num_columns > 2 else None)
                    digests += lines.digests(first, after, digest_one)
                    rows.append(len(first))
                    begins.append(lines.number[first])
                    ends.append(lines.number[after - 1] + 1)
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), rows))), pa.array(np.concatenate(begins).astype(np.int32)),
                     pa.array(np.concatenate(ends).astype(np.int32)), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                    names=["doc_id", "begin", "end", "high", "low"])

    return digest


def windows_around(lines: Lines, repeated: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The windows that hold one of the ``repeated`` chunks whole, given by their first lines; any repeated window does."""
    first, after = lines.windows()
    begins = np.searchsorted(lines.number, np.unique(np.array(repeated.as_py(), np.int64)))
    ends = np.r_[lines.ahead(PASSAGE_WORDS // 2)[begins], len(lines.words) + 1]
    holds = ends[np.searchsorted(begins, first)] <= after
    return first[holds], after[holds]


@F.arrow_udf(ArrayType(StringType()))
def runs_of_lines(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    """The lines from each of ``begins`` up to its end, as one string each."""
    def runs(text: str, begin: list[int], end: list[int]) -> list[str]:
        lines = text.split("\n")
        return ["\n".join(lines[a:b]) for a, b in zip(begin, end)]

    return pa.array([runs(t.as_py() or "", a.as_py(), b.as_py()) for t, a, b in zip(texts, begins, ends)], pa.list_(pa.string()))


@F.arrow_udf(StructType().add("n_removed", IntegerType()).add("text", StringType()))
def without_lines(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    """Each text without the lines of its windows, and how many runs of lines went; null stays null."""
    out = []
    for text, begin, end in zip(texts, begins, ends):
        if not text.is_valid or not begin.is_valid:
            out.append(None)
            continue
        lines = text.as_py().split("\n")
        change = np.zeros(len(lines) + 1, np.int64)
        np.add.at(change, np.minimum(begin.as_py(), len(lines)), 1)
        np.add.at(change, np.minimum(end.as_py(), len(lines)), -1)
        gone = np.cumsum(change[:-1]) > 0
        out.append({"n_removed": int((gone & ~np.r_[False, gone[:-1]]).sum()),
                    "text": "\n".join(line for line, g in zip(lines, gone) if not g)})
    return pa.array(out, pa.struct([("n_removed", pa.int32()), ("text", pa.string())]))


def remove_repeated_lines(documents: DataFrame, digest: Callable[[bytes], bytes] = digest_of) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): the text without repeated passages, and how many went.

    A passage is a run of whole lines with at least 50 words.  Its first
    occurrence, by doc_id and place, stays.  A null text gives an empty one.
    ``digest`` gives 16 bytes; it only says which passages to compare.
    """
    runs = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, begin int, end int, high bigint, low bigint"
    documents = documents.select("doc_id", "text")

    def repeated(found: DataFrame, *same: str) -> DataFrame:
        seen = found.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "begin", "end")).alias("first"))
        return found.join(keep(seen.filter("n > 1").drop("n")), list(same))

    def with_lists(rows: DataFrame, name: str, value: Column) -> DataFrame:
        """The documents that ``rows`` belong to, with their values as a list."""
        lists = keep(rows.groupBy("doc_id").agg(F.collect_list(value).alias(name)))
        touched = documents.join(bounded_broadcast(lists.select("doc_id")), "doc_id", "left_semi")
        return touched.join(lists, "doc_id")

    def compared(windows: DataFrame) -> DataFrame:
        """``windows`` that are equal byte by byte; those whose digests only happen to be equal are grouped by their lines.

        The smallest and the largest text of a digest are equal only if all are; tasks send no others on.
        """
        place = F.struct("begin", "end", "high", "low")
        texts = with_lists(windows, "runs", place) \
            .withColumn("lines", runs_of_lines(F.col("text"), F.col("runs.begin"), F.col("runs.end"))) \
            .select("doc_id", F.inline(F.arrays_zip("runs", "lines"))).select("doc_id", "runs.*", "lines")
        differing = keep(texts.groupBy("high", "low").agg(F.min("lines").alias("a"), F.max("lines").alias("b"))
                         .filter("a != b").select("high", "low"))
        if differing.isEmpty():
            return windows
        again = repeated(keep(texts.join(differing, ["high", "low"])), "high", "low", "lines")
        return windows.join(differing, ["high", "low"], "left_anti").unionByName(again.select(windows.columns))

    chunks = repeated(keep(documents.mapInArrow(digest_runs(lambda lines, _: lines.chunks(), digest), runs)), "high", "low")
    around = with_lists(chunks, "chunks", F.col("begin")).mapInArrow(digest_runs(windows_around, digest), runs)
    windows = compared(keep(repeated(keep(around), "high", "low")))
    # A window that overlaps its own first occurrence, as in a line repeated many times, is part of that one.
    apart = ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("begin") >= F.col("first.end"))
    gone = keep(windows.filter(apart).select("doc_id", "begin", "end"))
    changed = with_lists(gone, "gone", F.struct("begin", "end")) \
        .withColumn("rest", without_lines(F.col("text"), F.col("gone.begin"), F.col("gone.end")))
    same = documents.join(bounded_broadcast(gone.select("doc_id").distinct()), "doc_id", "left_anti")
    return same.select("doc_id", F.lit(0).alias("n_removed"), F.coalesce("text", F.lit("")).alias("text")).unionByName(
        changed.select("doc_id", F.coalesce("rest.n_removed", F.lit(0)).alias("n_removed"), F.coalesce("rest.text", F.lit("")).alias("text")))
