"""Turn documents into fill-in-the-middle examples: a text is cut in three and its middle moved to the end.

Cuts fall between units of a text: runs of ASCII letters, and every other
character by itself.  To place them, a rolling hash cuts each text into chunks
at places that depend on the bytes around them alone, so passages that texts
share give equal chunks.  What a chunk holds (its number of units, and whether
it begins and ends inside a word) is worked out once for each worker and looked
up by the chunk's whole content afterwards.  Adding up the chunks, less one unit
for each word that two of them share, leads to the chunk that holds a cut; only
that one is read again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ratewise.llm.inputs import text_buffer

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = re.compile(b"|".join((PREFIX, SUFFIX, MIDDLE)))
#: Bytes that continue a character begin no unit.
UNIT = re.compile(rb"[A-Za-z]+|[^A-Za-z\x80-\xbf]")
LETTERS = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
CONTINUATION = bytes(range(0x80, 0xC0))
#: Bytes that the rolling hash sees, and one in how many places it cuts at.
WINDOW, MEAN_CHUNK = 32, 256
BLOCK_BYTES, CACHE_BYTES = 4 << 20, 64 << 20
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
EXAMPLE = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places after which a chunk ends: where the hash of the last WINDOW bytes is small.

    Of neighbouring places only the first counts, so a long run of one byte is
    one chunk rather than many.
    """
    rolled, span = GEAR[data], 1
    while span < WINDOW:
        older = rolled[:-span] << np.uint32(span)
        rolled[span:] += older
        span *= 2
    low = rolled < (1 << 32) // MEAN_CHUNK
    low[1:] &= ~low[:-1]
    return np.flatnonzero(low) + 1


class ChunkedText:
    """A text as chunks whose units are counted, to find where a unit begins without reading the whole text."""

    def __init__(self, chunks: list[bytes], summaries: list[tuple[int, bool, bool]]):
        self.chunks = chunks
        ends_in_word = [False, *(ends for _, _, ends in summaries)]
        self.joined = [begins and before for (_, begins, _), before in zip(summaries, ends_in_word)]
        self.units = list(accumulate(n - joined for (n, _, _), joined in zip(summaries, self.joined)))
        self.starts = list(accumulate(map(len, chunks), initial=0))

    def __len__(self) -> int:
        return self.units[-1] if self.units else 0

    def start_of(self, unit: int) -> int:
        """The byte at which ``unit`` (from 0) begins; the text's length if there is no such unit."""
        if unit >= len(self):
            return self.starts[-1]
        chunk = bisect_right(self.units, unit)
        inside = unit - (self.units[chunk - 1] if chunk else 0) + self.joined[chunk]
        return self.starts[chunk] + next(islice(UNIT.finditer(self.chunks[chunk]), inside, None)).start()


class ChunkCounter:
    """Counts the units of texts, remembering every chunk up to CACHE_BYTES of them."""

    def __init__(self, cache_bytes: int = CACHE_BYTES):
        self.most, self.held = cache_bytes, 0
        self.known: dict[bytes, tuple[int, bool, bool]] = {}

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            found = len(UNIT.findall(chunk)), chunk[0] in LETTERS, chunk[-1] in LETTERS
            self.held += len(chunk) + 200  # with what Python needs for an entry
            if self.held > self.most:
                self.known.clear()
                self.held = len(chunk) + 200
            self.known[chunk] = found
        return found

    def texts(self, texts: pa.Array):
        """Yields the bytes and the counted chunks of each text; null counts as empty."""
        data, offsets = text_buffer(texts)
        row = 0
        while row < len(texts):
            to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
            base = int(offsets[row])
            ends = chunk_ends(data[base:int(offsets[to])]) + base
            for begin, end in zip(offsets[row:to].tolist(), offsets[row + 1:to + 1].tolist()):
                inside = ends[np.searchsorted(ends, begin + WINDOW):np.searchsorted(ends, end)].tolist()
                text = data[begin:end].tobytes()
                cuts = [0, *(cut - begin for cut in inside), end - begin] if text else [0]
                chunks = [text[a:b] for a, b in zip(cuts, cuts[1:])]
                yield text, ChunkedText(chunks, [self.summary(chunk) for chunk in chunks])
            row = to


@lru_cache(maxsize=1)
def chunk_counter() -> ChunkCounter:
    """One cache for each worker process, kept between tasks."""
    return ChunkCounter()


def characters(text: bytes) -> int:
    return len(text.translate(None, CONTINUATION))


def example(text: bytes, counted: ChunkedText, digest: str, plain_percent: int, suffix_first_percent: int) -> tuple:
    """The example of one text; the first four numbers of 32 bits in ``digest`` decide cuts and form."""
    one, two, plain, suffix_first = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(counted)
    if not text or plain % 100 >= 100 - plain_percent or MARKERS.search(text):
        return n, "plain", None, None, text
    first, second = sorted((one % (n + 1), two % (n + 1)))
    first, second = counted.start_of(first), counted.start_of(second)
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if suffix_first % 100 < suffix_first_percent:
        form, output = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    else:
        form, output = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return n, form, characters(prefix), characters(middle), output


def fill_in_middle(text: Column, key: Column, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> Column:
    """``text`` as a training example, a struct of EXAMPLE; equal seeds, keys and texts give equal examples.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text as it is, with null counts.  Plain are about
    ``plain_percent`` of the texts, every empty or null one, and every one that
    holds a marker itself, so that ``restored_text`` can always undo the change.
    ``key`` (an id, say) draws the cuts; a null key counts as empty.
    """
    @F.arrow_udf(EXAMPLE)
    def build(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = [example(*counted, digest, plain_percent, suffix_first_percent)
                for counted, digest in zip(chunk_counter().texts(texts), digests.to_pylist())]
        n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
             pa.array(output, pa.binary()).view(pa.string())], names=["n", "form", "prefix_chars", "middle_chars", "output"])

    return build(text, F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of; an empty text for a null one."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def middle_examples(documents: DataFrame, seed: int = 1) -> DataFrame:
    """One example per row of ``documents`` (doc_id, text): doc_id and the fields of ``fill_in_middle``."""
    return documents.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id"), seed).alias("example")) \
        .select("doc_id", "example.*")
