"""Exact token counts without building tokens: a byte-pair vocabulary compiled into a finite-state transducer.

The transducer reads UTF-8 bytes; every transition carries the change in the
number of tokens that the text so far would give.  States are compiled when a
text first reaches them.  This works because the last token of every prefix
follows from the last tokens of a few earlier prefixes: a sequence of tokens is
the encoding of its text exactly if each pair of neighbours is the encoding of
the pair's own text.  A state therefore keeps, for each place where a longer
piece may still begin, the token that ends there and the count up to it.

Texts are cut into chunks that run side by side in numpy.  A chunk maps the
state it begins in to the state it ends in and a count.  Chunks begin after a
space, where the state is nearly always the same, so the maps compose by one
scan; a chunk whose true first state proves different runs again from that one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, functions as F

from ratewise.llm.inputs import text_buffer

SPACE = "▁"
#: Size of the compiled table that a worker keeps; beyond it the table starts anew.
TABLE_BYTES = 128 << 20
CHUNK_BYTES = 512
BLOCK_BYTES = 4 << 20


class TokenTransducer:
    """Counts the tokens of texts as the sentencepiece byte-pair model at ``path`` gives them."""

    def __init__(self, path: str, table_bytes: int = TABLE_BYTES):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("pieces that span words are not supported")
        self.prefixes = {piece[:n] for piece in self.scores for n in range(1, len(piece))}
        self.max_cells = table_bytes // 4
        self.pairs: dict[tuple[str, str], bool] = {}
        self.columns, self.seen, self.width = np.full(256, -1), [], 64  # only bytes that occur get a column
        self.reset()

    def reset(self) -> None:
        self.ids: dict = {}
        self.keys: list = []
        self.table = np.full(4096 * self.width, -1, np.int32)
        self.begin, self.begin_count = self._after((("", None, 0),), SPACE)

    def _id(self, key) -> int:
        if key not in self.ids:
            self.ids[key] = len(self.keys)
            self.keys.append(key)
            if len(self.keys) * self.width > len(self.table):
                self.table = np.concatenate([self.table, np.full(len(self.table) // 2, -1, np.int32)])
        return self.ids[key]

    def _add_columns(self, used: np.ndarray) -> None:
        new = used[self.columns[used] < 0]
        self.columns[new] = np.arange(len(self.seen), len(self.seen) + len(new))
        self.seen += new.tolist()
        if len(self.seen) > self.width:
            self.width = 128 if len(self.seen) <= 128 else 256
            self.reset()

    def _merge(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: merge the best pair, the first of equals, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                break
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _neighbours(self, left: str | None, right: str) -> bool:
        if left is None:
            return True
        if (left, right) not in self.pairs:
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            self.pairs[left, right] = self._merge(left + right) == [left, right]
        return self.pairs[left, right]

    def _after(self, state: tuple, char: str) -> tuple[int, int]:
        """The state after ``char`` and the tokens gained.

        A state lists the places where a piece may have begun: the text since,
        the token that ends there (None: it cannot join what follows) and the
        count there less the count now.
        """
        for since, last, count in state:
            piece = since + char
            if (piece in self.scores or not since) and self._neighbours(last, piece):
                gained = count + (1 if piece in self.scores else len(char.encode()))
                break
        else:
            raise AssertionError("no token ends here")
        live = [(since + char, self._tail(last, since + char), count - gained)
                for since, last, count in state if since + char in self.prefixes]
        return self._id((*live, ("", self._tail(piece, ""), 0))), gained

    def _tail(self, last: str | None, since: str) -> str | None:
        """``last``, or None if no piece reaches over its end into a text that begins with ``since``."""
        if last is None or last not in self.scores:
            return None
        ends = [last[i:] for i in range(len(last))]
        if any(end + since in self.prefixes or any(end + since[:n] in self.scores for n in range(1, len(since) + 1))
               for end in ends):
            return last
        return None

    def _compile(self, cell: int) -> None:
        """Fill in one transition: the next state, and the tokens gained in the low 8 bits."""
        state, byte = cell // self.width, self.seen[cell % self.width]
        key = self.keys[state]
        base, head = key if isinstance(key[-1], bytes) else (key, b"")
        read = head + bytes([byte])
        width = 1 if read[0] < 0xC0 else 2 if read[0] < 0xE0 else 3 if read[0] < 0xF0 else 4
        if len(read) < width:
            to, gained = self._id((base, read)), 0
        else:
            char = SPACE if read == b" " else read.decode("utf-8", "replace")[0]
            if char == SPACE:  # no piece holds a space after another character, so what went before is settled
                base = tuple((s, None if t and t[-1] != SPACE else t, n) for s, t, n in base)
            to, gained = self._after(base, char)
        self.table[cell] = to << 8 | gained + 128

    def _run(self, columns: np.ndarray, begins: np.ndarray, ends: np.ndarray, states: np.ndarray):
        """The last state of each chunk and the tokens it adds, all chunks one byte at a time."""
        order = np.argsort(begins - ends, kind="stable")
        at, state = begins[order], states[order].astype(np.int64)
        lengths, count = (ends - begins)[order], np.zeros(len(order), np.int64)
        active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if len(order) else []
        for step, n in enumerate(active):
            index = state[:n] * self.width + columns[at[:n] + step]
            moved = self.table[index]
            if moved.min() < 0:
                for cell in np.unique(index[moved < 0]).tolist():
                    self._compile(cell)
                moved = self.table[index]
            count[:n] += (moved & 255) - 128
            state[:n] = moved >> 8
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return state[back], count[back]

    def count_block(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each of the texts that lie between ``offsets``."""
        if len(self.keys) * self.width > self.max_cells:
            self.reset()
        part, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        high = len(part)
        self._add_columns(np.flatnonzero(np.bincount(part, minlength=256)))
        columns = self.columns.astype(np.uint8)[part]
        space = part == 32
        after_word = np.flatnonzero(space[1:] & ~space[:-1]) + 2
        grid = np.arange(CHUNK_BYTES, high, CHUNK_BYTES)
        cuts = after_word[np.minimum(np.searchsorted(after_word, grid), max(len(after_word) - 1, 0))] \
            if len(after_word) else grid[:0]
        firsts = offsets[:-1][np.diff(offsets) > 0]
        begins = np.unique(np.concatenate([firsts, cuts[cuts < high]]))
        ends = np.append(begins[1:], high)
        first = np.isin(begins, firsts)
        states, counts = np.full(len(begins), self.begin), np.zeros(len(begins), np.int64)
        lasts, todo = states.copy(), np.arange(len(begins))
        while len(todo):
            lasts[todo], counts[todo] = self._run(columns, begins[todo], ends[todo], states[todo])
            true = np.where(first, self.begin, np.roll(lasts, 1))
            todo = np.flatnonzero(true != states)
            states = true
        counts[first] += self.begin_count
        sums = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(sums[np.searchsorted(begins, offsets)])

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_buffer(texts)
        out, row = np.zeros(len(texts), np.int64), 0
        while row < len(texts):
            to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
            if offsets[to] > offsets[row]:
                out[row:to] = self.count_block(data, offsets[row:to + 1])
            row = to
        return out


@lru_cache(maxsize=2)
def transducer(path: str) -> TokenTransducer:
    """One transducer for each worker process, kept between tasks."""
    return TokenTransducer(path)


def token_count(text: Column, model: str) -> Column:
    """Number of tokens of ``text`` under the sentencepiece model file ``model``; null and empty texts have none.

    No begin, end or other special tokens are added, and such strings inside a
    text are ordinary text.  The file must lie at the same path on every
    machine, or be sent along with ``SparkContext.addFile``.
    """
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        import os
        path = model if os.path.exists(model) else SparkFiles.get(os.path.basename(model))
        return pa.array(transducer(path).count(texts), pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): its bytes, its tokens and whether they exceed ``limit``."""
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                               token_count(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
