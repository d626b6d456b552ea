"""Words of Arrow text columns as 64-bit hashes, computed for all texts of a batch at once.

A word is a run of letters and digits; A-Z count as a-z, every character beyond
ASCII counts as a letter, everything else separates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ratewise.llm.inputs import text_buffer

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
#: Byte of a text to byte of a word; 0 separates.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 0
                       for b in range(256)], np.uint8)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = x + np.uint64(salt * 0xD1342543DE82EF95 % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, as many as asked for."""

    def __init__(self):
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            grow = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base % 2**64, np.uint64)], dtype=np.uint64)
            self.up, self.down = grow(BASE), grow(pow(BASE, -1, 2**64))
        return self.up[:n], self.down[:n]


powers = Powers()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, offset of each text's words among them).

    The bytes are taken in slices that end between words, so temporary memory
    follows the slice and not the longest text.
    """
    data, offsets = text_buffer(texts)
    hashes, begins, at, end = [], [], int(offsets[0]), int(offsets[-1])
    while at < end:
        size = SLICE_BYTES
        while True:
            part = WORD_BYTES[data[at:min(at + size, end)]]
            gaps = np.flatnonzero(part == 0)
            cuts = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, at + len(part), "right")] - at
            last = max(gaps[-1] + 1 if len(gaps) else 0, cuts[-1] if len(cuts) else 0)
            if last or at + len(part) == end:
                break
            size *= 2
        part = part[:last] if at + len(part) < end else part
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = part != 0
        begin = inside[1:-1] & ~inside[:-2]
        begin[cuts[cuts < len(part)]] |= part[cuts[cuts < len(part)]] != 0
        first = np.flatnonzero(begin)
        if len(first):
            up, down = powers(len(part))
            sums = np.r_[np.uint64(0), np.cumsum(part * up, dtype=np.uint64)]
            stop = np.r_[first[1:], len(part)]  # separators count as 0 in the sum
            hashes.append(mix((sums[stop] - sums[first]) * down[first]))
            begins.append(first + at)
        at += len(part)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def hash_runs(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of every ``n`` consecutive words of a text, offset of each text's runs).

    A text of fewer words, but not none, is one run.
    """
    sizes = np.diff(offsets)
    runs = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    out_offsets = np.r_[0, np.cumsum(runs)]
    first = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], runs)
    left = np.repeat(offsets[1:], runs) - first
    out = np.zeros(len(first), np.uint64)
    for k in range(n):
        word = words[np.minimum(first + k, len(words) - 1)] if len(words) else words
        out = mix(out + np.where(left > k, word, np.uint64(0)), k + 1)
    return out, out_offsets
