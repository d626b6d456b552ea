"""Pack tokenised documents into training sequences of a fixed length.

Each task reads its part of the documents once: it tokenises them and places
the pieces by bounded-space best-fit.  A fixed number of sequences is open; a
set of bits, one for each amount of free space, finds the one that a piece
fills best.  If too many are open, the fullest closes.  Nothing is shuffled,
and memory depends on neither the table's size nor a document's neighbours.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame

OPEN_SEQUENCES = 4096
#: How byte-level vocabularies of this kind split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
OUTPUT = "doc_id {}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


class BestFit:
    """Places lengths into sequences of ``capacity``, of which at most ``most_open`` are open."""

    def __init__(self, capacity: int, most_open: int = OPEN_SEQUENCES, first_id: int = 0):
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces, self.n_open = 0, 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece and the piece's offset in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.capacity - space


class ByteTokenizer:
    """Encodes texts as little-endian 32-bit ids with a byte-level vocabulary (a file of ranks)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for each worker process, kept between tasks."""
    return ByteTokenizer(path)


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of full length but perhaps the first."""
    first = length % most or most
    return [(0, min(first, length))] + [(start, most) for start in range(first, length, most)]


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0,
                   most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack the rows of ``documents`` (doc_id, text) into sequences of at most ``length`` tokens.

    ``tokenizer`` is a byte-level vocabulary as a file of ranks.  A document is its ids
    followed by ``end_id``; a null text is empty.  Only a document longer than
    a sequence is cut.  One row per piece: where it starts in its document, its
    length and checksum, and its sequence and offset there.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer if os.path.exists(tokenizer) else SparkFiles.get(os.path.basename(tokenizer))
        encoder, end = byte_tokenizer(path), end_id.to_bytes(4, "little")
        bins = BestFit(length, most_open, TaskContext.get().partitionId() << 33)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(encoder.encode(text.as_py() or "") + end)
                for piece, (start, size) in enumerate(cut(len(ids) // 4, length)):
                    rows.append(row)
                    checksum = zlib.crc32(ids[4 * start:4 * (start + size)])
                    pieces.append((piece, start, size, checksum, *bins.place(size)))
            columns = list(zip(*pieces)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return documents.select("doc_id", "text").mapInArrow(
        pack, OUTPUT.format(documents.schema["doc_id"].dataType.simpleString()))
