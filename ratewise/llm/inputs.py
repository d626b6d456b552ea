"""Shared input handling: the tables, bounded broadcasts and Arrow text buffers."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Rows of a few plain columns that a broadcast may hold: about 100 MB once hashed.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def bounded_broadcast(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows, else unchanged.

    Unchanged, the join shuffles both sides and adaptive execution splits its
    large keys.  Only the first ``rows`` + 1 rows are counted.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offset of each text in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets
