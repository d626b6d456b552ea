"""Reproducible per-row randomness.

``unit_hash(salt, id)`` maps a row id to a number in [0, 1) that depends only
on the id, the salt and the seed, never on partitioning or row order.  Each
purpose (sampling, splitting, folds, spot checks) uses its own salt so their
draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SEED = 42
TWO_POW_32 = 4294967296.0


def unit_hash(salt: str, id_col: str | Column = "review_id", seed: int = SEED) -> Column:
    """First 8 hex digits of md5('<salt>:<seed>:<id>') read as an integer, over 2^32."""
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    key = F.concat(F.lit(f"{salt}:{seed}:"), idc.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def split_label(u: Column, train: float = 0.7, val: float = 0.85) -> Column:
    """'train' below ``train``, 'val' below ``val``, else 'test'."""
    return F.when(u < train, "train").when(u < val, "val").otherwise("test")
