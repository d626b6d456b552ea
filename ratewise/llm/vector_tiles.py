"""Compare a set of query vectors with all vectors of a table, in tiles of bounded size.

The rows and the queries are dealt into groups by a hash of their ids, and each
pair of groups meets in one task.  A task therefore holds two bounded matrices
however large the table grows, and no id, label or common vector can fill one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Numbers in the matrix of one tile's rows or queries: 32 MB in double precision.
TILE_VALUES = 1 << 22
#: Smaller tables are still dealt to all cores, in groups of at least so many rows.
LEAST_ROWS = 2048


def is_finite(vector: Column) -> Column:
    """Whether ``vector`` is not null and holds neither nulls nor non-finite values."""
    size = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < size)), F.lit(False))


def one_row_per_id(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id first) without null ids; of rows that repeat an id, the smallest stays."""
    rest = vectors.columns[1:]
    smallest = F.min(F.struct(*rest)).alias("row")
    return vectors.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(smallest).select("vec_id", "row.*")


def matrix(table: pa.Table, column: str = "embedding") -> np.ndarray:
    """The vectors of a table as the rows of a matrix, in double precision."""
    return np.asarray(table.column(column).combine_chunks().flatten(), np.float64).reshape(len(table), -1)


def search_tiles(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                 schema: str) -> DataFrame:
    """All that ``search`` (rows of a tile, queries of a tile) returns, over tiles that cover every pair.

    Both tables need ``vec_id`` and ``embedding``.  Vectors meet only those of their own length.
    """
    n, length = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    n_queries = queries.count()
    most, cores = TILE_VALUES // max(length or 1, 1) or 1, rows.sparkSession.sparkContext.defaultParallelism
    across = max(-(-n // most), min(-(-n // LEAST_ROWS), cores), 1)
    down = max(-(-n_queries // most), 1)

    def dealt(df: DataFrame, own: str, groups: int, other: str, copies: int) -> DataFrame:
        return df.withColumns({"length": F.size("embedding"), own: F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))}).groupBy("length", "across", "down")

    return dealt(rows, "across", across, "down", down).cogroup(dealt(queries, "down", down, "across", across)) \
        .applyInArrow(search, schema)


def first_by_score(found: DataFrame, keys: list[str], row: str, score: str, k: int) -> DataFrame:
    """The ``k`` rows of highest ``score`` for each value of ``keys``, ties to the smaller ``row``, with a rank from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
