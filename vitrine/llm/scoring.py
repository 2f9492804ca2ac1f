"""Whole-number scores of vectors, and blocks in which queries meet the rows they are compared with."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries and rows that one block holds at most, about.
QUERIES, ROWS = 1024, 4096


def usable_vectors(rows: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Rows (``id``, ``vector`` and more) that can be scored, one for each id; and the longest vector's length.

    Null ids, null vectors and those that hold a null, infinite or undefined number take no part, nor do
    vectors with a component so large that a sum of products could not be exact. Of rows repeated under
    one id the greatest vector counts, with the columns of its row.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("id", F.col("id").cast("long")).filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    largest = math.isqrt((1 << 53) // max(size, 1)) / scale - 1
    rows = rows.filter(F.forall("vector", lambda x: F.abs(x) < largest))
    rest = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.max(F.struct("vector", *[c for c in rest if c != "vector"])).alias("r")).select(
        "id", *[F.col("r")[c].alias(c) for c in rest]), size


def whole(vectors: pa.Array | pa.ChunkedArray, size: int, scale: int) -> np.ndarray:
    """floor(scale * component) of each vector, as exact doubles; a shorter vector is filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), size))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(
        scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def meet(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``compare`` on the queries and the rows of each ``cell``, in blocks of bounded size.

    Each query of a cell meets each row of the cell once. A cell may hold a large share of all rows: it is
    cut into pieces, and every piece of its queries meets every piece of its rows in a block of its own.
    """
    def pieces(df: DataFrame, most: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    cuts = pieces(queries, QUERIES, "queries").join(pieces(rows, ROWS, "rows"), "cell")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        # Both sides name a block by numbers of one type, or they would be dealt to different tasks.
        block = (F.pmod(F.xxhash64("id"), own).cast("int").alias(f"{own}_piece"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_piece"))
        # Named anew, since queries and rows may come from one table.
        return df.join(cuts, "cell").select(*[F.col(c).alias(c) for c in df.columns], *block).groupBy("cell", "queries_piece", "rows_piece")

    return dealt(queries, "queries", "rows").cogroup(dealt(rows, "rows", "queries")).applyInArrow(compare, schema)
