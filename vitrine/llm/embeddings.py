"""Near-duplicates of embeddings, by counting collisions on random projections.

Vectors of unit length are projected on many random lines. Two vectors collide on a line when one
lies in a window around the other. Similar vectors collide on most lines, unrelated ones on few, so
the number of collisions tells which pairs are worth an exact comparison. The least number is set such
that a pair just at the wanted cosine reaches it with probability RECALL.

On one line, a window around each vector holds a fixed share of all vectors, so windows alone would
meet a number of pairs that grows with the square. Vectors are therefore sorted into cells first, by the
sides of several lines they lie on, in enough independent tables for the same recall; windows and counts
then work within a cell. Cells shrink as vectors are added, so that a cell's size stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.blocks import Forest, in_blocks, sweep, whole_blocks
from vitrine.llm.components import components
from vitrine.plans.indexing import checkpointed
from vitrine.session import prepare
from vitrine.sources.tables import read_table

MIN_COSINE = 0.95
RECALL = 0.995
LINES = 32
#: Half the width of a window, in standard deviations of a projection of a unit vector.
WINDOW = 0.5
#: Unrelated vectors that a cell holds on average.
CELL_ROWS = 64


@dataclass(frozen=True)
class Projections:
    """Tables, sides per table, spread of the wanted pairs on a line, and the count they reach."""

    tables: int
    sides: int
    spread: float
    least: int

    @classmethod
    def calibrated(cls, rows: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> Projections:
        sides = max(1, math.ceil(math.log2(max(rows, 1) / CELL_ROWS + 1)))
        same_cell = (1 - math.acos(min_cosine) / math.pi) ** sides
        tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - same_cell)))
        spread = math.sqrt(2 - 2 * min_cosine)
        hit = math.erf(WINDOW / spread / math.sqrt(2)) if spread else 1.0
        missed, least = 0.0, 0
        while least < LINES and (missed := missed + math.comb(LINES, least) * hit ** least * (1 - hit) ** (LINES - least)) <= 1 - recall:
            least += 1
        return cls(tables, sides, spread, least)

    def lines(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Lines for the windows and lines for the tables, the same in every task."""
        drawn = np.random.default_rng(size).normal(size=(size, LINES + self.tables * self.sides))
        return drawn[:, :LINES], drawn[:, LINES:]

    def cells(self, units: np.ndarray) -> np.ndarray:
        """The number of each vector's cell in each table."""
        sides = (units @ self.lines(units.shape[1])[1] > 0).reshape(len(units), self.tables, self.sides)
        return sides @ (1 << np.arange(self.sides, dtype=np.int64))


def _by_size(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and unit vectors, for each length of vector that occurs."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        values = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares of huge or tiny values stay finite
        yield rows, values / np.linalg.norm(values, axis=1, keepdims=True)


def close_pairs(classes: DataFrame, plan: Projections, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between the distinct vectors of ``classes`` (id, n, vector), as rows (a, b, n).

    Rows with a null ``b`` say that ``a`` has links to ``n`` more vectors; the others name links that
    connect all vectors which are linked, with no more of them than that takes.
    """

    def cells(vectors: pa.Array) -> pa.Array:
        out = np.zeros((len(vectors), plan.tables), dtype=np.int64)
        for rows, units in _by_size(vectors):
            out[rows] = plan.cells(units)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * plan.tables), pa.array(out.ravel()))

    found = F.arrow_udf(cells, T.ArrayType(T.LongType()))("vector")
    rows = classes.select("id", "n", "vector", F.posexplode(found).alias("t", "cell"))
    rows = checkpointed(rows.withColumn("cell", F.xxhash64("t", "cell", F.size("vector"))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            for at, units in _by_size(table["vector"].combine_chunks()):
                ids, n, block, t, piece, across = (table[c].to_numpy()[at] for c in ("id", "n", "block", "t", "piece", "across"))
                spots, own = units @ plan.lines(units.shape[1])[0], plan.cells(units)
                order = np.lexsort((spots[:, 0], block))
                ids, n, block, t, piece, across, units, spots, own = (x[order] for x in (ids, n, block, t, piece, across, units, spots, own))
                links, forest, pairs = np.zeros(len(ids), dtype=np.int64), Forest(len(ids)), []
                # No wanted pair is further apart on the first line than five times its spread.
                for i, j in sweep(block, spots[:, 0], 5 * plan.spread):
                    new = ~across[i] | (piece[i] != piece[j])
                    i, j = i[new], j[new]
                    many = (np.abs(spots[i] - spots[j]) <= WINDOW).sum(axis=1) >= plan.least
                    i, j = i[many], j[many]
                    # A pair counts in the first table where it shares a cell.
                    first = np.argmax(own[i] == own[j], axis=1) == t[i]
                    i, j = i[first], j[first]
                    near = np.einsum("ij,ij->i", units[i], units[j]) >= min_cosine
                    i, j = i[near], j[near]
                    links += np.bincount(i, n[j], minlength=len(ids)).astype(np.int64) + np.bincount(j, n[i], minlength=len(ids)).astype(np.int64)
                    apart = forest.apart(i, j)
                    forest.link(i, j)
                    pairs.append((ids[i[apart]], ids[j[apart]]))
                a, b = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([a, ids[some]])), pa.concat_arrays([pa.array(b), pa.nulls(len(some), pa.int64())]),
                     pa.array(np.concatenate([np.zeros(len(a), dtype=np.int64), links[some]]))], names=["a", "b", "n"])

    return in_blocks(rows, "id", "t").mapInArrow(compared, "a long, b long, n long")


def embedding_classes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per vector: id, n_links, component_id (the smallest id it reaches over links) and kept.

    Vectors of different length, null ones, and those that are all zero or hold a null or an infinite or
    undefined number link with nothing. Equal vectors are one class, compared once. Ids are whole numbers;
    a row with a null id is not compared.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = rows.dropna().groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    classes = checkpointed(classes)
    found = checkpointed(close_pairs(classes, Projections.calibrated(classes.count(), min_cosine), min_cosine))
    links = found.filter("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    reached = components(found.select("a", "b")).withColumnRenamed("node", "id")
    classes = classes.join(links, "id", "left").join(reached, "id", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.join(classes, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with the number of its near-duplicates and the smallest vec_id of its group."""
    return embedding_classes(read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])).withColumnRenamed("id", "vec_id")
