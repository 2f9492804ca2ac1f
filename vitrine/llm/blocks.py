"""Comparing rows that share a cell, in blocks of bounded size.

A search for similar rows first gives each row some cells, such that similar rows share one. The
rows of a cell are then compared in numpy. A cell can hold a large share of all rows, so a cell of
more than ``PIECE`` rows is cut into pieces, and every two pieces meet in a block of their own: no
pair is lost, no task holds more than two pieces of a cell at once, and a hot cell spreads over
the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 4096
#: Rows that a task looks at together, at least, if its blocks are smaller.
TOGETHER = 1 << 15


def in_blocks(rows: DataFrame, spread_by: str, order_by: str | Column, sparse: bool = False) -> DataFrame:
    """Deal rows with a ``cell`` into blocks, each whole in a partition and sorted by ``order_by``.

    Adds ``block`` (equal for the rows of a block), ``piece`` and ``across``: in a block across two
    pieces, only pairs of different pieces are new. Where most cells are ``sparse``, holding a single
    row, such rows are left out before the rest is dealt, since they have no pair.
    """
    counted = rows.groupBy("cell").count().filter(F.col("count") > (1 if sparse else PIECE))
    counted = counted.select("cell", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces"))
    dealt = rows.join(counted, "cell", "inner" if sparse else "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    dealt = dealt.withColumn("piece", F.pmod(F.xxhash64(spread_by), "pieces").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    block = F.xxhash64("cell", F.least("piece", "other"), F.greatest("piece", "other"))
    dealt = dealt.withColumn("block", block).withColumn("across", F.col("piece") != F.col("other"))
    # The two sides of an uncrossed block are the same rows: they come once, as piece = other.
    return dealt.drop("pieces", "other", "cell").repartition("block").sortWithinPartitions("block", order_by)


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches again, cut only where a block ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < TOGETHER:
            continue
        blocks = batch["block"].to_numpy()
        cut = int(np.searchsorted(blocks, blocks[-1]))
        if cut:  # else the last block began earlier
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def sweep(block: np.ndarray, at: np.ndarray, width: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (i, j) of a block with ``at`` at most ``width`` apart, for rows sorted by block and ``at``."""
    i, step = np.arange(len(block)), 1
    while len(i):
        i = i[i + step < len(block)]
        i = i[(block[i + step] == block[i]) & (at[i + step] - at[i] <= width)]
        yield i, i + step
        step += 1


class Forest:
    """Which rows are linked already, so that a group of n rows needs n - 1 links and not all pairs."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return self.root[i] != self.root[j]

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.root[i], self.root[j]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, up := self.root[self.root]):
                self.root = up
            i, j = i[(still := self.apart(i, j))], j[still]
