"""Distributed numbering (1, 2, 3, ...) and running totals of a DataFrame without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor then re-reads the saved rows instead of recomputing them, and partition
    ids and row ids stay fixed if a task is run again.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def dense_index(df: DataFrame, order: list[Column] | None = None, name: str = "idx") -> DataFrame:
    """Number the rows 1..N, in ``order`` when given, else in scan order.

    Each partition counts its rows; the per-partition counts (one row per partition, not per
    record) give the offsets, which are broadcast back. No row ever moves to a single task.
    """
    if order:
        df = df.orderBy(*order)
    tagged = checkpointed(df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + local + 1).drop("_pid", "_mid", "_off")


def running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including each, in the order of columns that tell all rows apart.

    Rows are sorted by range over many partitions. Each partition sums up its own rows; the total of the
    partitions before comes from one row per partition, which is broadcast.
    """
    saved = checkpointed(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved.groupBy("_pid").agg(F.sum(value).alias("_n")).select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return saved.withColumn(name, F.sum(value).over(within)).join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col(name) + F.col("_off")).drop("_pid", "_off")
