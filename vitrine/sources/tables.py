"""Read the stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Batch scan of one table; ``columns`` prunes the Parquet read to what the plan needs."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, out_dir: str) -> DataFrame:
    """Write a table version as a new Parquet folder and return a reader of what was written."""
    df.write.parquet(out_dir)
    return df.sparkSession.read.parquet(out_dir)


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streaming scan of one table.

    A table stored as a folder of files is streamed file by file. A table stored as one
    file is streamed from its folder with a file-name filter, since the file source needs a
    folder to watch.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan over all cores, if the session asks for it by ``vitrine.spreadScans``.

    That helps on one machine, where a small table may come in one split. It moves whole rows, so
    it is off unless asked for: large tables come in many splits.
    """
    spark = df.sparkSession
    if spark.conf.get("vitrine.spreadScans", "false") != "true":
        return df
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: So many page ids (8 bytes each) are sent to every task at most.
BROADCAST_IDS = 1_000_000


def narrowed(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """Pages before they are parsed, without those that are not in ``ids`` (page_id) where that is cheap to tell.

    Few ids are sent to the pages. Many would mean to send the pages themselves across the network, which costs
    more than parsing them in vain: then all pages stay, and the caller joins the parsed rows with the ids.
    """
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return pages.join(F.broadcast(ids), "page_id", "left_semi") if few else pages


def fence(df: DataFrame) -> DataFrame:
    """Keep later filters on computed columns from being re-expanded into their expressions.

    The optimizer pushes a filter below the projection that computes the filtered column by
    substituting the column's expression, so an expensive per-row extraction would be
    evaluated once for the filter and again for the output. Passing rows through a
    one-element generator stops that: a filter cannot move below the generator whose output
    it reads, so each value is computed once.
    """
    cols = df.columns
    return df.select(F.explode(F.array(F.struct(*cols))).alias("_row")).select(*[F.col("_row")[c].alias(c) for c in cols])
