"""Fetch history: each row next to the previous row of the same key, in time order.

Rows are sorted by (key, order) with range partitioning, which splits a key with very many
rows over several partitions instead of sending it to one task. Within a partition each row
takes its predecessor with a window; the first row of a key in a partition takes the last
row of the previous non-empty partition when that row has the same key. The edge table has
one row per partition, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.product import extract_pages
from vitrine.operators.pages import read_pages
from vitrine.plans.indexing import checkpointed
from vitrine.session import prepare


def with_previous(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str = "prev") -> DataFrame:
    """Add ``name``: ``value`` of the previous row with the same ``keys`` in ``order`` (NULL for the first)."""
    # The range partitioner samples its input in a job of its own; materialising the (small)
    # input first keeps an expensive source, such as page parsing, from running twice.
    source = checkpointed(df.withColumn("_v", value))
    ordered = checkpointed(source.repartitionByRange(*keys, *order).withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = ordered.withColumns({"_prev": F.lag("_v").over(w), "_first": F.row_number().over(w) == 1})
    key = F.struct(*keys)
    lasts = ordered.groupBy("_pid").agg(F.max_by(F.struct(key.alias("k"), F.col("_v").alias("v")),
                                                 F.struct(*keys, *order)).alias("_last"))
    edges = lasts.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_edge"))
    joined = local.join(F.broadcast(edges), "_pid", "left")
    prev = F.when(F.col("_first") & (F.col("_edge.k") == key), F.col("_edge.v")).otherwise(F.col("_prev"))
    return joined.withColumn(name, prev).drop("_v", "_pid", "_prev", "_first", "_edge")


def tier_changes(per_page: DataFrame) -> DataFrame:
    """Items whose price tiers differ from the previous fetch of the same page that listed them."""
    rows = per_page.filter(F.col("status_code") == 200).select(
        "page_id", "url", "fetched_at", F.explode("rows").alias("v")).select(
        "page_id", "url", "fetched_at", F.col("v.item_number").alias("item_number"), F.col("v.price").alias("price"))
    # Maps are not comparable; their sorted entries as JSON text are.
    text = F.to_json(F.array_sort(F.map_entries("price")))
    paired = with_previous(rows, ["url", "item_number"], ["fetched_at", "page_id"],
                           F.struct(F.col("page_id").alias("page_id"), F.col("price").alias("price"), text.alias("t")))
    changed = F.col("prev").isNotNull() & (F.col("prev.t") != text)
    return paired.filter(changed).select(
        "url", "item_number", "page_id", F.col("prev.page_id").alias("previous_page_id"),
        F.col("prev.price").alias("old_price"), F.col("price").alias("new_price"))


def price_tier_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item of every product page fetched more than once: tier changes between fetches."""
    prepare(spark)
    return tier_changes(extract_pages(read_pages(spark, base_dir)))
