"""Shards of near equal size, by way of fixed virtual slots.

Records are hashed into thousands of slots, whose bytes are added up. A small map says which shard
holds each slot; it is stored in versions. Rebalancing, after the data or the number of shards has
changed, edits that map: slots stay where they are as long as their shard is not too full, and only
the others move. Records themselves never take part in the decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.plans.indexing import checkpointed
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import read_table

SLOTS = 4096
SHARDS = 16


def sized_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """id, ``bytes`` (of the text, plus one), ``crc32`` of the text and virtual ``slot`` of each row; null texts are empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("bytes"), F.crc32(text).alias("crc32"))
    return rows.withColumn("slot", F.pmod(F.xxhash64("id", "crc32"), F.lit(slots)).cast("int"))


def slot_sizes(records: DataFrame) -> DataFrame:
    """``bytes`` and ``rows`` of each slot that has any: at most as many rows as there are slots."""
    return records.groupBy("slot").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))


def rebalanced(sizes: DataFrame, shards: int = SHARDS, old: DataFrame | None = None) -> DataFrame:
    """``slot`` and ``shard`` for slots with ``bytes``, starting from an ``old`` map if there is one.

    In each old shard that goes on, the largest slots stay as long as they fit into an even share. The
    others go, largest first, to the shard that is emptiest by then. The map has one row for each slot,
    so this works on one small row whatever the number of records.
    """
    known = sizes.withColumn("shard", F.lit(None).cast("int")) if old is None else sizes.join(old, "slot", "left")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    full = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot"))
    known = known.withColumn("stays", F.coalesce((F.col("shard") < shards) & (full <= share), F.lit(False)))
    slot = F.struct("bytes", "slot", "shard")
    parts = known.agg(F.collect_list(F.when(F.col("stays"), slot)).alias("stay"),
                      F.sort_array(F.collect_list(F.when(~F.col("stays"), slot)), asc=False).alias("move"))
    none = F.lit(0).cast("long")

    def load(shard):
        return F.aggregate("stay", none, lambda total, s: total + F.when(s["shard"] == shard, s["bytes"]).otherwise(none))

    held = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), load)
    start = F.struct(held.alias("loads"), F.expr("cast(array() as array<int>)").alias("to"))

    def place(state, s):
        emptiest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        loads = F.transform(state["loads"], lambda load, k: load + F.when(k == emptiest, s["bytes"]).otherwise(none))
        return F.struct(loads.alias("loads"), F.array_append(state["to"], emptiest).alias("to"))

    placed = parts.select("stay", "move", F.aggregate("move", start, place)["to"].alias("to"))
    moved = placed.select(F.posexplode("move").alias("k", "s"), "to").select("s.slot", F.col("to")[F.col("k")].alias("shard"))
    return placed.select(F.explode("stay").alias("s")).select("s.slot", "s.shard").unionByName(moved)


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write a new version of the map, which must not exist yet, and return it as stored."""
    path = f"{folder.rstrip('/')}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.schema("slot int, shard int").parquet(path)


def placed_records(records: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``place``, a number from 0 without gaps within the shard.

    A record's place is that of its slot in the shard, known from the slots' counts, plus its own in the
    slot. So only the records of one slot are sorted together.
    """
    ahead = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(slot_map, "slot").select("slot", "shard", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("slot").orderBy("id", "crc32", "bytes"))
    rows = records.withColumn("own", own).join(F.broadcast(starts), "slot")  # one row for each slot
    return rows.withColumn("place", F.col("start") + F.col("own") - 1).drop("start", "own")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's size, shard and place in it, for shards of near equal bytes."""
    records = checkpointed(sized_records(read_table(prepare(spark), base_dir, "documents", ["doc_id", "text"])))
    sizes = checkpointed(slot_sizes(records))
    slot_map = store_map(rebalanced(sizes), new_work_dir(spark, "shard-map"), 1)
    return placed_records(records, sizes, slot_map).select(
        F.col("id").alias("doc_id"), F.col("bytes").alias("size"), F.col("crc32").alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
