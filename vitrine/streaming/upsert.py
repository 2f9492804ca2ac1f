"""Product pages as a stream: each micro-batch is extracted and merged into the variant table.

The table is cut into PARTS by a hash of the item number. A batch writes a new version only of the parts whose
items it touches; the others keep the version they have. Version 0 is the stored table and batch k writes
version k + 1. A replayed batch reads the versions before it and writes its own again, so it has the same effect
as one. Each item also keeps the place of the page that wrote it last (``last_page``), so an old page that
arrives late, or once more, never undoes a newer one.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.merge import MERGED_COLUMNS, decoded_catalog, drop_stubs, fold_writes, upsert
from vitrine.operators.product import PAGE_COLUMNS, extract_pages
from vitrine.plans.attempts import committed, latest_parts, new_attempt
from vitrine.plans.indexing import checkpointed
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import stream_table

#: Parts that the table is cut into; a table of many terabytes wants some thousands.
PARTS = 32
# Columns a page extraction sets; everything else (specifications, notes) keeps its value.
EXTRACTED_COLUMNS = [
    "product_group_name", "product_name", "brand", "manufacturer_number", "product_group_url", "price",
    "description", "unit_size", "availability", "group_description", "subgroup_name", "image_urls",
    "scraped_at", "extraction_method", "validation_status",
]


def page_writes(pages: DataFrame, stamp=None) -> DataFrame:
    """Extracted rows of 200 pages as writes ordered by (fetched_at, page_id, row position).

    ``stamp`` sets scraped_at (a Column); by default the page's fetch time.
    """
    per_page = extract_pages(pages.filter(F.col("status_code") == 200))
    rows = per_page.select("page_id", "fetched_at", F.posexplode("rows").alias("pos", "v"))
    cols = {c: F.col(f"v.{c}") for c in EXTRACTED_COLUMNS if c != "scraped_at"}
    cols["scraped_at"] = stamp if stamp is not None else F.col("fetched_at")
    return rows.select(
        F.col("v.item_number").alias("item_number"), *[v.alias(k) for k, v in cols.items()],
        F.array(*[F.lit(c) for c in EXTRACTED_COLUMNS]).alias("present"),
        F.struct("fetched_at", "page_id", "pos").alias("ord"))


def unwritten(table: DataFrame) -> DataFrame:
    """A variant table that no page of the stream has written to yet."""
    return table.select(*MERGED_COLUMNS).withColumn("last_page", F.lit(None).cast("struct<fetched_at:timestamp,page_id:bigint,pos:int>"))


def merge_in_order(table: DataFrame, writes: DataFrame, used_ids: DataFrame | None = None) -> DataFrame:
    """Drop stubs of URLs that gave rows, then upsert the rows; only writes that are not older than an item's last one count.

    ``used_ids`` (variant_id) names ids that new items must stay above, where ``table`` is a part of the whole.
    """
    known = table.filter(F.col("last_page").isNotNull()).groupBy("item_number").agg(F.max("last_page").alias("last_page"))
    writes = writes.join(known, "item_number", "left").filter(F.col("last_page").isNull() | (F.col("ord") >= F.col("last_page")))
    writes = checkpointed(writes.drop("last_page"))
    last = known.unionByName(writes.select("item_number", F.col("ord").alias("last_page"))).groupBy("item_number").agg(
        F.max("last_page").alias("last_page"))
    kept = drop_stubs(table.drop("last_page"), writes.select("product_group_url"))
    folded = fold_writes(writes, order="ord", columns=EXTRACTED_COLUMNS)
    return upsert(kept, folded, EXTRACTED_COLUMNS, table if used_ids is None else used_ids).join(last, "item_number", "left")


def part_of(item_number: str = "item_number") -> Column:
    return F.pmod(F.xxhash64(item_number), F.lit(PARTS)).cast("int")


class PartedTable:
    """The variant table under a folder, in parts with versions of their own."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def read(self, below: int, parts: set[int] | None = None) -> DataFrame:
        """The rows of all parts, or of some, as of the versions before ``below``."""
        folders = [f for part, f in latest_parts(self.spark, self.root, below).items() if parts is None or part in parts]
        return self.spark.read.schema(self.schema).parquet(*folders).filter("item_number is not null")

    def write(self, rows: DataFrame, version: int, parts: set[int]) -> None:
        # A row without an item number keeps a place for parts that have no rows left.
        places = self.spark.createDataFrame([(part,) for part in sorted(parts)], "part int")
        rows = rows.withColumn("part", part_of()).unionByName(places, allowMissingColumns=True)
        rows.repartition("part").write.partitionBy("part").parquet(new_attempt(f"{self.root}/v={version}"))

    def start(self, rows: DataFrame) -> None:
        """Write version 0, unless an earlier run did."""
        self.schema = rows.schema
        if committed(self.spark, f"{self.root}/v=0") is None:
            self.write(rows, 0, set(range(PARTS)))

    def merge(self, writes: DataFrame, version: int) -> None:
        """Write ``version`` of the parts that the writes, or the stubs that they replace, lie in."""
        whole = self.read(version)
        stubs = whole.filter("extraction_method = 'json-ld'").join(writes.select("product_group_url").distinct(), "product_group_url", "left_semi")
        touched = writes.select(part_of().alias("p")).unionByName(stubs.select(part_of().alias("p"))).distinct()
        parts = {r["p"] for r in touched.collect()}  # PARTS numbers at most
        if parts:
            self.write(merge_in_order(self.read(version, parts), writes, whole.select("variant_id")), version, parts)


def run_page_stream(spark: SparkSession, base_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files: int | None = None) -> DataFrame:
    prepare(spark)
    table = PartedTable(spark, out_dir)
    table.start(unwritten(decoded_catalog(spark, base_dir)))
    pages = stream_table(spark, base_dir, "product_pages", max_files).select(*PAGE_COLUMNS)

    def step(batch: DataFrame, batch_id: int) -> None:
        table.merge(checkpointed(page_writes(batch)), batch_id + 1)

    query = (pages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read(sys.maxsize).select(*MERGED_COLUMNS)


def stream_extract_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_work_dir(spark, "page-stream")
    table = run_page_stream(spark, base_dir, f"{root}/table", f"{root}/checkpoint")
    return table.select("item_number", "product_group_url", "product_name", "price", "availability",
                        "specifications", "extraction_method", "validation_status")
