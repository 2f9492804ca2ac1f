"""Price and stock history of items, from the log of writes to the variant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import prepare
from vitrine.sources.tables import read_table


def offer_periods(writes: DataFrame) -> DataFrame:
    """Periods in which an item's price tiers and availability stayed the same.

    Listing writes are left out, since listing prices can differ from item prices. A write changes the fields
    that its ``present`` names, others keep their value. Of writes at one time only the state after the last
    counts. ``valid_to`` is null for an item's last period; ``observations`` counts its distinct write times.
    """
    rows = writes.filter(~F.coalesce(F.col("extraction_method") == "json-ld", F.lit(False)))
    by_time = Window.partitionBy("item_number").orderBy("scraped_at", "write_id")

    def latest(column: str):
        """The value of the last write that names the column; wrapped, so that a null it wrote counts."""
        return F.last(F.when(F.array_contains("present", column), F.struct(F.col(column).alias("v"))), ignorenulls=True).over(by_time)["v"]

    state = rows.select("item_number", "scraped_at", F.lead("scraped_at").over(by_time).alias("next"),
                        latest("price").alias("price"), latest("availability").alias("availability"))
    state = state.filter(F.col("next").isNull() | (F.col("next") > F.col("scraped_at")))
    price = F.coalesce("price", F.create_map().cast("map<string,string>"))
    # Maps are compared as sorted entries.
    state = state.withColumn("price", price).withColumn("offer", F.struct(F.array_sort(F.map_entries("price")), "availability"))
    in_turn = Window.partitionBy("item_number").orderBy("scraped_at")
    starts = ~F.lag("offer").over(in_turn).eqNullSafe(F.col("offer"))
    runs = state.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_turn))
    periods = runs.groupBy("item_number", "run").agg(
        F.min("scraped_at").alias("valid_from"), F.min_by("price", "scraped_at").alias("price"), F.first("availability").alias("availability"),
        F.count("*").alias("observations"))
    after = F.lead("valid_from").over(Window.partitionBy("item_number").orderBy("run"))
    return periods.select("item_number", "valid_from", after.alias("valid_to"), "price", "availability", "observations")


def item_offer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    columns = ["write_id", "item_number", "scraped_at", "present", "extraction_method", "price", "availability"]
    return offer_periods(read_table(spark, base_dir, "variant_writes", columns))
