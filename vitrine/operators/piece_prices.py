"""What one piece costs per brand within a category, whatever the pack size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.export import publishable
from vitrine.plans.indexing import checkpointed, running_total
from vitrine.session import prepare
from vitrine.sources.variants import decode_list, decode_map, read_variants

KEY = ["category", "unit", "brand"]


def piece_prices(df: DataFrame) -> DataFrame:
    """KEY and ``piece``, the price of one piece at the smallest quantity, of variants with a pack size and a price."""
    path, price = decode_list(F.col("category_hierarchy")), decode_map(F.col("price"))
    rows = df.select("brand", F.array_join(F.when(F.size(path) > 0, path), " / ", "None").alias("category"), price.alias("price"),
                     F.regexp_extract("unit_size", r"(?s)^(\d+)/.+$", 1).try_cast("decimal(38,0)").alias("pieces"),
                     F.regexp_extract("unit_size", r"(?s)^\d+/(.+)$", 1).alias("unit"))
    tiers = F.transform(F.map_entries("price"), lambda e: F.struct(e["key"].try_cast("decimal(38,0)").alias("quantity"), e["value"].alias("amount")))
    whole = (F.size("price") > 0) & F.forall(F.map_keys("price"), lambda k: k.rlike(r"^\d+$"))
    amount = F.replace(F.when(whole, F.array_min(tiers))["amount"], F.lit(","), F.lit(""))
    amount = F.when(amount.rlike(r"^\d+(\.\d+)?$"), amount.cast("double"))
    return rows.filter("category is not null and pieces > 0").withColumn("amount", amount).filter("amount > 0").select(
        *KEY, (F.col("amount") / F.col("pieces").cast("double")).alias("piece"))


def brand_comparison(pieces: DataFrame) -> DataFrame:
    """Per KEY: variants, the lowest and the median piece price, and the lowest against the category's best.

    The median is exact and needs no group in one task: equal prices are counted first, and a running total of the
    counts in order of key and price ranks them.
    """
    counts = pieces.groupBy(*KEY, "piece").agg(F.count("*").alias("n"))
    ranked = checkpointed(running_total(counts, [*KEY, "piece"], "n", "upto"))
    keys = ranked.groupBy(*KEY).agg(F.sum("n").alias("variants"), F.min("piece").alias("lowest"), F.min(F.col("upto") - F.col("n")).alias("before"))
    both = ranked.alias("r").join(keys.alias("k"), [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in KEY])
    half = F.when((F.col("upto") - F.col("before")) * 2 >= F.col("variants"), F.col("piece"))
    out = both.groupBy(*[F.col(f"k.{c}").alias(c) for c in KEY], "variants", "lowest").agg(F.min(half).alias("median"))
    best = F.min("lowest").over(Window.partitionBy("category", "unit"))
    return out.withColumn("ratio", F.col("lowest") / best)


def brand_piece_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    columns = ["extraction_method", "validation_status", "brand", "category_hierarchy", "unit_size", "price"]
    return brand_comparison(piece_prices(publishable(read_variants(spark, base_dir, columns))))


# Reference SQL (DuckDB over the stored tables): piece prices per brand, medians without interpolation.
BRAND_PIECE_PRICES_SQL = r"""
WITH v AS (
  SELECT brand, regexp_extract(unit_size, '(?s)^(\d+)/.+$', 1) AS pieces, regexp_extract(unit_size, '(?s)^\d+/(.+)$', 1) AS unit,
         CASE WHEN json_valid(category_hierarchy) THEN CASE WHEN json_type(category_hierarchy) = 'ARRAY' THEN category_hierarchy END END AS path,
         CASE WHEN json_valid(price) THEN CASE WHEN json_type(price) = 'OBJECT' THEN price END END AS price
  FROM catalog_variants WHERE extraction_method = 'css-selector' AND validation_status <> 'invalid'),
k AS (SELECT *, list_sort(list_transform(json_keys(price), lambda x: TRY_CAST(x AS BIGINT)))[1] AS q FROM v
      WHERE pieces <> '' AND json_array_length(path) > 0 AND len(json_keys(price)) > 0
        AND len(list_filter(json_keys(price), lambda x: NOT regexp_full_match(x, '\d+'))) = 0),
p AS (SELECT array_to_string(CAST(path AS VARCHAR[]), ' / ') AS category, unit, brand, CAST(pieces AS DOUBLE) AS pieces,
             replace(json_extract_string(price, '$."' || q || '"'), ',', '') AS amount FROM k),
c AS (SELECT category, unit, brand, count(*) AS variants, min(CAST(amount AS DOUBLE) / pieces) AS lowest,
             quantile_disc(CAST(amount AS DOUBLE) / pieces, 0.5) AS median
      FROM p WHERE regexp_full_match(amount, '\d+(\.\d+)?') AND TRY_CAST(amount AS DOUBLE) > 0 AND pieces > 0 GROUP BY ALL)
SELECT *, lowest / min(lowest) OVER (PARTITION BY category, unit) AS ratio FROM c
"""
