"""Typed reads of the stored variant table (nested values are stored as JSON text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.json_text import json_list, json_map
from vitrine.session import prepare
from vitrine.sources.tables import read_table, spread

LIST_COLUMNS = ["category_hierarchy", "image_urls", "alternative_products"]
MAP_COLUMNS = ["price", "specifications"]


def with_specifications(df: DataFrame) -> DataFrame:
    """Older tables lack ``specifications``: add it with the empty-object default."""
    if "specifications" not in df.columns:
        return df.withColumn("specifications", F.lit("{}"))
    return df


def read_variants(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    df = with_specifications(read_table(spark, base_dir, "catalog_variants"))
    return spread(df.select(*columns) if columns else df)


def decode_list(text: Column) -> Column:
    """JSON array text -> array<string>; anything else -> NULL."""
    return json_list(text)


def decode_map(text: Column) -> Column:
    """JSON object text -> map<string,string> in document key order; anything else -> NULL."""
    return json_map(text)


def decode_variants(df: DataFrame) -> DataFrame:
    """JSON text columns become lists and maps; ``bad_<col>`` keeps text that did not decode."""
    df = with_specifications(df)
    decoded = {c: decode_list(F.col(c)) for c in LIST_COLUMNS if c in df.columns}
    decoded.update({c: decode_map(F.col(c)) for c in MAP_COLUMNS})
    bad = {f"bad_{c}": F.when(F.col(c).isNotNull() & expr.isNull(), F.col(c)) for c, expr in decoded.items()}
    return df.withColumns({**bad, **decoded})


def decode_variant_table(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    df = decode_variants(read_variants(spark, base_dir))
    return df.select(
        "variant_id", "item_number", "category_hierarchy", "image_urls", "alternative_products", "price",
        "specifications", "bad_category_hierarchy", "bad_image_urls", "bad_price", "bad_specifications",
    )


# Reference SQL (DuckDB over the stored tables): the typed read of the variant table.
DECODE_VARIANT_TABLE_SQL = """
WITH v AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(category_hierarchy) THEN json_type(category_hierarchy) = 'ARRAY' END, false) AS ok_c,
    coalesce(CASE WHEN json_valid(image_urls) THEN json_type(image_urls) = 'ARRAY' END, false) AS ok_i,
    coalesce(CASE WHEN json_valid(alternative_products) THEN json_type(alternative_products) = 'ARRAY' END, false) AS ok_a,
    coalesce(CASE WHEN json_valid(price) THEN json_type(price) = 'OBJECT' END, false) AS ok_p,
    coalesce(CASE WHEN json_valid(specifications) THEN json_type(specifications) = 'OBJECT' END, false) AS ok_s
  FROM catalog_variants)
SELECT variant_id, item_number,
  CASE WHEN ok_c THEN CAST(CAST(CASE WHEN ok_c THEN category_hierarchy END AS JSON) AS VARCHAR[]) END AS category_hierarchy,
  CASE WHEN ok_i THEN CAST(CAST(CASE WHEN ok_i THEN image_urls END AS JSON) AS VARCHAR[]) END AS image_urls,
  CASE WHEN ok_a THEN CAST(CAST(CASE WHEN ok_a THEN alternative_products END AS JSON) AS VARCHAR[]) END
    AS alternative_products,
  CASE WHEN ok_p THEN CAST(CAST(CASE WHEN ok_p THEN price END AS JSON) AS MAP(VARCHAR, VARCHAR)) END AS price,
  CASE WHEN ok_s THEN CAST(CAST(CASE WHEN ok_s THEN specifications END AS JSON) AS MAP(VARCHAR, VARCHAR)) END
    AS specifications,
  CASE WHEN NOT ok_c THEN category_hierarchy END AS bad_category_hierarchy,
  CASE WHEN NOT ok_i THEN image_urls END AS bad_image_urls,
  CASE WHEN NOT ok_p THEN price END AS bad_price,
  CASE WHEN NOT ok_s THEN specifications END AS bad_specifications
FROM v
"""
