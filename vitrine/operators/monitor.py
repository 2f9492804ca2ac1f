"""Monitoring and reporting over the variant table and the job log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import availability as A
from vitrine.operators.jobs import latest_status, read_events
from vitrine.session import prepare
from vitrine.sources.variants import decode_map, read_variants


def half_even_share(part: Column, total: Column) -> Column:
    """part / total * 100 rounded to one decimal, ties to even, computed exactly on integers."""
    scaled = part.cast("decimal(38,0)") * 1000
    q = F.floor(scaled / total).cast("long")
    r = scaled - q * total
    up = (2 * r > total) | ((2 * r == total) & (q % 2 == 1))
    return F.when(total == 0, F.lit(0.0)).otherwise((q + F.when(up, 1).otherwise(0)) / F.lit(10.0))


def summary(df: DataFrame) -> DataFrame:
    """One row: totals by validation status and extraction method, and the fallback share."""
    status, method = F.col("validation_status"), F.col("extraction_method")
    agg = df.agg(
        F.count("*").alias("total"),
        F.count_if(status == "valid").alias("valid"),
        F.count_if(status == "warning").alias("warning"),
        F.count_if(status == "invalid").alias("invalid"),
        F.count_if(method == "css-selector").alias("css"),
        F.count_if(method == "llm-fallback").alias("llm"),
        F.count_if(method == "json-ld").alias("jsonld"),
    )
    return agg.withColumn("fallback_pct", half_even_share(F.col("llm"), F.col("total")).cast("double"))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return summary(read_variants(spark, base_dir, ["validation_status", "extraction_method"]))


def status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job counts by current status, product counts by validation status and method, total.

    The three variant-table counts come from one scan with grouping sets.
    """
    prepare(spark)
    jobs = latest_status(read_events(spark, base_dir)).groupBy("status").count().select(
        F.lit("jobs").alias("section"), F.col("status").alias("name"), F.col("count").alias("n"))
    variants = read_variants(spark, base_dir, ["validation_status", "extraction_method"])
    sets = variants.groupingSets(
        [["validation_status"], ["extraction_method"], []], "validation_status", "extraction_method"
    ).agg(F.grouping_id().alias("gid"), F.count("*").alias("n"))
    counts = sets.select(
        F.when(F.col("gid") == 1, "validation").when(F.col("gid") == 2, "method").otherwise("total").alias("section"),
        F.when(F.col("gid") == 1, F.col("validation_status")).when(F.col("gid") == 2, F.col("extraction_method"))
        .otherwise(F.lit("products")).alias("name"),
        "n",
    )
    return jobs.unionByName(counts).orderBy(F.col("section").asc_nulls_first(), F.col("name").asc_nulls_first())


def llm_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    df = read_variants(spark, base_dir, ["variant_id", "item_number", "product_group_url", "product_name",
                                         "validation_status", "extraction_method"])
    return df.filter(F.col("extraction_method") == "llm-fallback").drop("extraction_method")


def method_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct product groups per extraction method (NULL is its own row), with share."""
    prepare(spark)
    df = read_variants(spark, base_dir, ["extraction_method", "product_group_url"])
    per = df.groupBy("extraction_method", "product_group_url").count()
    out = per.groupBy("extraction_method").agg(F.sum("count").alias("rows"), F.count("product_group_url").alias("groups"))
    # The aggregated frame has one row per method (a handful), so a global window is cheap.
    return out.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def distinct_product_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    df = read_variants(spark, base_dir, ["product_group_url", "extraction_method"])
    return df.groupBy("product_group_url").agg(
        F.count("*").alias("variants"), F.array_sort(F.collect_set("extraction_method")).alias("methods"))


def spec_keys(specs_text: Column) -> Column:
    """Keys of the specifications JSON object in stored order; NULL/empty/bad text -> []."""
    return F.coalesce(F.map_keys(decode_map(specs_text)), F.array().cast("array<string>"))


def spec_variety(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product group: rows, distinct spec keys (sorted) and rows without keys.

    Keys are made distinct per group before they are collected, so a row holds a group's
    vocabulary and never its key lists.
    """
    prepare(spark)
    df = read_variants(spark, base_dir, ["product_group_name", "specifications"]).select(
        "product_group_name", spec_keys(F.col("specifications")).alias("keys"))
    # One row per variant (no key) and one per key of it; both are counted before the shuffle.
    each = df.select("product_group_name", F.size("keys").alias("n"),
                     F.explode(F.concat(F.array(F.lit(None).cast("string")), "keys")).alias("key"))
    per_key = each.groupBy("product_group_name", "key").agg(
        F.count("*").alias("rows"), F.count_if(F.col("n") == 0).alias("empty"))
    whole = F.col("key").isNull()
    return per_key.groupBy("product_group_name").agg(
        F.sum(F.when(whole, F.col("rows"))).alias("variants"), F.count("key").alias("distinct_keys"),
        F.array_sort(F.collect_list("key")).alias("keys"), F.sum(F.when(whole, F.col("empty"))).alias("empty_specs"))


def availability_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    df = read_variants(spark, base_dir, ["availability"]).select(A.clean(F.col("availability")).alias("availability"))
    out = df.groupBy("availability").agg(F.count("*").alias("rows"))
    return out.withColumn("known", F.col("availability").isNull() | F.col("availability").isin(*A.KNOWN_VALUES))


# --- planned semantic checks ---------------------------------------------------------------

# Prices at or below this are treated as scrape errors.
TINY_PRICE = 0.05
PLACEHOLDER_BRANDS = ["N/A", "NA", "n/a", "None", "null", "-"]


def quality_checks(df: DataFrame) -> DataFrame:
    """Semantic checks on decoded variant rows; each failed check adds a note.

    invalid: item number that looks like a price; a price above zero but tiny; 'In stock'
    with a zero price. warning: a placeholder brand ('N/A' and the like) as brand or written
    into the product name; a variant name equal to its group name; no price on an item that
    is not a special order.
    """
    prices = F.transform(F.map_values(F.coalesce(F.col("price"), F.create_map().cast("map<string,string>"))),
                         lambda p: F.regexp_replace(p, ",", "").try_cast("double"))
    min_price = F.array_min(F.filter(prices, lambda p: p.isNotNull()))
    avail = F.lower(F.coalesce(F.col("availability"), F.lit("")))
    invalid_checks = [
        (F.col("item_number").rlike(r"^\s*\$?\d+\.\d{2}\s*$"), "item number looks like a price"),
        ((min_price > 0) & (min_price <= TINY_PRICE), "implausibly small price"),
        (avail.startswith("in stock") & (min_price == 0), "in stock with a zero price"),
    ]
    warning_checks = [
        (F.coalesce(F.col("brand").isin(*PLACEHOLDER_BRANDS), F.lit(False))
         | F.coalesce(F.col("product_name"), F.lit("")).rlike(r"(^|\s)N/A(\s|$)"),
         "placeholder brand"),
        (F.lower(F.trim(F.col("product_name"))) == F.lower(F.trim(F.col("product_group_name"))),
         "variant name equals group name"),
        ((F.coalesce(F.size(F.col("price")), F.lit(0)) <= 0) & ~avail.contains("special order"),
         "missing price"),
    ]
    inv = F.filter(F.array(*[F.when(c, F.lit(n)) for c, n in invalid_checks]), lambda x: x.isNotNull())
    warn = F.filter(F.array(*[F.when(c, F.lit(n)) for c, n in warning_checks]), lambda x: x.isNotNull())
    status = F.when(F.size(inv) > 0, F.lit("invalid")).when(F.size(warn) > 0, F.lit("warning")).otherwise(F.lit("valid"))
    notes = F.array_join(F.concat(inv, warn), "; ")
    return df.withColumns({"quality_status": status, "quality_notes": F.when(notes != "", notes)})


def quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    df = read_variants(spark, base_dir, ["variant_id", "item_number", "product_name", "product_group_name", "brand",
                                         "price", "availability", "validation_status"])
    df = df.withColumn("price", decode_map(F.col("price")))
    return quality_checks(df).select("variant_id", "item_number", "validation_status", "quality_status", "quality_notes")


# Reference SQL (DuckDB over the stored tables) for the monitoring queries.
LLM_ROWS_SQL = """
SELECT variant_id, item_number, product_group_url, product_name, validation_status
FROM catalog_variants WHERE extraction_method = 'llm-fallback'
"""

METHOD_MIX_SQL = """
SELECT extraction_method, count(*) AS rows, count(DISTINCT product_group_url) AS groups,
       count(*) / sum(count(*)) OVER () AS share
FROM catalog_variants GROUP BY extraction_method
"""

RUN_SUMMARY_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE validation_status = 'valid') AS valid,
         count(*) FILTER (WHERE validation_status = 'warning') AS warning,
         count(*) FILTER (WHERE validation_status = 'invalid') AS invalid,
         count(*) FILTER (WHERE extraction_method = 'css-selector') AS css,
         count(*) FILTER (WHERE extraction_method = 'llm-fallback') AS llm,
         count(*) FILTER (WHERE extraction_method = 'json-ld') AS jsonld
  FROM catalog_variants)
SELECT total, valid, warning, invalid, css, llm, jsonld,
       CASE WHEN total = 0 THEN 0.0 ELSE
         ((llm * 1000) // total
          + CASE WHEN 2 * (llm * 1000 - ((llm * 1000) // total) * total) > total THEN 1
                 WHEN 2 * (llm * 1000 - ((llm * 1000) // total) * total) = total
                      AND ((llm * 1000) // total) % 2 = 1 THEN 1 ELSE 0 END) / 10.0 END AS fallback_pct
FROM c
"""

DISTINCT_PRODUCT_URLS_SQL = """
SELECT product_group_url, count(*) AS variants,
       coalesce(list_sort(list_distinct(list(extraction_method) FILTER (WHERE extraction_method IS NOT NULL))),
                []::VARCHAR[]) AS methods
FROM catalog_variants GROUP BY product_group_url
"""

STATUS_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
latest AS (SELECT url, arg_max_null(status, (event_ts, event_id)) AS status FROM e GROUP BY url)
SELECT section, name, n FROM (
  SELECT 'jobs' AS section, status AS name, count(*) AS n FROM latest GROUP BY status
  UNION ALL SELECT 'validation', validation_status, count(*) FROM catalog_variants GROUP BY validation_status
  UNION ALL SELECT 'method', extraction_method, count(*) FROM catalog_variants GROUP BY extraction_method
  UNION ALL SELECT 'total', 'products', count(*) FROM catalog_variants)
ORDER BY section NULLS FIRST, name NULLS FIRST
"""

# Keys of a stored specifications text in document order; NULL, non-object or bad text -> [].
_SPEC_KEYS_SQL = ("CASE WHEN coalesce(CASE WHEN json_valid(specifications) THEN json_type(specifications) = 'OBJECT' END, "
                  "false) THEN json_keys(specifications) ELSE []::VARCHAR[] END")

SPEC_VARIETY_SQL = f"""
WITH r AS (SELECT product_group_name, {_SPEC_KEYS_SQL} AS keys FROM catalog_variants)
SELECT product_group_name, count(*) AS variants,
       CAST(len(list_distinct(flatten(list(keys)))) AS BIGINT) AS distinct_keys,
       list_sort(list_distinct(flatten(list(keys)))) AS keys,
       count(*) FILTER (WHERE len(keys) = 0) AS empty_specs
FROM r GROUP BY product_group_name
"""

AVAILABILITY_CLEAN_SQL = """
WITH m AS (
  SELECT variant_id, availability,
         nullif(CASE WHEN regexp_matches(availability, '^https?://(www\\.)?schema\\.org/') THEN
           CASE split_part(availability, '/', -1)
             WHEN 'InStock' THEN 'In Stock' WHEN 'OutOfStock' THEN 'Out of Stock'
             WHEN 'PreOrder' THEN 'Special Order' WHEN 'BackOrder' THEN 'Backorder'
             WHEN 'LimitedAvailability' THEN 'In Stock' ELSE split_part(availability, '/', -1) END
           ELSE availability END, '') AS schema_mapped
  FROM catalog_variants),
c AS (
  SELECT *, CASE WHEN contains(schema_mapped, chr(10))
                 THEN regexp_replace(regexp_replace(schema_mapped, '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g')
                 ELSE schema_mapped END AS collapsed
  FROM m)
SELECT variant_id, availability, schema_mapped,
       nullif(trim(replace(trim(replace(trim(replace(coalesce(collapsed, ''), 'Notify Me', ''), ' ,|'),
                                        'Add to Cart', ''), ' ,|'), 'Email Me', ''), ' ,|'), '') AS cleaned
FROM c
"""

AVAILABILITY_LOOKUP_SQL = f"""
SELECT cleaned AS availability, count(*) AS rows,
       cleaned IS NULL OR cleaned IN ('In Stock', 'Out of Stock', 'Backorder', 'Special Order') AS known
FROM ({AVAILABILITY_CLEAN_SQL}) GROUP BY cleaned
"""
