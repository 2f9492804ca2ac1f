"""Page-level queries over fetched product pages: latest fetch, change detection, fetch
outcomes, group attributes, images, embedded data, price text, option tables, clean text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import markup as M
from vitrine.functions.page_tables import CLEAN_TEXT, OPTION_ROWS
from vitrine.functions.urls import last_path_part
from vitrine.operators.product import PAGE_COLUMNS, extract_pages, with_live
from vitrine.session import prepare
from vitrine.sources.tables import read_table, spread


def read_pages(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or PAGE_COLUMNS
    df = read_table(spark, base_dir, "product_pages", cols)
    return spread(df) if "html" in cols else df


def latest_page_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent fetch of each URL and the number of fetches (html is not read)."""
    prepare(spark)
    pages = read_pages(spark, base_dir, ["page_id", "url", "status_code", "fetched_at"])
    latest = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "status_code")).alias("l"), F.count("*").alias("fetches"))
    return latest.select("url", "l.page_id", "l.status_code", "l.fetched_at", "fetches")


def changed_fetches(digests: DataFrame) -> DataFrame:
    """Fetches that are a URL's first or whose digest differs from the URL's previous fetch.

    ``digests`` holds page_id, url, fetched_at, d (digest) and n (length). The previous fetch
    comes from ``with_previous``, which never gathers one URL's fetches in one task.
    """
    from vitrine.operators.history import with_previous

    paired = with_previous(digests, ["url"], ["fetched_at", "page_id"], F.struct("d", "n"))
    prev = F.col("prev")
    reason = F.when(prev.isNull(), F.lit("new")).when((prev["d"] != F.col("d")) | (prev["n"] != F.col("n")),
                                                       F.lit("changed"))
    return paired.select("page_id", "url", reason.alias("reason")).filter(F.col("reason").isNotNull())


def changed_pages_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches that are a URL's first or whose html differs from the previous fetch.

    Pages are compared by SHA-256 digest and length, computed where the page is read, so
    only digests (not html) are shuffled to line fetches up per URL.
    """
    prepare(spark)
    pages = read_pages(spark, base_dir)
    digests = pages.select("page_id", "url", "fetched_at", F.sha2(F.col("html"), 256).alias("d"),
                           F.length("html").alias("n"))
    return changed_fetches(digests)


def fetch_outcomes(per_page: DataFrame) -> DataFrame:
    code = F.col("status_code")
    n = F.size("rows").cast("long")
    status = (F.when(code == 404, "skipped_404").when(code != 200, "tier2_failed")
              .when(n > 0, "tier2_complete").otherwise("tier2_failed"))
    error = (F.when(code == 404, None).when(code != 200, F.concat(F.lit("HTTP "), code.cast("string")))
             .when(n > 0, None).otherwise(F.lit("No variants extracted")))
    return per_page.select("page_id", "url", status.alias("status"), error.alias("error"),
                           F.when(code == 200, n).otherwise(F.lit(0).cast("long")).alias("variants"), "fetched_at")


def product_page_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return fetch_outcomes(extract_pages(read_pages(spark, base_dir))).drop("fetched_at")


def selector_health(per_page: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Per day: which way the product pages gave their rows, and an alert when too few gave any.

    Every 200 fetch counts by itself. ``alert`` is set when the share of pages with rows is below ``min_share``.
    """
    path = F.when(F.size("rows") == 0, "none").otherwise(F.col("path_used"))
    classes = {"embedded": "live", "markup": "markup", "stub": "stub", "none": "none"}
    days = per_page.filter(F.col("status_code") == 200).select(F.to_date("fetched_at").alias("day"), path.alias("path")).groupBy("day").agg(
        F.count("*").alias("pages"), *[F.count_if(F.col("path") == used).alias(name) for name, used in classes.items()])
    share = (F.col("pages") - F.col("none")) / F.col("pages")
    return days.withColumn("success_share", share).withColumn("alert", F.col("success_share") < min_share)


def selector_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return selector_health(extract_pages(read_pages(spark, base_dir)))


def product_group_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    pages = read_pages(spark, base_dir, ["page_id", "status_code", "html"]).filter(F.col("status_code") == 200)
    fields = M.page_fields(F.col("html"), "group_name", "brand", "description", "from_price", "image_urls")
    return pages.select("page_id", fields.alias("f")).select("page_id", "f.*")


def page_image_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    pages = read_pages(spark, base_dir, ["page_id", "status_code", "html"]).filter(F.col("status_code") == 200)
    return pages.select("page_id", M.page_fields(F.col("html"), "image_urls")["image_urls"].alias("image_urls"))


def livedom_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embedded page data of every page that carries it, typed; parsed=false for bad JSON."""
    prepare(spark)
    pages = read_pages(spark, base_dir, ["page_id", "html"])
    d = with_live(pages, F.col("html")).select("page_id", F.col("live").alias("d")).filter("d.found")
    p = F.col("d.parsed")
    return d.select(
        "page_id", p.alias("parsed"),
        *[F.when(p, F.col(f"d.{c}")).alias(c) for c in ("product_group_name", "brand", "group_description", "from_price",
                                                       "image_urls")],
        F.when(p, F.col("d.n_variants")).alias("n_variants"))


def no_table_stub_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One placeholder variant per page whose embedded data lists no variants but has a name
    and a starting price."""
    prepare(spark)
    per_page = extract_pages(read_pages(spark, base_dir)).filter(F.col("stub_fields").isNotNull())
    s = F.col("stub_fields")
    return per_page.select(
        "page_id", F.col("url").alias("product_group_url"), last_path_part(F.col("url")).alias("item_number"),
        s["name"].alias("product_group_name"), s["name"].alias("product_name"),
        F.create_map(F.lit(""), s["from_price"]).alias("price"), F.lit("Out of Stock").alias("availability"))


def price_text_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity-price tiers of every extracted variant row of every 200 fetch."""
    prepare(spark)
    per_page = extract_pages(read_pages(spark, base_dir)).filter(
        (F.col("status_code") == 200) & F.col("path_used").isin("live", "markup"))
    rows = per_page.select("page_id", F.explode("rows").alias("v"))
    tiers = F.transform(F.map_entries(F.col("v.price")),
                        lambda e: F.struct(e["key"].try_cast("int").alias("qty"), e["value"].alias("price")))
    return rows.select("page_id", F.col("v.item_number").alias("item_number"), tiers.alias("tiers"))


def option_tables(pages: DataFrame) -> DataFrame:
    """Variant rows from generic option tables, where the page holds any (see ``functions.page_tables``)."""
    rows = M.read_pages(F.when(F.col("status_code") == 200, F.col("html")), {"rows": OPTION_ROWS})["rows"]
    rows = pages.select("page_id", F.col("url").alias("product_group_url"), F.explode(rows).alias("r"))
    return rows.select("page_id", "product_group_url", "r.*")


def html_table_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return option_tables(read_pages(spark, base_dir, ["page_id", "url", "status_code", "html"]))


def clean_text(html: Column) -> Column:
    """Readable main text for extraction requests: page furniture and blocks of reviews or related products
    removed, one text node per line."""
    return M.read_pages(html, {"text": CLEAN_TEXT})["text"]


def page_text_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    pages = read_pages(spark, base_dir, ["page_id", "url", "status_code", "html"]).filter(F.col("status_code") == 200)
    return pages.select("page_id", "url", clean_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text"))


# Reference SQL (DuckDB over the stored tables) for the fetch-history queries.
LATEST_PAGE_PER_URL_SQL = """
SELECT url, page_id, status_code, fetched_at, fetches FROM (
  SELECT url, page_id, status_code, fetched_at, count(*) OVER (PARTITION BY url) AS fetches,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM product_pages) WHERE rn = 1
"""

CHANGED_PAGES_ONLY_SQL = """
SELECT page_id, url, CASE WHEN prev IS NULL THEN 'new' ELSE 'changed' END AS reason FROM (
  SELECT page_id, url, html, row_number() OVER w AS k, lag(html) OVER w AS prev
  FROM product_pages WINDOW w AS (PARTITION BY url ORDER BY fetched_at, page_id))
WHERE k = 1 OR html IS DISTINCT FROM prev
"""
