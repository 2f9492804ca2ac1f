"""Which product pages to fetch again, and where product URLs get lost on their way to the exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import strip_ws
from vitrine.operators.export import publishable
from vitrine.operators.jobs import latest_status, read_events
from vitrine.operators.listing import read_listing_pages, stub_rows
from vitrine.operators.pages import fetch_outcomes, latest_page_per_url, read_pages
from vitrine.operators.product import extract_pages, latest_fetches, product_page_extract
from vitrine.plans.indexing import checkpointed
from vitrine.plans.write_back import status_events
from vitrine.session import new_work_dir, prepare
from vitrine.sources.sitemap import locs, parse_sitemaps
from vitrine.sources.tables import narrowed, read_table, write_table
from vitrine.sources.variants import read_variants


def last_modified(loc_rows: DataFrame) -> DataFrame:
    """Per URL the latest valid date that a sitemap gives for it."""
    day = F.substring(strip_ws(F.col("lastmod")), 1, 10)
    date = F.when(day.rlike(r"^\d{4}-\d\d-\d\d$"), day.try_cast("date"))
    return loc_rows.groupBy(F.col("loc").alias("url")).agg(F.max(date).alias("lastmod"))


def due_pages(fetched: DataFrame, modified: DataFrame) -> DataFrame:
    """URLs to fetch again: changed on the day of their last fetch or later, else failed the last time.

    ``fetched`` has url, status and last_fetched of each URL's latest fetch. A page that is gone is due only
    when the sitemap says it changed.
    """
    known = fetched.join(modified, "url", "left")
    reason = F.when(F.col("lastmod") >= F.to_date("last_fetched"), "modified").when(F.col("status") == "tier2_failed", "failed")
    return known.select("url", reason.alias("reason"), "lastmod", "last_fetched").filter("reason is not null")


def _sitemap_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return locs(parse_sitemaps(read_table(spark, base_dir, "sitemap_docs", ["sitemap_id", "fetched_at", "xml"])))


def recrawl_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write events that put the due URLs back on the product worklist, and return these URLs with the reason."""
    prepare(spark)
    latest = checkpointed(latest_fetches(read_pages(spark, base_dir, ["page_id", "url", "fetched_at"])))
    per_page = extract_pages(narrowed(read_pages(spark, base_dir), latest)).join(latest, "page_id", "left_semi")
    fetched = fetch_outcomes(per_page).select("url", "status", F.col("fetched_at").alias("last_fetched"))
    work = new_work_dir(spark, "recrawl")
    due = write_table(due_pages(fetched, last_modified(_sitemap_rows(spark, base_dir))), f"{work}/due")
    events, now = read_events(spark, base_dir), F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    again = due.select("url", F.lit("tier1_complete").alias("status"), F.lit(None).cast("string").alias("error"))
    write_table(status_events(again, latest_status(events), events, now), f"{work}/job_events")
    return due


def catalog_coverage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product URL: how often each step has it, from the sitemap to the exports, and the first step that lost it."""
    prepare(spark)

    def counted(rows: DataFrame, url: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(url).alias("url")).agg(F.count("*").alias(name))

    variants = read_variants(spark, base_dir, ["product_group_url", "extraction_method", "validation_status"])
    stored = variants.groupBy(F.col("product_group_url").alias("url")).agg(
        F.count_if(~F.coalesce(F.col("extraction_method") == "json-ld", F.lit(False))).alias("stored"))
    jobs = read_events(spark, base_dir).filter("job_type = 'product'").select("url").distinct()
    steps = [counted(stub_rows(read_listing_pages(spark, base_dir)), "product_group_url", "listings"),
             latest_page_per_url(spark, base_dir).select("url", F.col("status_code").alias("fetch_status")),
             counted(product_page_extract(spark, base_dir), "product_group_url", "extracted"), stored,
             counted(publishable(variants), "product_group_url", "exported")]
    urls = jobs
    for step in steps:
        urls = urls.join(step, "url", "full_outer")
    named = _sitemap_rows(spark, base_dir).select(F.col("loc").alias("url"), F.lit(True).alias("in_sitemap")).distinct()
    urls = urls.filter("url != ''").join(named, "url", "left").fillna(False, ["in_sitemap"]).fillna(0, ["listings", "extracted", "stored", "exported"])
    lost = (F.when(F.col("exported") > 0, None).when(F.col("listings") == 0, "listing").when(~F.col("fetch_status").eqNullSafe(200), "fetch")
            .when(F.col("extracted") == 0, "extract").when(F.col("stored") == 0, "store").otherwise("export"))
    return urls.select("url", "in_sitemap", "listings", "fetch_status", "extracted", "stored", "exported", lost.alias("lost_at"))
