"""Job-table updates and regression checks that combine several inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.jobs import apply_status_changes, insert_ignore, latest_status, read_events
from vitrine.operators.pages import fetch_outcomes, read_pages
from vitrine.operators.product import explode_rows, extract_pages, latest_fetches
from vitrine.plans.indexing import checkpointed
from vitrine.session import prepare
from vitrine.sources.sitemap import category_jobs, locs, parse_sitemaps, DEFAULT_TARGETS
from vitrine.sources.tables import narrowed, read_table
from vitrine.sources.variants import decode_map, read_variants


def job_insert_ignore(spark: SparkSession, base_dir: str, targets: list[str] | None = None) -> DataFrame:
    """Job table after adding the sitemap's category URLs that are not known yet."""
    prepare(spark)
    existing = latest_status(read_events(spark, base_dir))
    docs = read_table(spark, base_dir, "sitemap_docs", ["sitemap_id", "fetched_at", "xml"])
    candidates = category_jobs(locs(parse_sitemaps(docs)), targets or DEFAULT_TARGETS)
    return insert_ignore(existing, candidates)


def job_status_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job table after applying the product fetch outcomes as one batch of status changes."""
    prepare(spark)
    base = latest_status(read_events(spark, base_dir))
    per_page = extract_pages(read_pages(spark, base_dir))
    changes = fetch_outcomes(per_page).select(
        "url", "status", "error", F.col("fetched_at").alias("changed_at"), F.struct("fetched_at", "page_id").alias("order"))
    return apply_status_changes(base, changes)


# Columns compared by the regression check.
CHECKED_FIELDS = ["item_number", "product_name", "manufacturer_number", "availability", "unit_size", "price"]


def compared_rows(expected: DataFrame, got: DataFrame, key: str) -> DataFrame:
    """Per ``key`` of ``expected``: rows expected and extracted, those missing and extra, and the status.

    One aggregation gives each key two sums of row hashes, which don't depend on the order of the rows. Only
    keys whose sums differ have their rows compared one by one.
    """
    both = expected.withColumn("_side", F.lit(0)).unionByName(got.withColumn("_side", F.lit(1)))
    own, row = F.col("_side") == 0, F.struct(*expected.columns)
    hashes = [F.xxhash64(row).cast("decimal(38,0)"), F.xxhash64(F.lit("again"), row).cast("decimal(38,0)")]
    keys = both.groupBy(key).agg(F.count_if(own).alias("expected"), F.count_if(~own).alias("extracted"), *[
        F.sum(F.when(own, h).otherwise(-h)).alias(f"_h{i}") for i, h in enumerate(hashes)]).filter("expected > 0")
    keys = checkpointed(keys.withColumn("_differs", (F.col("_h0") != 0) | (F.col("_h1") != 0)))
    surplus = both.join(keys.filter("_differs").select(key), key, "left_semi").groupBy(*expected.columns).agg(
        F.sum(F.when(own, 1).otherwise(-1)).alias("_n")).groupBy(key).agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("extra"))
    return keys.join(surplus, key, "left").fillna(0, ["missing", "extra"]).select(
        key, "expected", "extracted", "missing", "extra", F.when(F.col("_differs"), "diverged").otherwise("match").alias("status"))


def known_pages_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression check of page extraction against the stored rows of the same pages.

    The known pages are the product URLs whose stored rows came from markup extraction.
    Per URL: expected and extracted row counts, rows missing from the extraction, extra rows,
    and ``status`` 'match' or 'diverged'. Rows are compared on item number, name,
    manufacturer number, availability, unit size and price map (as sorted JSON).
    """
    prepare(spark)
    stored = read_variants(spark, base_dir, ["product_group_url", "extraction_method", *CHECKED_FIELDS])
    stored = stored.filter(F.col("extraction_method") == "css-selector")

    def checked(rows: DataFrame, price: Column) -> DataFrame:
        return rows.select("product_group_url", *[c for c in CHECKED_FIELDS if c != "price"], F.to_json(F.array_sort(F.map_entries(price))).alias("price"))

    expected = checkpointed(checked(stored, decode_map(F.col("price"))))
    fetches = latest_fetches(read_pages(spark, base_dir, ["page_id", "url", "fetched_at"]).join(
        expected.select(F.col("product_group_url").alias("url")).distinct(), "url", "left_semi"))
    wanted = checkpointed(fetches)
    per_page = extract_pages(narrowed(read_pages(spark, base_dir), wanted)).join(wanted, "page_id", "left_semi")
    got = checkpointed(checked(explode_rows(per_page.filter("status_code = 200")), F.col("price")))
    return compared_rows(expected, got, "product_group_url")
