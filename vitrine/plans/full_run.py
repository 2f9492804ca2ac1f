"""The whole catalogue run as restartable stages.

sitemaps -> category jobs -> listing stubs and promoted product jobs -> product page
write-back -> normalisation -> harmonisation -> CSV / JSON exports -> one-row summary.
Every stage writes its result as a try folder under the run folder and is committed by its
success marker; a rerun with the same folder reuses committed stages and continues with the
first unfinished one, without deleting anything an earlier try wrote.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.export import csv_rows, json_docs, list_json, map_json, publishable, write_csv, write_json_lines
from vitrine.operators.harmonize import harmonize_answers
from vitrine.operators.jobs import insert_ignore, latest_status, read_events, worklist
from vitrine.operators.listing import STUB_COLUMNS, listed_urls, listing_writes, promotions, upsert_promotions
from vitrine.operators.merge import MERGED_COLUMNS, as_writes, decoded_catalog, donor_paths, drop_stubs, fold_writes, upsert
from vitrine.operators.monitor import summary
from vitrine.operators.normalize import apply_answers
from vitrine.operators.pages import fetch_outcomes
from vitrine.operators.product import PAGE_COLUMNS, extract_pages, latest_fetches
from vitrine.plans.attempts import committed, new_attempt
from vitrine.plans.indexing import checkpointed
from vitrine.session import new_work_dir, prepare
from vitrine.sources.sitemap import DEFAULT_TARGETS, category_jobs, locs, parse_sitemaps
from vitrine.sources.tables import narrowed, read_table, spread
from vitrine.streaming.upsert import EXTRACTED_COLUMNS

def _stage(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialise a stage once; a stage with a committed try is read back instead."""
    done = committed(spark, path)
    if done is None:
        build().write.parquet(new_attempt(path))
        done = committed(spark, path)
    return spark.read.parquet(done)


def _export(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Write an export once; an export with a committed try is left as it is."""
    if committed(spark, path) is None:
        write(new_attempt(path))


def encode_variants(df: DataFrame) -> DataFrame:
    """Decoded variant table -> stored form (nested values as JSON text)."""
    return df.withColumns({
        "category_hierarchy": list_json(F.col("category_hierarchy")),
        "image_urls": list_json(F.col("image_urls")),
        "price": map_json(F.col("price")),
        "specifications": map_json(F.col("specifications")),
        "alternative_products": F.lit("[]"),
    })


def full_run(spark: SparkSession, base_dir: str, run_dir: str, targets: list[str] | None = None,
             run_ts: dt.datetime | None = None) -> DataFrame:
    prepare(spark)
    started = time.monotonic()
    targets = targets or DEFAULT_TARGETS
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = F.lit(run_ts).cast("timestamp")

    # 1. Discover: category URLs of the target categories join the job table.
    def jobs_after_discovery() -> DataFrame:
        docs = read_table(spark, base_dir, "sitemap_docs", ["sitemap_id", "fetched_at", "xml"])
        existing = latest_status(read_events(spark, base_dir))
        added = insert_ignore(existing, category_jobs(locs(parse_sitemaps(docs)), targets))
        return added.drop("inserted")

    jobs = _stage(spark, f"{run_dir}/jobs_discovered", jobs_after_discovery)

    # 2. Listing pages: stubs with their page's path; listed product URLs are promoted.
    listing = spread(read_table(spark, base_dir, "listing_pages", PAGE_COLUMNS))

    stub_writes = _stage(spark, f"{run_dir}/listing_writes", lambda: listing_writes(listing, stamp))
    jobs = _stage(spark, f"{run_dir}/jobs_promoted", lambda: upsert_promotions(jobs, promotions(listed_urls(listing))))
    catalog = _stage(spark, f"{run_dir}/catalog_listed", lambda: upsert(
        decoded_catalog(spark, base_dir).select(*MERGED_COLUMNS), fold_writes(stub_writes, "ord", STUB_COLUMNS),
        STUB_COLUMNS))

    # 3. Product pages of the worklist -> variant rows; jobs complete or fail.
    def extracted() -> DataFrame:
        todo = worklist(jobs).select("url")
        # The wanted fetches are found from the narrow columns, so that other pages need not be parsed.
        fetches = read_table(spark, base_dir, "product_pages", ["page_id", "url", "fetched_at"])
        wanted = checkpointed(latest_fetches(fetches.join(todo, "url", "left_semi")))
        pages = narrowed(read_table(spark, base_dir, "product_pages", PAGE_COLUMNS), wanted)
        return extract_pages(spread(pages)).join(wanted, "page_id", "left_semi")

    per_page = _stage(spark, f"{run_dir}/pages_extracted", extracted)

    def catalog_with_pages() -> DataFrame:
        rows = per_page.filter(F.col("status_code") == 200).select("page_id", "fetched_at", F.posexplode("rows").alias("pos", "v"))
        rows = rows.select("v.*", stamp.alias("scraped_at"), F.struct("fetched_at", "page_id", "pos").alias("ord"))
        writes = as_writes(rows, donor_paths(catalog), EXTRACTED_COLUMNS)
        cols = EXTRACTED_COLUMNS + ["category_hierarchy"]
        return upsert(drop_stubs(catalog, writes.select("product_group_url")), fold_writes(writes, "ord", cols), cols,
                      catalog.select("variant_id"))

    catalog = _stage(spark, f"{run_dir}/catalog_extracted", catalog_with_pages)
    outcomes = fetch_outcomes(per_page)
    jobs = _stage(spark, f"{run_dir}/jobs_final", lambda: jobs.join(outcomes.select(
        "url", F.col("status").alias("_s"), F.col("error").alias("_e")), "url", "left").select(
        "url", "job_type", F.coalesce("_s", "status").alias("status"), "category_slug"))

    # 4. Normalisation with the model answers, then key harmonisation with the key answers.
    def normalized() -> DataFrame:
        answers = read_table(spark, base_dir, "norm_answers", ["batch_id", "answered_at", "content"])
        return apply_answers(encode_variants(catalog), answers).drop("answered")

    catalog_text = _stage(spark, f"{run_dir}/catalog_normalized", normalized)

    def harmonized() -> DataFrame:
        keys = read_table(spark, base_dir, "key_answers", ["answer_id", "product_group_name", "answered_at", "content"])
        return harmonize_answers(catalog_text, keys).drop("fixed", "rename_source")

    final = _stage(spark, f"{run_dir}/catalog_final", harmonized)

    # 5. Exports and the summary.
    rows = publishable(final)
    _export(spark, f"{run_dir}/export_csv", lambda out: write_csv(csv_rows(rows), out))
    _export(spark, f"{run_dir}/export_json", lambda out: write_json_lines(json_docs(rows), out))
    # Wall time of this call, one decimal: stages and exports above are written eagerly.
    elapsed = round(time.monotonic() - started, 1)
    return summary(final).withColumns({"run_dir": F.lit(run_dir), "elapsed_s": F.lit(elapsed)})


def crawl_full_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return full_run(spark, base_dir, new_work_dir(spark, "catalogue-run"))
