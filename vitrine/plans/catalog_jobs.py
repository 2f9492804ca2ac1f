"""Jobs over the stored variant table: listing pages, model answers for pages without rows, and normalising anew.

Each writes its outputs as a new run under a folder of its own and deletes nothing. Runs that wrote all
their outputs count; the next run with the same folder starts from the last of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.export import csv_rows, json_docs, publishable, write_csv, write_json_lines
from vitrine.operators.fallback import flatten_answers
from vitrine.operators.harmonize import harmonize_answers
from vitrine.operators.jobs import latest_status, read_events
from vitrine.operators.listing import (PAGE_COLUMNS, STUB_COLUMNS, listed_urls, listing_writes, page_outcomes, promotions, stub_rows,
                                       upsert_promotions)
from vitrine.operators.merge import MERGED_COLUMNS, as_writes, decoded_catalog, donor_paths, drop_stubs, fold_writes, upsert
from vitrine.operators.normalize import apply_answers, reset
from vitrine.operators.product import product_page_extract
from vitrine.plans.attempts import new_attempt
from vitrine.plans.indexing import checkpointed
from vitrine.plans.write_back import finished_runs, next_run, status_events
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import narrowed, read_table
from vitrine.sources.variants import decode_map, read_variants
from vitrine.streaming.upsert import EXTRACTED_COLUMNS

TABLE_FIELDS = ["item_number", "product_group_name", "product_name", "brand", "product_group_url", "category_hierarchy", "price", "availability"]


def _stamp(run_ts: dt.datetime | None) -> Column:
    return F.lit(run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")


def _saved(df: DataFrame, path: str) -> DataFrame:
    """Write one output of a run and return a reader of it."""
    folder = new_attempt(path)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def listings_into_table(spark: SparkSession, base_dir: str, out_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge the stubs of all listing pages that no earlier run has done into the variant table, and return it.

    Writes the table (``variants``), the job table with the listed product URLs (``jobs``) and what became of each
    page (``pages``).
    """
    prepare(spark)
    before, run = finished_runs(spark, out_dir, ("variants", "jobs", "pages")), next_run(spark, out_dir)
    pages = read_table(spark, base_dir, "listing_pages", PAGE_COLUMNS)
    if before:
        tables, jobs, done = zip(*before.values(), strict=True)
        stored, jobs = spark.read.parquet(tables[-1]), spark.read.parquet(jobs[-1])
        new = checkpointed(read_table(spark, base_dir, "listing_pages", ["page_id"]).join(spark.read.parquet(*done), "page_id", "left_anti"))
        pages = narrowed(pages, new).join(new, "page_id", "left_semi")
    else:
        stored, jobs = decoded_catalog(spark, base_dir).select(*MERGED_COLUMNS), latest_status(read_events(spark, base_dir))
    writes = fold_writes(listing_writes(pages, _stamp(run_ts)), "ord", STUB_COLUMNS)
    table = _saved(upsert(stored, writes, STUB_COLUMNS), f"{out_dir}/variants/{run}")
    _saved(upsert_promotions(jobs, promotions(listed_urls(pages))), f"{out_dir}/jobs/{run}")
    _saved(page_outcomes(pages.select("page_id", "url", "status_code"), stub_rows(pages)), f"{out_dir}/pages/{run}")
    return table


def listing_write_back(spark: SparkSession, base_dir: str) -> DataFrame:
    table = listings_into_table(spark, base_dir, new_work_dir(spark, "listing-write-back"))
    return table.select(*TABLE_FIELDS, "image_urls", "specifications", "extraction_method", "validation_status")


def pages_without_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs of product pages that were fetched but gave no variant; category pages are expected to give none."""
    fetched = read_table(spark, base_dir, "product_pages", ["url", "status_code"]).filter("status_code = 200 and not contains(url, '/catalog/')")
    found = product_page_extract(spark, base_dir).select(F.col("product_group_url").alias("url"))
    return fetched.select("url").distinct().join(found.distinct(), "url", "left_anti")


def answers_into_table(spark: SparkSession, base_dir: str, out_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Give product pages without rows the variants of their stored model answers, and return the variant table.

    Writes the table (``variants``), an event for the state of each such URL (``job_events``) and the URLs that
    still have no variants (``missing``). Running it again changes nothing: the same answers give the same rows.
    """
    prepare(spark)
    stamp, run = _stamp(run_ts), next_run(spark, out_dir)
    urls = checkpointed(pages_without_rows(spark, base_dir))
    answers = read_table(spark, base_dir, "fallback_answers", ["answer_id", "url", "answered_at", "content"])
    rows = checkpointed(flatten_answers(answers.join(urls, "url", "left_semi")).withColumn("scraped_at", stamp))
    stored = decoded_catalog(spark, base_dir).select(*MERGED_COLUMNS)
    # An answer does not tell how a product is described apart from its unit size.
    columns = [c for c in EXTRACTED_COLUMNS if c != "description"]
    writes = fold_writes(as_writes(rows, donor_paths(stored), columns), "ord", [*columns, "category_hierarchy"])
    kept = drop_stubs(stored, rows.select("product_group_url"))
    table = _saved(upsert(kept, writes, [*columns, "category_hierarchy"], stored.select("variant_id")), f"{out_dir}/variants/{run}")
    found = urls.join(rows.select(F.col("product_group_url").alias("url"), F.lit(True).alias("found")).distinct(), "url", "left")
    failed = F.when(F.col("found").isNull(), "No variants extracted")
    done = found.select("url", F.when(failed.isNull(), "tier2_complete").otherwise("tier2_failed").alias("status"), failed.alias("error"))
    events = read_events(spark, base_dir)
    _saved(status_events(done, latest_status(events), events, stamp), f"{out_dir}/job_events/{run}")
    _saved(found.filter("found is null").select("url"), f"{out_dir}/missing/{run}")
    return table


def fallback_write_back(spark: SparkSession, base_dir: str) -> DataFrame:
    table = answers_into_table(spark, base_dir, new_work_dir(spark, "fallback-write-back"))
    return table.select(*TABLE_FIELDS, "specifications", "extraction_method", "validation_status")


def normalized_anew(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Normalise and harmonise every markup-extracted row again, whatever its status, and publish the exports.

    Writes the table (``variants``) and both exports (``csv``, ``json``); returns the published rows.
    """
    prepare(spark)
    run = next_run(spark, out_dir)
    answers = read_table(spark, base_dir, "norm_answers", ["batch_id", "answered_at", "content"])
    keys = read_table(spark, base_dir, "key_answers", ["answer_id", "product_group_name", "answered_at", "content"])
    normalized = checkpointed(apply_answers(reset(read_variants(spark, base_dir)), answers).drop("answered"))
    table = _saved(harmonize_answers(normalized, keys).drop("fixed", "rename_source"), f"{out_dir}/variants/{run}")
    rows = publishable(table)
    write_csv(csv_rows(rows), new_attempt(f"{out_dir}/csv/{run}"))
    write_json_lines(json_docs(rows), new_attempt(f"{out_dir}/json/{run}"))
    return rows


def renormalize_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = normalized_anew(spark, base_dir, new_work_dir(spark, "renormalize"))
    return rows.select("variant_id", "item_number", "unit_size", decode_map(F.col("specifications")).alias("specifications"), "validation_status")
