"""The product extraction job: worklist pages -> variant table and job states.

Restartable: each run adds a version of the variant table and the events of the URLs it processed
to the job's folder. The next run with that folder starts from both, so URLs already
tier2_complete or tier2_failed are not processed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.jobs import ERROR_LIMIT, latest_status, read_events, worklist
from vitrine.operators.merge import MERGED_COLUMNS, as_writes, decoded_catalog, donor_paths, drop_stubs, fold_writes, upsert
from vitrine.operators.pages import fetch_outcomes
from vitrine.operators.product import PAGE_COLUMNS, extract_pages, latest_fetches
from vitrine.plans.attempts import committed_parts, new_attempt
from vitrine.plans.indexing import checkpointed, dense_index
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import narrowed, read_table, spread
from vitrine.streaming.upsert import EXTRACTED_COLUMNS


def finished_runs(spark: SparkSession, out_dir: str, outputs: tuple[str, ...] = ("variants", "job_events")) -> dict[int, tuple[str, ...]]:
    """Per run that wrote all its outputs: their folders."""
    found = [committed_parts(spark, f"{out_dir}/{name}", "run") for name in outputs]
    return {n: tuple(f[n] for f in found) for n in sorted(set.intersection(*map(set, found)))}


def next_run(spark: SparkSession, out_dir: str, output: str = "variants") -> str:
    """The folder name of a new run. A run that was lost half-way keeps its number; it is never read."""
    return f"run={max([0, *committed_parts(spark, f'{out_dir}/{output}', 'run')]) + 1}"


def status_events(done: DataFrame, state: DataFrame, events: DataFrame, stamp: Column) -> DataFrame:
    """New events (numbered above all others) that give URLs the ``status`` and ``error`` in ``done``."""
    top = events.agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("_top")).withColumn("_k", F.lit(1))
    numbered = dense_index(done.join(state.select("url", "job_type", "category_slug"), "url", "left"), [F.col("url")], "_i")
    return numbered.withColumn("_k", F.lit(1)).join(F.broadcast(top), "_k").select(
        (F.col("_top") + F.col("_i")).alias("event_id"), "url", F.coalesce("job_type", F.lit("product")).alias("job_type"), "status",
        "category_slug", F.col("error").alias("error_msg"), stamp.alias("event_ts"))


def write_back(spark: SparkSession, base_dir: str, out_dir: str, run_ts: dt.datetime | None = None,
               max_jobs: int = 0) -> DataFrame:
    """Process the worklist; add a version to ``out_dir/variants`` and events to ``out_dir/job_events``.

    Returns one row per processed URL: url, status, error, rows_upserted.
    """
    prepare(spark)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = F.lit(run_ts).cast("timestamp")
    before = finished_runs(spark, out_dir)
    run = next_run(spark, out_dir)
    events = read_events(spark, base_dir)
    stored = decoded_catalog(spark, base_dir).select(*MERGED_COLUMNS)
    used_ids = stored.select("variant_id")
    if before:
        tables, event_dirs = zip(*before.values())
        events = events.unionByName(spark.read.parquet(*event_dirs), allowMissingColumns=True)
        stored = spark.read.parquet(tables[-1])
        # Rows that earlier runs removed are still in the versions before.
        used_ids = used_ids.unionByName(spark.read.parquet(*tables).select("variant_id"))
    state = latest_status(events)
    todo = worklist(state, max_jobs).select("url")
    # The wanted fetches are found from the narrow columns, and the extracted rows are saved once.
    fetches = read_table(spark, base_dir, "product_pages", ["page_id", "url", "fetched_at"])
    wanted = checkpointed(latest_fetches(fetches.join(todo, "url", "left_semi")))
    pages = narrowed(read_table(spark, base_dir, "product_pages", PAGE_COLUMNS), wanted)
    extracted = new_attempt(f"{out_dir}/extracted/{run}")
    extract_pages(spread(pages)).join(wanted, "page_id", "left_semi").write.parquet(extracted)
    per_page = spark.read.parquet(extracted)
    outcome = fetch_outcomes(per_page)

    rows = per_page.filter(F.col("status_code") == 200).select("page_id", "fetched_at", F.posexplode("rows").alias("pos", "v"))
    rows = rows.select("v.*", stamp.alias("scraped_at"), F.struct("fetched_at", "page_id", "pos").alias("ord"))
    writes = as_writes(rows, donor_paths(stored), EXTRACTED_COLUMNS)
    columns = EXTRACTED_COLUMNS + ["category_hierarchy"]
    table = drop_stubs(stored, writes.select("product_group_url"))
    merged = upsert(table, fold_writes(writes, order="ord", columns=columns), columns, used_ids)
    merged.write.parquet(new_attempt(f"{out_dir}/variants/{run}"))

    done = outcome.select(
        "url",
        F.when(F.col("variants") > 0, F.lit("tier2_complete")).otherwise(F.lit("tier2_failed")).alias("status"),
        F.when(F.col("variants") > 0, F.lit(None).cast("string")).otherwise(
            F.substring("error", 1, ERROR_LIMIT)).alias("error"),
        F.col("variants").alias("rows_upserted"))
    added = new_attempt(f"{out_dir}/job_events/{run}")
    status_events(done, state, events, stamp).write.parquet(added)
    return spark.read.parquet(added).select(
        "url", "status", F.col("error_msg").alias("error")).join(done.select("url", "rows_upserted"), "url")


def page_write_back(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_back(spark, base_dir, new_work_dir(spark, "write-back"))
