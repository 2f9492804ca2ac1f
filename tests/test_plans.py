"""End-to-end jobs on the smallest tables: the product write-back (and its resume), the
page stream merged into the variant table (replays have no double effect), and the whole
catalogue run with stage reuse."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from vitrine.operators import jobs as J
from vitrine.operators.merge import MERGED_COLUMNS, decoded_catalog
from vitrine.plans import full_run, write_back
from vitrine.plans.attempts import latest_parts
from vitrine.plans.indexing import checkpointed
from vitrine.sources.tables import read_table
from vitrine.streaming import upsert

RUN_TS = dt.datetime(2026, 7, 1, 12, 0, 0)


def _linked_copy(src: str, dst: str, skip: set[str]) -> None:
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet") and f[:-8] not in skip:
            os.symlink(os.path.join(src, f), os.path.join(dst, f))


def test_write_back_and_resume(spark, small_dir, scratch):
    state = J.latest_status(J.read_events(spark, small_dir))
    todo = {r["url"] for r in J.worklist(state).collect()}
    out = write_back.write_back(spark, small_dir, os.path.join(scratch, "run1"), run_ts=RUN_TS)
    got = {r["url"]: (r["status"], r["error"], r["rows_upserted"]) for r in out.collect()}
    assert set(got) == todo
    assert all(s in ("tier2_complete", "tier2_failed") for s, _, _ in got.values())
    assert all((n > 0) == (s == "tier2_complete") for s, _, n in got.values())
    assert all(e is None or len(e) <= 500 for _, e, _ in got.values())

    table_dir, events_dir = write_back.finished_runs(spark, os.path.join(scratch, "run1"))[1]
    table = spark.read.parquet(table_dir)
    stored = decoded_catalog(spark, small_dir)
    assert table.select("item_number").distinct().count() == table.count()
    # Rows written by this run carry its time stamp and wait for normalisation.
    fresh = table.filter(F.col("scraped_at") == F.lit(RUN_TS))
    assert fresh.count() > 0
    assert fresh.filter(F.col("validation_status") != "pending").count() == 0
    # Stored specifications of re-extracted rows are kept (listing stubs are replaced, not kept).
    joined = fresh.alias("f").join(stored.filter(F.col("extraction_method") != "json-ld").alias("s"), "item_number")
    same = F.to_json(F.col("f.specifications")).eqNullSafe(F.to_json(F.col("s.specifications")))
    assert joined.filter(~same).count() == 0

    # A new row never gets the id of a listing stub that the run removed.
    before = {r["variant_id"]: r["item_number"] for r in stored.select("variant_id", "item_number").collect()}
    assert all(before.get(r["variant_id"], r["item_number"]) == r["item_number"] for r in table.collect())
    assert {r["url"] for r in spark.read.parquet(events_dir).collect()} == todo

    # Resume: the next run finds nothing to do and leaves the table as it is.
    again = write_back.write_back(spark, small_dir, os.path.join(scratch, "run1"), run_ts=RUN_TS + dt.timedelta(1))
    assert again.count() == 0
    second = spark.read.parquet(write_back.finished_runs(spark, os.path.join(scratch, "run1"))[2][0])
    assert _table(second) == _table(table)


def _table(df):
    cols = ["item_number", "product_group_url", "product_name", "availability", "extraction_method",
            "validation_status", "variant_id"]
    return sorted(tuple(r) for r in df.select(*cols, F.to_json("price"), F.to_json("specifications")).collect())


def test_page_stream_equals_batch_and_replay_is_harmless(spark, small_dir, scratch):
    base = os.path.join(scratch, "base")
    _linked_copy(small_dir, base, {"product_pages"})
    pages = read_table(spark, small_dir, "product_pages")
    target = os.path.join(base, "product_pages.parquet")
    pages.coalesce(1).write.mode("append").parquet(target)
    first = upsert.run_page_stream(spark, base, os.path.join(scratch, "t"), os.path.join(scratch, "ck"))
    batch = upsert.merge_in_order(upsert.unwritten(decoded_catalog(spark, small_dir)), upsert.page_writes(pages))
    assert _table(first) == _table(batch)
    # The same pages delivered again: the table does not change.
    pages.coalesce(1).write.mode("append").parquet(target)
    second = upsert.run_page_stream(spark, base, os.path.join(scratch, "t"), os.path.join(scratch, "ck"))
    assert _table(second) == _table(batch)


def test_full_run_reuses_finished_stages(spark, small_dir, scratch):
    run_dir = os.path.join(scratch, "run")
    summary = full_run.full_run(spark, small_dir, run_dir, run_ts=RUN_TS).first()
    final = spark.read.parquet(glob.glob(os.path.join(run_dir, "catalog_final", "attempt=*"))[0])
    assert summary["total"] == final.count() > 0
    # Everything but listing stubs went through normalisation and harmonisation.
    assert final.filter(F.col("validation_status") == "normalized").count() == 0
    assert final.filter((F.col("validation_status") == "pending") & (F.col("extraction_method") != "json-ld")).count() == 0
    tries = sorted(glob.glob(os.path.join(run_dir, "*", "attempt=*")))
    again = full_run.full_run(spark, small_dir, run_dir, run_ts=RUN_TS).first()
    # The rerun reused every committed stage and export: no new try was written.
    assert sorted(glob.glob(os.path.join(run_dir, "*", "attempt=*"))) == tries
    assert {k: v for k, v in again.asDict().items() if k != "elapsed_s"} == {
        k: v for k, v in summary.asDict().items() if k != "elapsed_s"}
    assert summary["elapsed_s"] >= again["elapsed_s"] >= 0
    assert glob.glob(os.path.join(run_dir, "export_csv", "attempt=*", "*.csv"))
    assert glob.glob(os.path.join(run_dir, "export_json", "attempt=*", "*.txt"))


def test_replayed_batch_counts_once(spark, scratch):
    from vitrine.plans.attempts import committed, new_attempt
    from vitrine.streaming.sinks import batch_writer, read_latest
    out = os.path.join(scratch, "out")
    write = batch_writer(out)
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, n int")
    write(first, 0)
    write(first, 0)  # the same batch again, as after a failure before the batch was recorded
    write(spark.createDataFrame([("a", 2)], "k string, n int"), 1)
    got = sorted(tuple(r) for r in read_latest(spark, out, ["k"]).collect())
    assert got == [("a", 2), ("b", 1)]
    # A try without its success marker (a write cut short) is never read.
    stage = os.path.join(scratch, "stage")
    os.makedirs(new_attempt(stage))
    assert committed(spark, stage) is None


def test_reset_writes_new_empty_tables(spark, small_dir, scratch):
    from vitrine.operators.merge import variant_upsert_merge
    from vitrine.plans.reset import reset_tables
    base = os.path.join(scratch, "fresh")
    written = reset_tables(spark, base)
    assert sorted(written) == ["catalog_variants", "crawl_events"]
    stored = read_table(spark, small_dir, "catalog_variants")
    empty = read_table(spark, base, "catalog_variants")
    assert empty.count() == 0 and empty.schema.simpleString() == stored.schema.simpleString()
    # A merge into the empty table numbers every key from 1 in order of first write.
    _linked_copy(small_dir, base, {"catalog_variants", "crawl_events"})
    merged = variant_upsert_merge(spark, base)
    ids = sorted(r["variant_id"] for r in merged.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_page_stream_in_several_batches(spark, small_dir, scratch):
    base = os.path.join(scratch, "base")
    _linked_copy(small_dir, base, {"product_pages"})
    pages = read_table(spark, small_dir, "product_pages")
    target = os.path.join(base, "product_pages.parquet")
    # The pages arrive as three files in fetch-time order, read one file per micro-batch.
    times = sorted(r[0] for r in pages.select("fetched_at").collect())
    bounds = [times[len(times) // 3], times[2 * len(times) // 3]]
    parts = [pages.filter(F.col("fetched_at") <= bounds[0]),
             pages.filter((F.col("fetched_at") > bounds[0]) & (F.col("fetched_at") <= bounds[1])),
             pages.filter(F.col("fetched_at") > bounds[1])]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(target)
    streamed = upsert.run_page_stream(spark, base, os.path.join(scratch, "t"), os.path.join(scratch, "ck"), max_files=1)
    assert len(glob.glob(os.path.join(scratch, "t", "v=*"))) == 4  # the stored table, and one version a batch
    batch = upsert.merge_in_order(upsert.unwritten(decoded_catalog(spark, small_dir)), upsert.page_writes(pages))
    assert _table(streamed) == _table(batch)


def test_an_old_page_never_undoes_a_newer_one(spark, small_dir):
    pages = read_table(spark, small_dir, "product_pages").filter("status_code = 200").orderBy("page_id").limit(12).cache()
    newer = (pages.withColumn("page_id", F.col("page_id") + 1_000_000).withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 9 days"))
             .withColumn("html", F.replace("html", F.lit("$"), F.lit("$9"))))
    stored = decoded_catalog(spark, small_dir).select(*MERGED_COLUMNS).withColumn(
        "last_page", F.lit(None).cast("struct<fetched_at:timestamp,page_id:bigint,pos:int>"))
    old = checkpointed(upsert.merge_in_order(stored, upsert.page_writes(pages)))
    new = checkpointed(upsert.merge_in_order(old, upsert.page_writes(newer)))
    again = upsert.merge_in_order(new, upsert.page_writes(pages))
    rows = lambda df: sorted(map(str, df.select("item_number", "price", "scraped_at", "last_page").collect()))
    assert rows(old) != rows(new) and rows(again) == rows(new)


def test_a_batch_writes_only_the_parts_it_touches(spark, small_dir, scratch):
    table = upsert.PartedTable(spark, scratch)
    table.start(upsert.unwritten(decoded_catalog(spark, small_dir)))
    before = {r["item_number"]: r["variant_id"] for r in table.read(1).collect()}
    item = min(before)
    columns = {c: F.lit(None) for c in upsert.EXTRACTED_COLUMNS} | {"product_group_url": F.lit("https://shop.example/new.html")}
    page = F.struct(F.lit(RUN_TS).alias("fetched_at"), F.lit(1).cast("long").alias("page_id"), F.lit(0).alias("pos"))
    rows = spark.createDataFrame([(item,), ("new item",)], "item_number string").withColumns(
        {c: v.cast(table.schema[c].dataType) for c, v in columns.items()} | {"present": F.array(F.lit("product_group_url")), "ord": page})
    for _ in range(2):  # the second time as a replay
        table.merge(rows, 1)
    parts = {r[0] for r in rows.select(upsert.part_of()).collect()}
    latest = latest_parts(spark, scratch, 2)
    assert set(latest) == set(range(upsert.PARTS)) and {p for p, folder in latest.items() if "/v=1/" in folder} == parts
    after = {r["item_number"]: r["variant_id"] for r in table.read(2).collect()}
    assert after == before | {"new item": max(before.values()) + 1}
