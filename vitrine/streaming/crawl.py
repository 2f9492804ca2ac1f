"""Streaming views of the crawl work log: current state per URL, hourly status counts and
first sighting per URL. Each query reads the log as a stream and writes idempotent micro-batches; the
result is the compacted output, identical to the batch answer over the whole log.

An event can arrive late or again at any time, so what was seen must never be forgotten. Hourly counts and first
sightings keep that memory in tables beside their output, which each batch is joined with: no streaming state grows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.plans.indexing import checkpointed
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import stream_table
from vitrine.streaming.sinks import batch_writer, earlier, read_latest, use_rocksdb_state

FAILURE_STATUSES = ["tier2_failed", "skipped_404"]


def _events(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    events = stream_table(spark, base_dir, "crawl_events", max_files)
    # Exact copies share their event_id; the id set is kept as keyed state across batches.
    return events.dropDuplicates(["event_id"])


def _run(agg: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> None:
    writer = agg.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir)).option(
        "checkpointLocation", checkpoint_dir)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()


def _dirs(spark: SparkSession, name: str, out_dir: str | None, checkpoint_dir: str | None) -> tuple[str, str]:
    if out_dir and checkpoint_dir:
        return out_dir, checkpoint_dir
    root = new_work_dir(spark, name)
    return out_dir or f"{root}/out", checkpoint_dir or f"{root}/checkpoint"


def latest_status_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         checkpoint_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Current state per URL: latest event by (event_ts, event_id); latest non-empty slug."""
    prepare(spark)
    use_rocksdb_state(spark)
    out_dir, checkpoint_dir = _dirs(spark, "crawl-latest", out_dir, checkpoint_dir)
    ev = _events(spark, base_dir, max_files)
    order = F.struct("event_ts", "event_id")
    slug_ok = F.col("category_slug").isNotNull() & (F.col("category_slug") != "")
    agg = ev.groupBy("url").agg(
        F.max_by(F.struct("job_type", "status", "error_msg"), order).alias("l"),
        F.max_by(F.when(slug_ok, F.col("category_slug")), F.when(slug_ok, order)).alias("category_slug"),
        F.count("*").alias("events"),
        F.max("event_ts").alias("updated_at"),
    ).select("url", "l.job_type", "l.status", "category_slug", "l.error_msg", "events", "updated_at")
    _run(agg, out_dir, checkpoint_dir)
    return read_latest(spark, out_dir, ["url"], agg.schema)


def _each_batch(stream: DataFrame, checkpoint_dir: str, step: Callable[[DataFrame, int], None]) -> None:
    stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def status_windows_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          checkpoint_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Events per (hour window, status) and the window's share of failures.

    A batch writes the ids of its new events and, per window and status, how many there are. An event that
    comes late adds a row to its own window; one that comes again adds nothing.
    """
    prepare(spark)
    out_dir, checkpoint_dir = _dirs(spark, "crawl-windows", out_dir, checkpoint_dir)
    events = stream_table(spark, base_dir, "crawl_events", max_files).select("event_id", "status", "event_ts")
    ids = events.select("event_id").schema
    counts = StructType.fromDDL("window_start timestamp, status string, n bigint")

    def step(batch: DataFrame, batch_id: int) -> None:
        seen = earlier(spark, f"{out_dir}/seen", batch_id, ids)
        new = checkpointed(batch.dropDuplicates(["event_id"]).join(seen, "event_id", "left_anti"))
        added = new.groupBy(F.window("event_ts", "1 hour").start.alias("window_start"), "status").agg(F.count("*").alias("n"))
        batch_writer(f"{out_dir}/seen")(new.select("event_id"), batch_id)
        batch_writer(f"{out_dir}/counts")(added, batch_id)

    _each_batch(events, checkpoint_dir, step)
    total = earlier(spark, f"{out_dir}/counts", sys.maxsize, counts).groupBy("window_start", "status").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("window_start")
    failed = F.sum(F.when(F.col("status").isin(*FAILURE_STATUSES), F.col("n")).otherwise(0)).over(w)
    return total.withColumn("failure_share", failed / F.sum("n").over(w))


def new_urls_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    checkpoint_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """First event ever seen per URL (smallest event_id); later events of a URL add nothing.

    A batch passes on the first event of each URL that no earlier batch passed on. Where an event with a
    smaller id comes late, it is passed on as well and takes the place of the one before.
    """
    prepare(spark)
    out_dir, checkpoint_dir = _dirs(spark, "crawl-new-urls", out_dir, checkpoint_dir)
    events = stream_table(spark, base_dir, "crawl_events", max_files).select("url", "event_id", "job_type", "status", "event_ts")

    def first(rows: DataFrame) -> DataFrame:
        found = rows.groupBy("url").agg(F.min_by(F.struct("event_id", "job_type", "status", "event_ts"), "event_id").alias("f"))
        return found.select("url", "f.*")

    def step(batch: DataFrame, batch_id: int) -> None:
        seen = earlier(spark, out_dir, batch_id, events.schema).groupBy("url").agg(F.min("event_id").alias("before"))
        new = first(batch).join(seen, "url", "left").filter("before is null or event_id < before")
        batch_writer(out_dir)(new.drop("before"), batch_id)

    _each_batch(events, checkpoint_dir, step)
    return first(earlier(spark, out_dir, sys.maxsize, events.schema))


def crawl_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_status_stream(spark, base_dir)


def crawl_status_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_windows_stream(spark, base_dir)


def new_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return new_urls_stream(spark, base_dir)


# Reference SQL (DuckDB over the stored tables): the final results of the streaming views.
CRAWL_STATUS_WINDOWS_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
c AS (SELECT date_trunc('hour', event_ts) AS window_start, status, count(*) AS n FROM e GROUP BY ALL)
SELECT window_start, status, n,
       sum(CASE WHEN status IN ('tier2_failed', 'skipped_404') THEN n ELSE 0 END) OVER (PARTITION BY window_start)
       / sum(n) OVER (PARTITION BY window_start) AS failure_share
FROM c
"""

NEW_URLS_STREAM_SQL = """
SELECT url, min(event_id) AS event_id, arg_min(job_type, event_id) AS job_type, arg_min(status, event_id) AS status,
       arg_min(event_ts, event_id) AS event_ts
FROM crawl_events GROUP BY url
"""
