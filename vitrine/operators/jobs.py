"""The URL work log: current job state per URL from the append-only event log, the
product worklist, and set-wise job-table updates (insert-if-new, status batches)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import read_table, write_table

JOB_TYPES = ["category", "product"]
JOB_STATUSES = ["pending", "tier1_complete", "tier2_complete", "tier2_failed", "skipped_404"]
EVENT_COLUMNS = ["event_id", "url", "job_type", "status", "category_slug", "error_msg", "event_ts"]
ERROR_LIMIT = 500


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_events", EVENT_COLUMNS)


def _order_key() -> Column:
    return F.struct("event_ts", "event_id")


def latest_status(events: DataFrame) -> DataFrame:
    """Current state per URL: the event with the greatest (event_ts, event_id).

    Copies of an event (same event_id) count once. The slug is the latest non-empty slug of
    all the URL's events. Both steps aggregate partially before their shuffle (copies are
    dropped per (url, event_id), then each URL is reduced map-side), so a URL holding a large
    share of the log never sends its raw events to one task.
    """
    flat = events.dropDuplicates(["url", "event_id"])
    slug_ok = F.col("category_slug").isNotNull() & (F.col("category_slug") != "")
    latest = F.max_by(F.struct("job_type", "status", "error_msg"), _order_key())
    return flat.groupBy("url").agg(
        latest.alias("l"),
        F.max_by(F.when(slug_ok, F.col("category_slug")), F.when(slug_ok, _order_key())).alias("category_slug"),
        F.count("*").alias("events"),
        F.max("event_ts").alias("updated_at"),
    ).select("url", "l.job_type", "l.status", "category_slug", "l.error_msg", "events", "updated_at")


def crawl_latest_status_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return latest_status(read_events(spark, base_dir))


def jobs_by_state(state: DataFrame, job_type: str, status: str = "pending") -> DataFrame:
    """Jobs of one type in one current state (a scan of the job table by type and status)."""
    return state.filter((F.col("job_type") == job_type) & (F.col("status") == status))


def worklist(state: DataFrame, max_jobs: int = 0) -> DataFrame:
    """Product URLs to extract now: tier1_complete first, then pending with a slug.

    URLs already tier2_complete or tier2_failed are left out, so a restarted run resumes.
    With ``max_jobs`` > 0 only the first rows in (branch, url) order are kept.
    """
    products = state.filter(F.col("job_type") == "product")
    branch = (F.when(F.col("status") == "tier1_complete", F.lit(1))
              .when((F.col("status") == "pending") & (F.col("category_slug") != ""), F.lit(2)))
    out = products.select("url", branch.alias("branch"), "category_slug").filter(F.col("branch").isNotNull())
    if max_jobs and max_jobs > 0:
        out = out.orderBy("branch", "url").limit(max_jobs)
    return out


def product_worklist(spark: SparkSession, base_dir: str, max_jobs: int = 0) -> DataFrame:
    prepare(spark)
    return worklist(latest_status(read_events(spark, base_dir)), max_jobs)


def failed_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    state = latest_status(read_events(spark, base_dir))
    return state.filter(F.col("status") == "tier2_failed").select("url", "job_type", "error_msg", "updated_at")


def validate_events(events: DataFrame) -> DataFrame:
    """One row per distinct event with its validity, the first failed check and its copies."""
    problem = (
        F.when(~F.coalesce(F.col("job_type").isin(*JOB_TYPES), F.lit(False)), F.lit("job_type"))
        .when(~F.coalesce(F.col("status").isin(*JOB_STATUSES), F.lit(False)), F.lit("status"))
        .when(~F.coalesce(F.col("url").rlike(r"^https?://"), F.lit(False)), F.lit("url"))
    )
    grouped = events.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("copies"))
    return grouped.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull())


def crawl_events_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write valid and quarantined events to a folder each, and return the verdict on every event."""
    prepare(spark)
    work = new_work_dir(spark, "validated-events")
    checked = write_table(validate_events(read_events(spark, base_dir)), f"{work}/checked")
    write_validated(checked, f"{work}/valid", f"{work}/quarantine")
    return checked.select("event_id", "url", "valid", "problem", "copies")


def write_validated(checked: DataFrame, valid_dir: str, quarantine_dir: str) -> None:
    """Write valid events and quarantined events to two new Parquet folders."""
    checked.filter("valid").drop("valid", "problem").write.parquet(valid_dir)
    checked.filter(~F.col("valid")).write.parquet(quarantine_dir)


def insert_ignore(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add candidate URLs that are not in the job table; known URLs keep their row.

    ``candidates`` holds url, category_slug and an ordering column ``first_seen``; the first
    candidate per URL wins. Output: url, job_type, status, category_slug, inserted.
    """
    first = candidates.groupBy("url").agg(F.min_by("category_slug", F.col("first_seen")).alias("category_slug"))
    new = first.join(existing.select("url"), "url", "left_anti").select(
        "url", F.lit("category").alias("job_type"), F.lit("pending").alias("status"), "category_slug",
        F.lit(True).alias("inserted"))
    kept = existing.select("url", "job_type", "status", "category_slug", F.lit(False).alias("inserted"))
    return kept.unionByName(new)


def apply_status_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of (url, status, error, changed_at, order) changes to the job table.

    The last change per URL (by ``order``) sets status and error (NULL clears it, text cut
    to 500 characters) and updated_at; job_type and slug never change; unknown URLs ignored.
    """
    last = changes.groupBy("url").agg(F.max_by(F.struct("status", "error", "changed_at"), F.col("order")).alias("c"))
    joined = base.join(last, "url", "left")
    has = F.col("c").isNotNull()
    return joined.select(
        "url", "job_type",
        F.when(has, F.col("c.status")).otherwise(F.col("status")).alias("status"),
        F.when(has, F.substring(F.col("c.error"), 1, ERROR_LIMIT)).otherwise(F.col("error_msg")).alias("error_msg"),
        "category_slug",
        F.when(has, F.col("c.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


# Reference SQL (DuckDB over the stored tables) for the work-log queries.
CRAWL_LATEST_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events)
SELECT url,
       arg_max_null(job_type, (event_ts, event_id)) AS job_type,
       arg_max_null(status, (event_ts, event_id)) AS status,
       arg_max(category_slug, (event_ts, event_id)) FILTER (WHERE category_slug <> '') AS category_slug,
       arg_max_null(error_msg, (event_ts, event_id)) AS error_msg,
       count(DISTINCT event_id) AS events,
       max(event_ts) AS updated_at
FROM e GROUP BY url
"""

CRAWL_EVENTS_VALIDATE_SQL = """
SELECT event_id, url, problem IS NULL AS valid, problem, copies FROM (
  SELECT event_id, url, count(*) AS copies,
         CASE WHEN coalesce(job_type NOT IN ('category', 'product'), true) THEN 'job_type'
              WHEN coalesce(status NOT IN ('pending', 'tier1_complete', 'tier2_complete', 'tier2_failed',
                                           'skipped_404'), true) THEN 'status'
              WHEN coalesce(NOT regexp_matches(url, '^https?://'), true) THEN 'url' END AS problem
  FROM crawl_events GROUP BY ALL)
"""

PRODUCT_WORKLIST_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
s AS (SELECT url, arg_max_null(job_type, (event_ts, event_id)) AS job_type,
             arg_max_null(status, (event_ts, event_id)) AS status,
             arg_max(category_slug, (event_ts, event_id)) FILTER (WHERE category_slug <> '') AS category_slug
      FROM e GROUP BY url)
SELECT url, CAST(CASE WHEN status = 'tier1_complete' THEN 1 ELSE 2 END AS INTEGER) AS branch, category_slug
FROM s WHERE job_type = 'product' AND (status = 'tier1_complete' OR (status = 'pending' AND category_slug <> ''))
"""

FAILED_URLS_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
s AS (SELECT url, arg_max_null(job_type, (event_ts, event_id)) AS job_type,
             arg_max_null(status, (event_ts, event_id)) AS status,
             arg_max_null(error_msg, (event_ts, event_id)) AS error_msg, max(event_ts) AS updated_at
      FROM e GROUP BY url)
SELECT url, job_type, error_msg, updated_at FROM s WHERE status = 'tier2_failed'
"""
