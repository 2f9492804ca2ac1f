"""How long URLs take from one work state to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.history import with_previous
from vitrine.operators.jobs import read_events
from vitrine.plans.indexing import checkpointed, running_total
from vitrine.session import prepare

STEP = ["day", "job_type", "from_status", "to_status"]


def state_steps(events: DataFrame) -> DataFrame:
    """Every event of a URL but its first, as a step from the status before: STEP and ``micros``, its duration.

    Copies of an event count once. Events that arrive late take their place by time.
    """
    flat = events.dropDuplicates(["url", "event_id"]).select("url", "event_id", "job_type", "status", "event_ts")
    paired = with_previous(flat, ["url"], ["event_ts", "event_id"], F.struct("status", "event_ts")).filter("prev is not null")
    return paired.select(F.to_date("event_ts").alias("day"), "job_type", F.col("prev.status").alias("from_status"), F.col("status").alias("to_status"),
                         (F.unix_micros("event_ts") - F.unix_micros("prev.event_ts")).alias("micros"))


def duration_quantiles(steps: DataFrame, percents: dict[str, int]) -> DataFrame:
    """Per kind of step: ``steps``, their longest duration and exact quantiles in seconds.

    A quantile is the smallest duration that at least so many percent of the steps don't exceed. Steps are
    first counted per duration. In order of kind and duration, a running total of the counts then gives each
    duration's rank, so no kind of step is gathered in one task, however common it is.
    """
    counts = steps.groupBy(*STEP, "micros").agg(F.count("*").alias("n"))
    ranked = checkpointed(running_total(counts, [*STEP, "micros"], "n", "upto"))
    kinds = ranked.groupBy(*STEP).agg(F.sum("n").alias("steps"), F.min(F.col("upto") - F.col("n")).alias("before"), F.max("micros").alias("longest"))
    both = ranked.alias("r").join(kinds.alias("k"), [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in STEP])
    seconds = {name: (F.min(F.when((F.col("upto") - F.col("before")) * 100 >= F.col("steps") * p, F.col("micros"))) / 1e6).alias(name)
               for name, p in percents.items()}
    return both.groupBy(*[F.col(f"k.{c}").alias(c) for c in STEP], "steps", "longest").agg(*seconds.values()).select(
        *STEP, "steps", *seconds, (F.col("longest") / 1e6).alias("max_s"))


def crawl_stage_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and kind of step: how many there were and how long they took; a retry is a step to 'pending'."""
    prepare(spark)
    return duration_quantiles(state_steps(read_events(spark, base_dir)), {"median_s": 50, "p95_s": 95})


# Reference SQL (DuckDB over the stored tables): steps by window, quantiles without interpolation.
CRAWL_STAGE_LATENCY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM crawl_events),
s AS (SELECT CAST(event_ts AS DATE) AS day, job_type, lag(status) OVER w AS from_status, status AS to_status,
             (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w)) / 1e6 AS s, row_number() OVER w AS k
      FROM e WINDOW w AS (PARTITION BY url ORDER BY event_ts, event_id))
SELECT day, job_type, from_status, to_status, count(*) AS steps, quantile_disc(s, 0.5) AS median_s,
       quantile_disc(s, 0.95) AS p95_s, max(s) AS max_s
FROM s WHERE k > 1 GROUP BY ALL
"""
