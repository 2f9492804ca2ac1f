"""The crawl work log: current state per URL (batch and streaming), validation, the product
worklist and job-table updates, checked against plain-Python replays of the log."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitrine.functions.markup import PAGES_AT_ONCE
from vitrine.operators import jobs as J
from vitrine.operators.checks import job_status_update
from vitrine.sources.tables import read_table
from vitrine.streaming import crawl


def _replay(events):
    distinct = {tuple(sorted(e.items())): e for e in events}.values()
    by_url = {}
    for e in distinct:
        by_url.setdefault(e["url"], []).append(e)
    out = {}
    for url, evs in by_url.items():
        evs.sort(key=lambda e: (e["event_ts"], e["event_id"]))
        last = evs[-1]
        slugs = [e["category_slug"] for e in evs if e["category_slug"]]
        out[url] = (last["job_type"], last["status"], slugs[-1] if slugs else None, last["error_msg"],
                    len({e["event_id"] for e in evs}), last["event_ts"])
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    events = [r.asDict() for r in read_table(spark, base, "crawl_events", J.EVENT_COLUMNS).collect()]
    return base, events, _replay(events)


def _state(df):
    return {r["url"]: (r["job_type"], r["status"], r["category_slug"], r["error_msg"], r["events"], r["updated_at"])
            for r in df.collect()}


@pytest.mark.parametrize("view", [crawl.status_windows_stream, crawl.new_urls_stream])
def test_late_and_repeated_events_over_several_batches(spark, small_dir, scratch, view):
    events = read_table(spark, small_dir, "crawl_events")
    table = os.path.join(scratch, "src", "crawl_events.parquet")
    whole = sorted(map(tuple, view(spark, small_dir).collect()), key=str)
    # The later half of the ids comes first, then the earlier half, then a third of all events again.
    middle = events.agg(F.expr("percentile_disc(0.5) within group (order by event_id)")).first()[0]
    arrivals = [events.filter(F.col("event_id") > middle), events.filter(F.col("event_id") <= middle), events.filter("event_id % 3 = 0")]
    for part in arrivals:
        part.coalesce(1).write.mode("append").parquet(table)
        got = view(spark, os.path.join(scratch, "src"), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert sorted(map(tuple, got.collect()), key=str) == whole


def test_latest_status_batch(spark, log):
    base, _, want = log
    assert _state(J.crawl_latest_status_batch(spark, base)) == want


def test_latest_status_stream_equals_batch(spark, log):
    base, _, want = log
    assert _state(crawl.crawl_latest_status(spark, base)) == want


def test_stream_restart_does_not_double_count(spark, small_dir, scratch):
    events = read_table(spark, small_dir, "crawl_events")
    src = os.path.join(scratch, "src")
    # The log arrives in three files; the last repeats some events of the first.
    part1 = events.filter(F.col("event_id") % 3 == 0)
    table = os.path.join(src, "crawl_events.parquet")
    part1.coalesce(1).write.mode("append").parquet(table)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    crawl.latest_status_stream(spark, src, out, ck)
    events.filter(F.col("event_id") % 3 != 0).coalesce(1).write.mode("append").parquet(table)
    part1.orderBy("event_id").limit(20).coalesce(1).write.mode("append").parquet(table)
    got = _state(crawl.latest_status_stream(spark, src, out, ck))
    assert got == _state(J.latest_status(events))


def test_worklist_order_and_resume(spark):
    state = spark.createDataFrame([
        ("u1", "product", "tier1_complete", None), ("u2", "product", "pending", "gloves"),
        ("u3", "product", "pending", ""), ("u4", "product", "pending", None), ("u5", "product", "tier2_complete", "x"),
        ("u0", "product", "tier1_complete", "gloves"), ("c1", "category", "tier1_complete", "gloves"),
        ("u6", "product", "tier2_failed", "x")],
        "url string, job_type string, status string, category_slug string")
    got = [(r["url"], r["branch"]) for r in J.worklist(state).orderBy("branch", "url").collect()]
    assert got == [("u0", 1), ("u1", 1), ("u2", 2)]
    assert [r["url"] for r in J.worklist(state, max_jobs=2).collect()] == ["u0", "u1"]


def test_validate_events_counts_copies(spark):
    ts = dt.datetime(2026, 3, 1)
    rows = [(1, "https://s/a", "product", "pending", None, None, ts)] * 3 + [
        (2, "https://s/b", "page", "pending", None, None, ts), (3, "https://s/c", "product", "done", None, None, ts),
        (4, "ftp://s/d", "category", "pending", None, None, ts), (5, None, "category", "pending", None, None, ts)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        J.EVENT_COLUMNS, ["bigint", "string", "string", "string", "string", "string", "timestamp"])))
    got = {r["event_id"]: (r["valid"], r["problem"], r["copies"]) for r in J.validate_events(df).collect()}
    assert got == {1: (True, None, 3), 2: (False, "job_type", 1), 3: (False, "status", 1), 4: (False, "url", 1),
                   5: (False, "url", 1)}


def test_insert_ignore_and_status_changes(spark):
    ts = dt.datetime(2026, 3, 1)
    existing = spark.createDataFrame([("a", "product", "tier2_complete", "g", "old error", ts)],
                                     "url string, job_type string, status string, category_slug string, "
                                     "error_msg string, updated_at timestamp")
    cands = spark.createDataFrame([("a", "x", ts), ("b", "late", ts + dt.timedelta(1)), ("b", "early", ts)],
                                  "url string, category_slug string, first_seen timestamp")
    got = {r["url"]: tuple(r)[1:] for r in J.insert_ignore(existing, cands).collect()}
    assert got == {"a": ("product", "tier2_complete", "g", False), "b": ("category", "pending", "early", True)}
    changes = spark.createDataFrame([("a", "tier2_failed", "E" * 600, ts, 2), ("a", "pending", "x", ts, 1),
                                     ("zz", "pending", None, ts, 3)],
                                    "url string, status string, error string, changed_at timestamp, order int")
    row = J.apply_status_changes(existing, changes).collect()
    assert len(row) == 1 and row[0]["status"] == "tier2_failed" and row[0]["error_msg"] == "E" * 500
    clear = spark.createDataFrame([("a", "tier2_complete", None, ts, 1)],
                                  "url string, status string, error string, changed_at timestamp, order int")
    assert J.apply_status_changes(existing, clear).first()["error_msg"] is None


def test_status_windows_stream_matches_python(spark, log):
    base, events, _ = log
    distinct = {e["event_id"]: e for e in events}.values()
    counts: dict = {}
    for e in distinct:
        start = e["event_ts"].replace(minute=0, second=0, microsecond=0)
        counts[(start, e["status"])] = counts.get((start, e["status"]), 0) + 1
    totals, failed = {}, {}
    for (start, status), n in counts.items():
        totals[start] = totals.get(start, 0) + n
        if status in ("tier2_failed", "skipped_404"):
            failed[start] = failed.get(start, 0) + n
    want = {k: (n, round(failed.get(k[0], 0) / totals[k[0]], 12)) for k, n in counts.items()}
    got = {(r["window_start"], r["status"]): (r["n"], round(r["failure_share"], 12))
           for r in crawl.crawl_status_windows(spark, base).collect()}
    assert got == want


def test_new_urls_stream_keeps_first_event(spark, log):
    base, events, _ = log
    first = {}
    for e in sorted(events, key=lambda e: e["event_id"]):
        first.setdefault(e["url"], (e["event_id"], e["job_type"], e["status"], e["event_ts"]))
    got = {r["url"]: (r["event_id"], r["job_type"], r["status"], r["event_ts"]) for r in crawl.new_urls(spark, base).collect()}
    assert got == first


def test_worklist_and_failed_urls_follow_latest_state(spark, log):
    base, _, state = log
    want = {u: (1 if s[1] == "tier1_complete" else 2) for u, s in state.items()
            if s[0] == "product" and (s[1] == "tier1_complete" or (s[1] == "pending" and s[2]))}
    assert {r["url"]: r["branch"] for r in J.product_worklist(spark, base).collect()} == want
    failed = {u: (s[0], s[3], s[5]) for u, s in state.items() if s[1] == "tier2_failed"}
    got = {r["url"]: (r["job_type"], r["error_msg"], r["updated_at"]) for r in J.failed_urls(spark, base).collect()}
    assert got == failed


def test_streams_over_an_empty_log(spark, small_dir, scratch):
    base = os.path.join(scratch, "empty")
    os.makedirs(base)
    read_table(spark, small_dir, "crawl_events").limit(0).write.parquet(os.path.join(base, "crawl_events.parquet"))
    assert crawl.crawl_latest_status(spark, base).count() == 0
    assert crawl.crawl_status_windows(spark, base).count() == 0
    assert crawl.new_urls(spark, base).count() == 0


def test_fetch_outcomes_update_the_job_table(spark, scratch):
    """The last fetch of a URL counts, a success clears an old error, and unknown URLs are ignored."""
    day = [dt.datetime(2026, 3, n) for n in range(1, 5)]
    item = '<div class="grouped-items"><b data-attr="Item #">7</b><b data-attr="Price">$2.50</b></div>'
    n = 3 * PAGES_AT_ONCE
    pages = [(i, f"u{i}", 200, day[1], item if i % 2 else "<p>nothing</p>") for i in range(n)]
    pages += [(n, "u0", 200, day[2], item), (n + 1, "u1", 500, day[2], ""), (n + 2, "u2", 404, day[2], ""), (n + 3, "unknown", 200, day[2], item)]
    spark.createDataFrame(pages, "page_id bigint, url string, status_code int, fetched_at timestamp, html string").write.parquet(
        f"{scratch}/product_pages.parquet")
    events = [(i, f"u{i}", "product", "tier2_failed", "gloves", "old", day[0]) for i in range(n)] + [(n, "other", "category", "pending", None, None, day[0])]
    spark.createDataFrame(events, "event_id bigint, url string, job_type string, status string, category_slug string, error_msg string, "
                                  "event_ts timestamp").write.parquet(f"{scratch}/crawl_events.parquet")
    got = {r["url"]: (r["status"], r["error_msg"], r["category_slug"], r["updated_at"]) for r in job_status_update(spark, scratch).collect()}
    expected = {f"u{i}": ("tier2_complete", None, "gloves", day[1]) if i % 2 else ("tier2_failed", "No variants extracted", "gloves", day[1])
                for i in range(n)}
    expected |= {"u0": ("tier2_complete", None, "gloves", day[2]), "u1": ("tier2_failed", "HTTP 500", "gloves", day[2]),
                 "u2": ("skipped_404", None, "gloves", day[2]), "other": ("pending", None, None, day[0])}
    assert got == expected
