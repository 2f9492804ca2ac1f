"""Histories of items, versions and extraction paths, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from vitrine.operators import latency, offers, pages, versions
from vitrine.plans.indexing import running_total
from vitrine.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_offer_periods_match_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    items = defaultdict(list)
    for r in read_table(spark, base, "variant_writes").collect():
        if r["extraction_method"] != "json-ld":
            items[r["item_number"]].append(r)
    want = {}
    for item, writes in items.items():
        price, availability, states = {}, None, {}
        for r in sorted(writes, key=lambda r: (r["scraped_at"], r["write_id"])):
            price = (r["price"] or {}) if "price" in r["present"] else price
            availability = r["availability"] if "availability" in r["present"] else availability
            states[r["scraped_at"]] = (price, availability)
        runs = []
        for ts, state in states.items():
            if runs and runs[-1][1] == state:
                runs[-1][2] += 1
            else:
                runs.append([ts, state, 1])
        for (ts, state, n), later in zip(runs, [*runs[1:], None], strict=True):
            want[item, ts] = (later and later[0], *state, n)
    got = {(r["item_number"], r["valid_from"]): (r["valid_to"], r["price"], r["availability"], r["observations"])
           for r in offers.item_offer_history(spark, base).collect()}
    assert got == want


def test_versions_of_a_built_table(spark):
    day = dt.datetime(2026, 3, 1)
    finished = spark.createDataFrame([(v, "job", day) for v in (1, 3, 4, 9)], "version_id long, job string, written_at timestamp")
    # Version 2 was killed; 3 deletes and writes one item again; 4 changes nothing; 9 deletes one that is not there.
    log = [(1, "upsert", "a"), (1, "upsert", "b"), (1, "upsert", "a"), (2, "delete", "b"), (2, "upsert", "x"), (3, "delete", "a"),
           (3, "upsert", "a"), (3, "delete", "b"), (3, "upsert", "c"), (3, "other", "d"), (9, "delete", "b"), (9, "delete", "c"), (9, "upsert", "B")]
    changes = spark.createDataFrame([(n, *c) for n, c in enumerate(log)], "change_id long, version_id long, op string, item_number string")
    got = versions.version_counts(finished, changes).select("version_id", "rows", "rows_added", "rows_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 2, 0), (3, 2, 1, 1), (4, 2, 0, 0), (9, 2, 1, 1)]


def test_running_total_over_many_partitions(spark):
    rows = spark.range(1000).selectExpr("(id * 7) % 1000 as id", "id % 5 as n").repartition(7)
    values = {r["id"]: r["n"] for r in rows.collect()}
    got = {r["id"]: r["total"] for r in running_total(rows, ["id"], "n", "total").collect()}
    assert got == {k: sum(values[i] for i in range(k + 1)) for k in range(1000)}


def test_quantiles_of_one_common_step(spark):
    rows = [("day", "product", None, "done", m * 1_000_000) for m in [5] * 10 + [1] * 9 + [70]]
    steps = spark.createDataFrame(rows, "day string, job_type string, from_status string, to_status string, micros long")
    got = latency.duration_quantiles(steps, {"half": 50, "most": 95, "all": 100}).first()
    assert tuple(got)[4:] == (20, 5.0, 5.0, 70.0, 70.0)


def test_selector_health_of_built_days(spark):
    def page(day, path, n, code=200):
        return (dt.datetime(2026, 3, day, 23, 59), code, path, list(range(n)))

    fetched = [page(1, "live", 2), page(1, "markup", 1), page(1, "live", 0), page(1, "none", 0, 404), page(2, "stub", 1)]
    df = spark.createDataFrame(fetched, "fetched_at timestamp, status_code int, path_used string, rows array<int>")
    got = sorted(map(tuple, pages.selector_health(df, min_share=2 / 3).collect()))
    assert [r[1:] for r in got] == [(3, 1, 1, 0, 1, 2 / 3, False), (1, 0, 0, 1, 0, 1.0, False)]
