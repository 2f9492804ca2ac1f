"""Jobs over the stored variant table, replayed row by row from the outputs of the steps they are made of."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os

import pytest

from vitrine.operators import fallback, normalize
from vitrine.operators.merge import decoded_catalog, donor_paths
from vitrine.operators.product import product_page_extract
from vitrine.plans import catalog_jobs as J
from vitrine.sources.tables import read_table

RUN_TS = dt.datetime(2026, 7, 1)


def _stored(spark, base):
    """Stored rows by item number, the highest id last, so that it counts."""
    rows = sorted((r.asDict() for r in decoded_catalog(spark, base).collect()), key=lambda r: r["variant_id"])
    return {r["item_number"]: r for r in rows}


def _compare(df, want, columns):
    got = {r["item_number"]: tuple(r[c] for c in columns) for r in df.collect()}
    assert got == {item: tuple(r[c] for c in columns) for item, r in want.items()} and df.count() == len(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_answers_into_table(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    want = _stored(spark, base)
    donors = {r["product_group_url"]: r["donor"] for r in donor_paths(decoded_catalog(spark, base)).collect()}
    extracted = {r["product_group_url"] for r in product_page_extract(spark, base).collect()}
    needy = {r["url"] for r in read_table(spark, base, "product_pages").collect()
             if r["status_code"] == 200 and "/catalog/" not in r["url"]} - extracted
    answers = read_table(spark, base, "fallback_answers")
    rows = sorted((r.asDict() for r in fallback.flatten_answers(answers).collect() if r["product_group_url"] in needy), key=lambda r: r["ord"])
    answered = {r["product_group_url"] for r in rows}
    want = {k: r for k, r in want.items() if not (r["extraction_method"] == "json-ld" and r["product_group_url"] in answered)}
    for r in rows:
        before = want.get(r["item_number"], {"specifications": {}, "category_hierarchy": []})
        path = donors.get(r["product_group_url"]) or before["category_hierarchy"]
        want[r["item_number"]] = before | r | {"category_hierarchy": path}
    _compare(J.answers_into_table(spark, base, scratch, RUN_TS), want, [*J.TABLE_FIELDS, "specifications", "extraction_method", "validation_status"])
    missing = spark.read.parquet(*glob.glob(f"{scratch}/missing/run=1/attempt=*")).collect()
    states = {r["url"]: r["status"] for r in spark.read.parquet(*glob.glob(f"{scratch}/job_events/run=1/attempt=*")).collect()}
    assert {r["url"] for r in missing} == needy - answered
    assert states == {u: "tier2_complete" if u in answered else "tier2_failed" for u in needy}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalized_anew(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    rows = {r["variant_id"]: r for r in read_table(spark, base, "catalog_variants").collect() if r["extraction_method"] == "css-selector"}
    last = {r["id"]: r for r in sorted(normalize.answer_records(read_table(spark, base, "norm_answers")).collect(), key=lambda r: r["ord"])}
    got = {r["variant_id"]: r for r in J.normalized_anew(spark, base, scratch).collect()}
    assert set(got) == set(rows)  # rows that were invalid or had no status are normalised again, too
    for k, r in got.items():
        answer = last.get(k)
        assert r["validation_status"] == "valid" and r["item_number"] == rows[k]["item_number"]
        assert r["unit_size"] == ((answer and answer["unit_size"]) or rows[k]["unit_size"])
        answered = json.loads(answer["specifications"]) if answer else {}
        # Keys are renamed or merged, values stay.
        assert set(map(str, json.loads(r["specifications"]).values())) <= set(map(str, answered.values()))
    files = glob.glob(f"{scratch}/csv/run=1/attempt=*/*.csv")
    items = {row["item_number"] for f in files for row in csv.DictReader(open(f, newline="", encoding="utf-8"))}
    assert items - {""} <= {r["item_number"].strip() for r in rows.values()} | {r["item_number"] for r in rows.values()}
    assert sum(len(open(f).readlines()) for f in glob.glob(f"{scratch}/json/run=1/attempt=*/*.txt")) == len(rows)
