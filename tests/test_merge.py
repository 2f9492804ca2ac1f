"""Keyed merges checked against a plain-Python replay of the write log, on the smallest
tables, on the odd tables (nulls, repeated rows and keys) and on built rows."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators import merge
from vitrine.sources.tables import read_table
from vitrine.sources.variants import decode_variants


def _replay_fold(writes):
    """Apply writes in write_id order; a listed column overwrites, even with NULL."""
    out = {}
    for w in sorted(writes, key=lambda w: w["write_id"]):
        cur = out.setdefault(w["item_number"], {"present": set(), "writes": 0, "last": None, "first": w["write_id"]})
        cur["writes"] += 1
        cur["last"] = w["write_id"]
        for c in w["present"] or []:
            if c in merge.VALUE_COLUMNS:
                cur[c] = w[c]
            cur["present"].add(c)
    return out


def _norm(v):
    if isinstance(v, dict):
        return sorted(v.items())
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fold_matches_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    writes = [r.asDict() for r in read_table(spark, base, "variant_writes").collect()]
    want = _replay_fold(writes)
    got = {r["item_number"]: r.asDict() for r in merge.variant_write_fold(spark, base).collect()}
    assert set(got) == set(want)
    for key, g in got.items():
        w = want[key]
        assert g["present"] == sorted(w["present"])
        assert (g["writes"], g["last_write_id"]) == (w["writes"], w["last"])
        for c in merge.VALUE_COLUMNS:
            assert _norm(g[c]) == _norm(w.get(c)), (key, c)


def test_fold_of_odd_writes(spark):
    """Only the names of columns that are not folded travel as lists; what comes out is the union of all lists."""
    writes = spark.createDataFrame([
        (1, "A", ["brand", "price", "extra"], "first", "1"),
        (2, "A", ["brand", None, "brand"], None, "not set"),
        (2, "A", ["brand", None, "brand"], None, "not set"),
        (None, "A", ["other", "unit_size"], "never counts", "never counts"),
        (3, "A", None, "not set", "not set"),
        (4, None, ["price"], "not set", None),
        (5, None, [], "not set", "not set"),
        (None, "B", ["brand"], "never counts", None),
    ], "write_id long, item_number string, present array<string>, brand string, price string").withColumn("unit_size", F.col("price"))
    folded = merge.fold_writes(writes, columns=["brand", "price", "unit_size"])
    assert sorted(map(tuple, folded.collect()), key=str) == sorted([
        ("A", ["brand", "extra", "other", "price", "unit_size", None], None, "1", None, 5, 3, 1),
        (None, ["price"], None, None, None, 2, 5, 4),
        ("B", ["brand"], None, None, None, 1, None, None),
    ], key=str)
    assert "collect_set(present" not in folded._jdf.queryExecution().optimizedPlan().toString()


def _decode(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_matches_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    stored = {r["item_number"]: r.asDict() for r in read_table(spark, base, "catalog_variants").collect()}
    writes = [r.asDict() for r in read_table(spark, base, "variant_writes").collect()]
    folded = _replay_fold(writes)
    got = {r["item_number"]: r.asDict() for r in merge.variant_upsert_merge(spark, base).collect()}
    assert set(got) == set(stored) | set(folded)
    top = max(r["variant_id"] for r in stored.values())
    new_keys = sorted((f["first"], k) for k, f in folded.items() if k not in stored)
    for i, (_, k) in enumerate(new_keys, start=1):
        assert got[k]["variant_id"] == top + i
        assert got[k]["specifications"] == {}
    for k, row in got.items():
        f = folded.get(k, {"present": set()})
        if k in stored:
            s = stored[k]
            assert row["variant_id"] == s["variant_id"]
            assert row["validation_notes"] == s["validation_notes"]
            spec = _decode(s["specifications"])
            if isinstance(spec, dict) and all(isinstance(v, str) for v in spec.values()):
                assert row["specifications"] == spec
        for c in ("product_name", "brand", "availability", "scraped_at", "extraction_method", "validation_status"):
            if c in f["present"]:
                assert row[c] == f[c], (k, c)
            elif k in stored:
                assert row[c] == stored[k][c], (k, c)


def test_upsert_built_rows(spark):
    stored = spark.createDataFrame(
        [(1, "A", "old name", "Brand", '["Cat"]', '{"1": "2.00"}', '{"Size": "S"}', "note")],
        "variant_id bigint, item_number string, product_name string, brand string, category_hierarchy string, "
        "price string, specifications string, validation_notes string")
    for c in merge.MERGED_COLUMNS:
        if c not in stored.columns:
            stored = stored.withColumn(c, F.lit(None).cast("string"))
    stored = decode_variants(stored.withColumn("scraped_at", stored["variant_id"].cast("timestamp")))
    writes = spark.createDataFrame([
        (3, "A", ["product_name", "brand"], "new name", None),
        (1, "B", ["product_name"], "b first", "x"),
        (2, "A", ["brand"], None, "ignored, overwritten by write 3"),
        (4, "C", ["product_name"], "c", None),
    ], "write_id bigint, item_number string, present array<string>, product_name string, brand string")
    for c in merge.VALUE_COLUMNS:
        if c not in writes.columns:
            t = {"category_hierarchy": "array<string>", "image_urls": "array<string>", "price": "map<string,string>",
                 "scraped_at": "timestamp"}.get(c, "string")
            writes = writes.withColumn(c, F.lit(None).cast(t))
    got = {r["item_number"]: r for r in merge.upsert(stored, merge.fold_writes(writes)).collect()}
    assert got["A"]["product_name"] == "new name" and got["A"]["brand"] is None
    assert got["A"]["specifications"] == {"Size": "S"} and got["A"]["validation_notes"] == "note"
    assert got["A"]["category_hierarchy"] == ["Cat"]
    assert (got["B"]["variant_id"], got["C"]["variant_id"]) == (2, 3)
    assert got["B"]["validation_status"] == "pending" and got["B"]["extraction_method"] == "css-selector"
    assert got["B"]["category_hierarchy"] == [] and got["B"]["specifications"] == {}
    # Stored rows that share an item number: the newest counts, and new ids stay above all of them.
    again = stored.withColumn("variant_id", F.lit(5).cast("long")).withColumn("brand", F.lit("newer"))
    twice = merge.upsert(stored.unionByName(again), merge.fold_writes(writes.filter("item_number = 'B'"))).collect()
    assert sorted((r["item_number"], r["variant_id"], r["brand"]) for r in twice) == [("A", 5, "newer"), ("B", 6, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drop_listing_stubs(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    from vitrine.operators.product import product_page_extract
    extracted = {r["product_group_url"] for r in product_page_extract(spark, base).collect()}
    stored = read_table(spark, base, "catalog_variants").collect()
    want = {r["variant_id"] for r in stored
            if not (r["extraction_method"] == "json-ld" and r["product_group_url"] in extracted)}
    assert {r["variant_id"] for r in merge.drop_listing_stubs(spark, base).collect()} == want


def test_stub_hierarchy_fill_takes_lowest_id_donor(spark):
    catalog = spark.createDataFrame([
        (1, "u1", "[]"), (2, "u1", '["A", "B"]'), (3, "u1", '["C"]'), (4, "u2", "not json"), (5, "u3", None)],
        "variant_id bigint, product_group_url string, category_hierarchy string")
    rows = spark.createDataFrame([("u1", "x"), ("u2", "y"), ("u4", "z")], "product_group_url string, item_number string")
    got = {r["item_number"]: r["category_hierarchy"] for r in merge.fill_paths(rows, merge.donor_paths(catalog)).collect()}
    assert got == {"x": ["A", "B"], "y": [], "z": []}


def test_write_table_refuses_an_existing_folder(spark, scratch):
    out = os.path.join(scratch, "table")
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    assert merge.write_table(df, out).collect() == df.collect()
    with pytest.raises(Exception):
        merge.write_table(df, out)
