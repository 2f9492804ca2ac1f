"""Normalisation: applying model answers (against a plain-Python replay of the answers),
request batching invariants and the unit-size rules."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators import normalize as N
from vitrine.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_answers_touch_pending_rows_only(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    stored = {r["variant_id"]: r for r in read_table(spark, base, "catalog_variants").collect()}
    pending = {r["id"] for r in N.normalize_pending_scan(spark, base).collect()}
    named = {r["id"] for r in N.answer_records(read_table(spark, base, "norm_answers")).collect()}
    for r in N.normalize_apply_answers(spark, base).collect():
        old = stored[r["variant_id"]]
        assert r["answered"] == (r["variant_id"] in pending & named)
        assert r["validation_status"] == ("normalized" if r["variant_id"] in pending else old["validation_status"])
        if not r["answered"]:
            assert (r["unit_size"], r["specifications"]) == (old["unit_size"], old["specifications"])


def test_answer_forms(spark):
    rows = [(i, "css-selector", "pending", "raw", "{}") for i in (1, 2, 3, 4)] + [(5, "json-ld", "pending", "x", None)]
    df = spark.createDataFrame(rows, "variant_id bigint, extraction_method string, validation_status string, "
                                     "unit_size string, specifications string")
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    answers = spark.createDataFrame([
        (1, t, '```json\n[{"id": 1, "unit_size": "100/box", "specifications": {"Size": "S"}}]\n```'),
        (2, t, 'json [{"id": 2, "unit_size": "", "specifications": "Size: M"}, {"id": 5, "unit_size": "9/box"}]'),
        (3, t + dt.timedelta(1), '[{"id": 1, "unit_size": "50/box", "specifications": null}]'),
        (4, t, '{"results": [{"id": 3, "unit_size": "1/each"}]}'),
        (5, t, '[{"id": 4, "unit_size": "2/box", "specifications": {"Col'),
        (6, t, '[{"id": 3, "unit_size": "7/box"}] All done.'),
    ], "batch_id bigint, answered_at timestamp, content string")
    got = {r["variant_id"]: (r["unit_size"], r["specifications"], r["validation_status"], r["answered"])
           for r in N.apply_answers(df, answers).collect()}
    assert got == {1: ("50/box", "{}", "normalized", True), 2: ("raw", "Size: M", "normalized", True),
                   3: ("raw", "{}", "normalized", False), 4: ("raw", "{}", "normalized", False),
                   5: ("x", None, "pending", False)}
    assert sorted(r[0] for r in N.unparsable_answers(answers).collect()) == [4, 5, 6]


def test_answered_values_keep_their_types(spark):
    answers = spark.createDataFrame([(1, None, json.dumps([
        {"id": 1, "unit_size": 7, "specifications": {"Count": 5, "x": [1, "a:b"], "Ok": True}},
        {"id": 2, "unit_size": "7", "specifications": '{"a":1}'},
        {"id": 3, "specifications": {}}, {"id": 4, "specifications": ["S", "M"]}]))],
        "batch_id bigint, answered_at timestamp, content string")
    got = {r["id"]: (r["unit_size"], r["specifications"]) for r in N.answer_records(answers).collect()}
    assert got == {1: (None, '{"Count": 5, "x": [1, "a:b"], "Ok": true}'), 2: ("7", '{"a":1}'), 3: (None, "{}"),
                   4: (None, '["S", "M"]')}


@pytest.mark.parametrize("size", [1, 7, 200])
def test_request_batches_cover_every_record_once(spark, data_root, size):
    base = os.path.join(data_root, "odd")
    pending = {r["id"] for r in N.normalize_pending_scan(spark, base).collect()}
    batches = N.normalize_requests(spark, base, batch_size=size).collect()
    ids = [i for b in batches for i in b["ids"]]
    assert sorted(ids) == sorted(pending)
    assert sorted(b["batch_no"] for b in batches) == list(range(1, len(batches) + 1))
    assert all(1 <= b["n"] <= size for b in batches)
    assert sum(b["n"] < size for b in batches) <= 1
    for b in batches:
        recs = json.loads(b["request"])
        assert sorted(r["id"] for r in recs) == b["ids"]
        assert all(list(r) == N.REQUEST_FIELDS for r in recs)


@pytest.mark.parametrize("raw,want", [
    ("x-small, 100/box", "100/box"), ("bx/100", "100/box"), ("#15C, 100/box", "100/box"), ("Wall holder", "1"),
    ("per box of 50", "50/box"), ("1 vial, 2.5 ml", "2.5ml/vial"), ("Pack 12ct", "12/pkg"), ("200/Bags", "200/bag"),
    (None, "1"), ("", "1"), ("Medium\n10/pk", "10/pkg"), ("2 pairs", "1"), ("12 / Case", "12/case"),
    ("Per box of 100.", "100/box"), ("bx/100.", "100/box"), ("bx/10.5", "1"),
    ("1,000/box", "1,000/box"), ("case/12,500", "12,500/case"), ("small,100/box", "100/box"), ("Pack 1,000ct", "1,000/pkg"),
])
def test_unit_size_rules(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "r string")
    assert df.select(N.unit_size_rule(F.col("r"))).first()[0] == want


def test_spec_rules_pick_distinguishing_words(spark):
    df = spark.createDataFrame([("Nitrile Exam Gloves Large Blue 100/box",), ("Bur #330 Carbide",), ("",)], "t string")
    got = [r[0] for r in df.select(N.spec_rule(F.col("t"))).collect()]
    assert got[0] == {"Size": "Large", "Color": "Blue", "Material": "Nitrile"}
    assert got[1] == {"Shape": "#330", "Material": "Carbide"}
    assert got[2] == {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_normalisation_falls_back_to_rules(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    applied = {r["variant_id"]: r for r in N.normalize_apply_answers(spark, base).collect()}
    pending = {r["id"]: r["raw_unit_size"] for r in N.normalize_pending_scan(spark, base).collect()}
    rules = {r["id"]: r["unit_size"] for r in N.unit_size_rules(spark, base).collect()}
    for r in N.normalize_with_model(spark, base).collect():
        a = applied[r["variant_id"]]
        if r["variant_id"] not in pending:
            assert r["source"] is None and r["validation_status"] == a["validation_status"]
        elif a["answered"]:
            assert (r["source"], r["unit_size"], r["specifications"]) == ("model", a["unit_size"], a["specifications"])
        else:
            assert (r["source"], r["unit_size"]) == ("rules", rules[r["variant_id"]])
            assert isinstance(json.loads(r["specifications"]), dict)
        if r["variant_id"] in pending:
            assert r["validation_status"] == "normalized"
