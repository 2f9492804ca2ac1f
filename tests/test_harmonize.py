"""Specification-key harmonisation against a brute-force Python version (all key pairs per
group, union-find components) on the smallest and the odd tables, plus built rows."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from itertools import combinations

import pytest

from vitrine.operators import harmonize as H
from vitrine.sources.tables import read_table


def _specs(text):
    if text is None or not text.lstrip().startswith("{"):
        return {}
    try:
        v = json.loads(text)
    except ValueError:
        return {}
    if not isinstance(v, dict):
        return {}
    return {k: (x if isinstance(x, str) or x is None else json.dumps(x, separators=(",", ":"))) for k, x in v.items()}


def brute_force(rows):
    """counts, exclusive pairs, clusters and renames from normalized rows."""
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["variant_id"]):
        if r["validation_status"] == "normalized":
            groups[r["product_group_name"]].append(list(_specs(r["specifications"])))
    counts, pairs, clusters, renames = {}, set(), {}, {}
    for g, key_lists in groups.items():
        order, n = [], defaultdict(int)
        for keys in key_lists:
            for k in keys:
                if k not in n:
                    order.append(k)
                n[k] += 1
        pos = {k: i + 1 for i, k in enumerate(order)}
        for k in order:
            counts[(g, k)] = (n[k], pos[k])
        together = {frozenset(p) for keys in key_lists for p in combinations(set(keys), 2)}
        excl = [tuple(sorted(p)) for p in combinations(order, 2) if frozenset(p) not in together]
        pairs.update((g, a, b) for a, b in excl)
        if len(order) < 2:
            continue
        parent = {k: k for k in order}

        def find(k):
            while parent[k] != k:
                k = parent[k]
            return k

        for a, b in excl:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb, key=pos.get)] = min(ra, rb, key=pos.get)
        members = defaultdict(list)
        for k in order:
            members[find(k)].append(k)
        for root, ks in members.items():
            cid = min(pos[k] for k in ks)
            for k in ks:
                clusters[(g, k)] = (cid, len(ks))
            if len(ks) > 1:
                canon = sorted(ks, key=lambda k: (-n[k], pos[k]))[0]
                renames.update({(g, k): canon for k in ks if k != canon})
    return counts, pairs, clusters, renames


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    rows = [r.asDict() for r in read_table(spark, base, "catalog_variants").collect()]
    return base, rows, brute_force(rows)


def test_counts(spark, case):
    base, _, (counts, _, _, _) = case
    got = {(r[0], r[1]): (r[2], r[3]) for r in H.spec_key_counts(spark, base).collect()}
    assert got == counts


def test_exclusive_pairs(spark, case):
    base, _, (_, pairs, _, _) = case
    assert {tuple(r) for r in H.spec_key_pairs_exclusive(spark, base).collect()} == pairs


def test_clusters_and_canonical(spark, case):
    base, _, (_, _, clusters, renames) = case
    assert {(r[0], r[1]): (r[2], r[3]) for r in H.spec_key_clusters(spark, base).collect()} == clusters
    assert {(r[0], r[1]): r[2] for r in H.spec_key_canonical(spark, base).collect()} == renames


def test_harmonize_specs(spark, case):
    base, rows, (_, _, _, renames) = case
    got = {r["variant_id"]: r for r in H.harmonize_specs(spark, base).collect()}
    for r in rows:
        g = got[r["variant_id"]]
        if r["validation_status"] != "normalized":
            assert (g["specifications"], g["validation_status"], g["fixed"]) == (
                r["specifications"], r["validation_status"], False)
            continue
        assert g["validation_status"] == "valid" and g["validation_notes"] is None
        specs = _specs(r["specifications"])
        new = {}
        for k, v in specs.items():
            new[renames.get((r["product_group_name"], k), k)] = v
        if any((r["product_group_name"], k) in renames for k in specs):
            assert g["fixed"] and list(json.loads(g["specifications"]).items()) == list(new.items())
        else:
            assert not g["fixed"] and g["specifications"] == r["specifications"]


def test_harmonize_twice_changes_nothing(spark, case):
    base, _, _ = case
    once = H.harmonize(read_table(spark, base, "catalog_variants")).drop("fixed")
    twice = H.harmonize(once)
    cols = ["variant_id", "specifications", "validation_status", "validation_notes"]
    assert twice.filter("fixed").count() == 0
    assert sorted(map(tuple, twice.select(cols).collect())) == sorted(map(tuple, once.select(cols).collect()))


def test_collision_keeps_first_position_and_later_value(spark):
    rows = [(1, "G", '{"Size": "S", "Color": "red"}'), (2, "G", '{"Size": "M"}'), (3, "G", '{"Glove Size": "L"}'),
            (4, "G", '{"Colour": "blue", "Glove Size": "XL"}'), (5, "G", '{"Size": "S", "Glove Size": "XS"}')]
    df = spark.createDataFrame([(v, g, s, "normalized", None, None) for v, g, s in rows],
                               "variant_id bigint, product_group_name string, specifications string, "
                               "validation_status string, validation_notes string, group_description string")
    parts = H.analyse(df)
    renames = {(r[1], r[2]) for r in parts["renames"].collect()}
    # Size-Colour, Colour-Color and Color-Glove Size never meet, so all four keys form one
    # cluster; Size and Glove Size tie on count and Size appears first.
    assert renames == {("Colour", "Size"), ("Color", "Size"), ("Glove Size", "Size")}
    got = {r["variant_id"]: r["specifications"] for r in H.harmonize(df).collect()}
    assert got[1] == '{"Size": "red"}'
    assert got[4] == '{"Size": "XL"}'
    assert got[2] == '{"Size": "M"}'
    built = spark.createDataFrame([("G", "Colour", "Size")], "product_group_name string, old_key string, new_key string")
    got = {r["variant_id"]: r["specifications"] for r in H.apply_renames(df, built).collect()}
    assert got[1] == '{"Size": "S", "Color": "red"}'
    assert got[4] == '{"Size": "blue", "Glove Size": "XL"}'


def test_propagation_on_a_long_chain(spark):
    # Keys k0..k7 where only neighbours in the chain never meet: one component, found only
    # after several rounds of propagation.
    rows, vid = [], 0
    names = [f"k{i}" for i in range(8)]
    for i in range(8):
        for j in range(i + 2, 8):
            vid += 1
            rows.append((vid, "G", json.dumps({names[i]: "a", names[j]: "b"})))
    df = spark.createDataFrame([(v, g, s, "normalized", None) for v, g, s in rows],
                               "variant_id bigint, product_group_name string, specifications string, "
                               "validation_status string, group_description string")
    want = brute_force([{"variant_id": v, "product_group_name": g, "specifications": s, "validation_status": "normalized"}
                        for v, g, s in rows])[2]
    got = {(r[H.GROUP], r["spec_key"]): (r["cluster_id"], r["cluster_size"])
           for r in H.analyse(df)["clusters"].collect()}
    assert got == want
    assert {v[1] for v in want.values()} == {8}


def test_conflict_report_matches_python(spark, case):
    base, rows, (counts, _, clusters, _) = case
    normalized = sorted((r for r in rows if r["validation_status"] == "normalized"), key=lambda r: r["variant_id"])
    want = {}
    for (g, k), (cid, size) in clusters.items():
        if size < 2:
            continue
        values = [_specs(r["specifications"])[k] for r in normalized
                  if r["product_group_name"] == g and k in _specs(r["specifications"])]
        descs = [r["group_description"] for r in normalized if r["product_group_name"] == g and r["group_description"]]
        want[(g, k)] = (cid, counts[(g, k)][0], values[:5], descs[0][:200] if descs else None)
    got = {(r[H.GROUP], r["spec_key"]): (r["cluster_id"], r["n"], r["samples"], r["description"])
           for r in H.spec_conflict_report(spark, base).collect()}
    assert got == want


def test_answers_of_any_length_rename_keys(spark):
    # Made-up answers: a very long one, and some that are not an object of strings.
    long = json.dumps({f"key {k}": f"name {k}" for k in range(5000)})
    answers = {"long": long, "number": '{"Size": 5}', "list": '["Size"]', "prose": "Use Size.", "after": '{"a": "b"} That is all.', "fenced": '```json\n{"a": "b"}\n```'}
    df = spark.createDataFrame([(k, g, None, c) for k, (g, c) in enumerate(answers.items())],
                               "answer_id long, product_group_name string, answered_at timestamp, content string")
    got = {r["product_group_name"]: r for r in H.answer_renames(df).collect()}
    assert {g: r["usable"] for g, r in got.items()} == {"long": True, "number": False, "list": False, "prose": False, "after": False, "fenced": True}
    assert len(got["long"]["m"]) == 5000 and got["fenced"]["m"] == {"a": "b"}


def _normalized(spark, specs):
    return spark.createDataFrame([(i, "G", s, "normalized", None, None) for i, s in enumerate(specs)],
                                 "variant_id bigint, product_group_name string, specifications string, "
                                 "validation_status string, validation_notes string, group_description string")


def test_a_group_of_many_keys_is_clustered(spark):
    # 20,000 keys, two on each variant: every key misses most others, so all are in one cluster.
    df = _normalized(spark, [json.dumps({f"k{2 * i}": "a", f"k{2 * i + 1}": "b"}) for i in range(10_000)])
    sizes = H.analyse(df)["clusters"].groupBy("cluster_id", "cluster_size").count().collect()
    assert [tuple(r) for r in sizes] == [(1, 20_000, 20_000)]


def test_renaming_keeps_value_types(spark):
    df = _normalized(spark, ['{"Size": 5, "Note": "a, b: \\"c\\"", "x": [1, true, null]}', '{"Size": 1, "x": 2, "Note": "n"}',
                             '{"size": 7.5, "x": 1, "Note": "\\u00e9"}'])
    got = {r["variant_id"]: r["specifications"] for r in H.harmonize(df).collect()}
    assert got[0] == '{"Size": 5, "Note": "a, b: \\"c\\"", "x": [1, true, null]}'
    assert got[2] == '{"Size": 7.5, "x": 1, "Note": "\\u00e9"}'
