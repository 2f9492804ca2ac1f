"""Searches over vectors against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from vitrine.llm import hard_negatives, scoring, top_k


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Small tables would otherwise end up in one task, where any dealing of blocks works."""
    names = [f"spark.sql.adaptive.{name}" for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")]
    for name in names:
        spark.conf.set(name, "1b")
    yield
    for name in names:
        spark.conf.unset(name)


def _vectors():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    near = [base[k % 12] + rng.normal(size=8) * 0.1 * (k % 3) for k in range(400)]  # every third repeats a vector
    odd = [None, [math.nan] * 8, [None] + [1.0] * 7, [math.inf] * 8, [0.0] * 8, [1.5, -2.0], [], [1e30] * 8]
    return [*(v.tolist() for v in near), *odd]


def _usable(vectors):
    """Vectors as whole numbers, without those that take no part."""
    for k, v in enumerate(vectors):
        if v is not None and None not in v and all(math.isfinite(x) and abs(x) < 1e6 for x in v):
            yield k, [math.floor(64 * float(np.float32(x))) for x in v]


def _scores(query, others):
    return sorted((-sum(a * b for a, b in zip(query, v, strict=False)), k) for k, v in others)


@pytest.mark.parametrize("piece", [4096, 7])
def test_top_products_match_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(scoring, "ROWS", piece)
    monkeypatch.setattr(scoring, "QUERIES", piece)
    vectors = _vectors()
    rows = spark.createDataFrame([*enumerate(vectors), (None, [1.0] * 8), (3, vectors[3])], "id long, vector array<float>")
    known = dict(_usable(vectors))
    want = {(q, rank, k, -s) for q in known if q % 20 == 0 or q > 400
            for rank, (s, k) in enumerate(_scores(known[q], [o for o in known.items() if o[0] != q])[:20], 1)}
    got = top_k.top_products(rows, (F.col("id") % 20 == 0) | (F.col("id") > 400), k=20, scale=64).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_fewer_rows_than_results(spark):
    rows = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [2.0])], "id long, vector array<double>")
    got = top_k.top_products(rows, F.col("id") < 3, k=5, scale=1).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 2), (1, 2, 3, 2), (2, 1, 3, 4), (2, 2, 1, 2)]
    assert top_k.top_products(rows.limit(0), F.lit(True), k=5, scale=1).count() == 0


@pytest.mark.parametrize("piece", [4096, 7])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(scoring, "ROWS", piece)
    monkeypatch.setattr(scoring, "QUERIES", piece)
    vectors = _vectors()
    label = {k: None if k % 50 == 3 else (k // 2) % 3 for k in range(len(vectors))}
    rows = [(k, v, label[k]) for k, v in enumerate(vectors)]
    known = {k: v for k, v in _usable(vectors) if label[k] is not None}
    want = set()
    for a in (k for k in known if k % 20 == 0):
        others = _scores(known[a], [o for o in known.items() if o[0] != a])
        negatives = [(k, -s) for s, k in others if label[k] != label[a]]
        for s, p in [x for x in others if label[x[1]] == label[a]][:5]:
            hard = [(k, n) for k, n in negatives if 30 * -s <= 100 * n <= 90 * -s][:10]
            want |= {(a, p, rank, k, -s, n) for rank, (k, n) in enumerate(hard, 1)}
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, "id long, vector array<float>, label int"), F.col("id") % 20 == 0,
                                        positives=5, negatives=10, lowest=30, highest=90, scale=64).collect()
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want


def test_coordinate_ranges_lose_no_vector():
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(size=(500, 6)) * 20)
    bucket = hard_negatives.Bucket(vectors)
    for query in vectors[:50]:
        scores = vectors @ query
        for least in (np.sort(scores)[-10], 1, 0, scores.max() * 0.9):
            found = bucket.candidates(query, least)
            assert set(np.flatnonzero(scores >= least)) <= set(found)
        assert len(bucket.candidates(query, scores.max())) < 400


@pytest.mark.parametrize("spread", [0.1, 3.0])  # close groups and unrelated vectors
def test_best_rows_of_overlapping_windows(spread):
    rng = np.random.default_rng(5)
    vectors = np.floor((rng.normal(size=(20, 16))[np.arange(600) % 20] + rng.normal(size=(600, 16)) * spread) * 20)
    vectors[300:] = vectors[:300]  # equal scores go to the smaller id
    ids, allowed, bucket = rng.permutation(600), np.arange(600) % 3 > 0, hard_negatives.Bucket(vectors)
    for query in vectors[:40]:
        scores = vectors @ query
        top = scores.max()
        windows = np.array([[0.3 * top, 0.9 * top], [0.8 * top, top], [0.85 * top, 0.95 * top], [top + 1, top + 2], [-np.inf, np.inf], [5, 4]])
        for some in (windows, windows[1:3], np.array([[0.99 * top, top]])):
            found = list(hard_negatives.best_in_windows(bucket, ids, allowed, query, some, 7))
            for (low, high), (got, reached) in zip(some, found, strict=True):
                want = sorted((-s, i) for s, i, a in zip(scores, ids, allowed, strict=True) if a and low <= s <= high)[:7]
                assert [*zip(-reached, got, strict=True)] == want


def test_no_rows_and_no_positives(spark):
    schema = "id long, vector array<float>, label string"
    for rows in ([], [(0, [1.0], "a"), (1, [1.0], "b")]):
        found = hard_negatives.hard_negatives(spark.createDataFrame(rows, schema), F.lit(True), 5, 10, 30, 90, 64)
        assert found.count() == 0
