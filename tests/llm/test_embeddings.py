"""Embedding near-duplicates against all pairs, on built vectors."""

from __future__ import annotations

import numpy as np

from vitrine.llm import blocks, embeddings

SCHEMA = "vec_id long, embedding array<float>, n int"


def _rows():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 32))
    near = [base[k % 40] + rng.normal(size=32) * 0.15 for k in range(160)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0], []]
    vectors = [*base.tolist(), *(v.tolist() for v in near), base[0].tolist(), (base[0] * 3).tolist(), *odd]
    return [(k, v, 1) for k, v in enumerate(vectors)]


def _expected(rows):
    units = {}
    for k, v, _ in rows:
        if v and None not in v and np.isfinite(v).all() and any(v):
            x = np.asarray(v, dtype=np.float32).astype(float)
            units[k] = x / np.linalg.norm(x)
    links = {k: {j for j, y in units.items() if j != k and len(x) == len(y) and x @ y >= 0.95} for k, x in units.items()}
    label = {k: k for k, _, _ in rows}
    for _ in rows:
        for k, others in links.items():
            label[k] = min([label[k], *(label[j] for j in others)])
    return {k: (len(links.get(k, ())), label[k]) for k, _, _ in rows}


def test_links_and_groups_match_all_pairs(spark, monkeypatch):
    rows = _rows()
    want = _expected(rows)
    for piece in (4096, 16):  # whole cells, then cells compared in pieces
        monkeypatch.setattr(blocks, "PIECE", piece)
        got = embeddings.embedding_classes(spark.createDataFrame(rows, SCHEMA)).collect()
        found = sum(r["n_links"] for r in got)
        total = sum(n for n, _ in want.values())
        assert len(got) == len(rows) and 0.98 * total <= found <= total
        assert all(r["n_links"] <= want[r["id"]][0] and r["component_id"] >= want[r["id"]][1] for r in got)
        assert np.mean([r["component_id"] == want[r["id"]][1] for r in got]) > 0.98


def test_no_vectors(spark):
    assert embeddings.embedding_classes(spark.createDataFrame([], SCHEMA)).count() == 0
