"""Monitoring queries on built rows: the data-quality checks, the run summary's rounding and
the regression check of known pages."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from vitrine.operators import checks, monitor
from vitrine.operators.merge import decoded_catalog
from vitrine.operators.product import product_page_extract


def test_quality_checks(spark):
    rows = [
        (1, "$36.99", "Kit", "Group", "Acme", {"1": "12.00"}, "In Stock"),
        (2, "A-1", "Kit", "Group", "Acme", {"1": "0.01"}, "In Stock"),
        (3, "A-2", "Kit", "Group", "Acme", {"1": "0.00"}, "In stock"),
        (4, "A-3", "N/A Kit", "Group", "Acme", {"1": "5.00"}, "In Stock"),
        (5, "A-4", "Group", " group ", "Acme", {"1": "5.00"}, "In Stock"),
        (6, "A-5", "Kit", "Group", "Acme", {}, "Out of Stock"),
        (7, "A-6", "Kit", "Group", "Acme", {}, "Special Order"),
        (8, "A-7", "Kit", "Group", None, {"1": "1,250.00", "10": "1,100.00"}, None),
        (9, "A-8", "Kit", "Group", "N/A", None, "In Stock"),
    ]
    df = spark.createDataFrame(rows, "variant_id bigint, item_number string, product_name string, "
                                     "product_group_name string, brand string, price map<string,string>, "
                                     "availability string")
    got = {r["variant_id"]: (r["quality_status"], r["quality_notes"]) for r in monitor.quality_checks(df).collect()}
    assert got[1] == ("invalid", "item number looks like a price")
    assert got[2] == ("invalid", "implausibly small price")
    assert got[3] == ("invalid", "in stock with a zero price")
    assert got[4] == ("warning", "placeholder brand")
    assert got[5] == ("warning", "variant name equals group name")
    assert got[6] == ("warning", "missing price")
    assert got[7] == ("valid", None)
    assert got[8] == ("valid", None)
    assert got[9] == ("warning", "placeholder brand; missing price")


@pytest.mark.parametrize("llm,total", [(1, 16), (3, 16), (1, 8), (0, 0), (1, 3), (2, 3), (5, 40)])
def test_fallback_share_rounds_half_to_even(spark, llm, total):
    rows = [("llm-fallback", "valid")] * llm + [("css-selector", None)] * (total - llm)
    df = spark.createDataFrame(rows, "extraction_method string, validation_status string")
    got = monitor.summary(df).first()
    # Exact decimal arithmetic, ties to even, as the run report prints it.
    from decimal import ROUND_HALF_EVEN, Decimal
    want = 0.0 if total == 0 else float((Decimal(llm) * 100 / Decimal(total)).quantize(Decimal("0.1"), ROUND_HALF_EVEN))
    assert (got["total"], got["llm"], got["fallback_pct"]) == (total, llm, want)


def test_rows_are_compared_as_multisets(spark):
    rows = lambda text: spark.createDataFrame([tuple(r) for r in text.split()], "k string, v string")
    # The keys: a and c are equal but for order, b lacks a repeated row, d has one more, e is all missing, f was not expected.
    got = checks.compared_rows(rows("a1 a2 b1 b1 c1 c1 d1 e1"), rows("a2 a1 b1 b2 c1 c1 d1 d1 f1"), "k").collect()
    assert sorted(map(tuple, got)) == [("a", 2, 2, 0, 0, "match"), ("b", 2, 2, 1, 1, "diverged"), ("c", 2, 2, 0, 0, "match"),
                                       ("d", 1, 2, 0, 1, "diverged"), ("e", 1, 0, 1, 0, "diverged")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_known_pages_match_their_stored_rows(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    fields = [c for c in checks.CHECKED_FIELDS if c != "price"]
    stored, extracted = defaultdict(Counter), defaultdict(Counter)
    for r in decoded_catalog(spark, base).filter("extraction_method = 'css-selector'").collect():
        stored[r["product_group_url"]][(*[r[c] for c in fields], str(None if r["price"] is None else sorted(r["price"].items())))] += 1
    for r in product_page_extract(spark, base).collect():
        extracted[r["product_group_url"]][(*[r[c] for c in fields], str(sorted(r["price"].items())))] += 1
    want = {u: (rows.total(), extracted[u].total(), (rows - extracted[u]).total(), (extracted[u] - rows).total()) for u, rows in stored.items()}
    got = {r[0]: tuple(r)[1:] for r in checks.known_pages_check(spark, base).collect()}
    assert got == {u: (*n, "match" if n[2:] == (0, 0) else "diverged") for u, n in want.items()}
    assert any(v[-1] == "match" for v in got.values())
