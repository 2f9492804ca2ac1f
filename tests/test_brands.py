"""Maker names of built brands."""

from __future__ import annotations

import pytest

from vitrine.operators import brands


@pytest.mark.parametrize("brand,want", [
    ("Acme®", "Acme"), ("Acme, Inc.", "Acme"), ("ACME Corp. Ltd", "ACME"), ("Acme (formerly Bolt)", "Acme"), ("Acme - formerly Bolt GmbH", "Acme"),
    ("  Acme   Dental ", "Acme Dental"), ("Nobel S.p.A.", "Nobel"), ("Costco", "Costco"), ("Inc", "Inc"), ("(r)", "(r)"), ("Žalisol™", "Žalisol"), (" ", None), (None, None),
])
def test_maker_names(spark, brand, want):
    df = spark.createDataFrame([(brand,)], "brand string")
    assert df.select(brands.maker_name(df["brand"])).first()[0] == want


def test_variants_of_a_maker_share_one_name(spark):
    rows = ["Acme"] * 3 + ["ACME Inc."] * 2 + ["acme dental", "Bolt Dental", "bolt-dental GmbH", "Dental", None, ""]
    df = spark.createDataFrame([(k, b) for k, b in enumerate(rows)], "variant_id long, brand string")
    got = {r["variant_id"]: r["maker"] for r in brands.one_name_per_maker(df).collect()}
    assert [got[k] for k in range(len(rows))] == ["Acme"] * 6 + ["Bolt Dental"] * 2 + ["Dental", None, None]
