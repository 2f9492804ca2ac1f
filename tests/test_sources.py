"""Sources: sitemap documents and the stored variant table, checked against a plain-Python
reading of the same rows (xml.etree for XML, json for JSON text)."""

from __future__ import annotations

import json
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from vitrine.sources import variants
from vitrine.sources.tables import read_table


def _python_locs(xml_text: str):
    try:
        root = ET.fromstring(xml_text)
    except ET.ParseError:
        return None
    return [(el.text or "").strip() for el in root.iter() if el.tag.rsplit("}", 1)[-1] == "loc"]


def _decode(text, kind):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if kind == "list":
        return v if isinstance(v, list) and all(isinstance(x, str) for x in v) else None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_variant_table_round_trip(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    raw = {r["variant_id"]: r for r in read_table(spark, base, "catalog_variants").collect()}
    for r in variants.decode_variant_table(spark, base).collect():
        src = raw[r["variant_id"]]
        for col in ("category_hierarchy", "image_urls"):
            want = _decode(src[col], "list")
            if want is not None:
                assert r[col] == want
            else:
                assert r[col] is None and r[f"bad_{col}"] == src[col]
        want = _decode(src["price"], "map")
        if want is not None and all(isinstance(v, str) for v in want.values()):
            assert r["price"] == want
        elif want is None:
            assert r["price"] is None and r["bad_price"] == src["price"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoded_specifications_keep_key_order(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    raw = {r["variant_id"]: r["specifications"] for r in read_table(spark, base, "catalog_variants").collect()}
    decoded = variants.decode_variant_table(spark, base).select(
        "variant_id", F.map_keys("specifications").alias("keys"), "bad_specifications")
    for r in decoded.collect():
        want = _decode(raw[r["variant_id"]], "map")
        if want is None:
            assert r["keys"] is None and r["bad_specifications"] == raw[r["variant_id"]]
        else:
            assert r["keys"] == list(want)
