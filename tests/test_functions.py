"""Column expressions checked against plain-Python versions of the same rules, on small
built rows that include odd values (NULL, blanks, tabs, non-ASCII, repeated keys)."""

from __future__ import annotations

import re
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from vitrine.functions import availability as A
from vitrine.functions import json_text as J
from vitrine.functions import price as P
from vitrine.functions import text as T
from vitrine.functions.page_tree import Page
from vitrine.functions import urls as U


def _eval(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", expr_fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


TEXTS = ["", " a ", "\t x \n", "two\nlines ", "a b", "  ", None, "é ™ ", "line1\n\n  line2  \n", "no-change"]


def test_strip_ws_matches_str_strip(spark):
    got = _eval(spark, TEXTS, T.strip_ws)
    assert got == [None if v is None else v.strip() for v in TEXTS]


def test_first_line(spark):
    got = _eval(spark, TEXTS, T.first_line)
    assert got == [None if v is None else v.split("\n")[0].strip() for v in TEXTS]


def test_collapse_ws_only_when_multiline(spark):
    got = _eval(spark, TEXTS, T.collapse_ws_if_multiline)
    want = [None if v is None else (" ".join(v.split()) if "\n" in v else v) for v in TEXTS]
    assert got == want


def test_clean_lines(spark):
    got = _eval(spark, TEXTS, T.clean_lines)
    want = ["\n".join(x.strip() for x in (v or "").split("\n") if x.strip()) for v in TEXTS]
    assert got == want


def test_strip_fences(spark):
    vals = ['```json\n[1]\n```', 'json [2]', '  [3]  ', '```\n{"a": 1}```']
    assert _eval(spark, vals, T.strip_fences) == ["[1]", "[2]", "[3]", '{"a": 1}']


def test_let_evaluates_body_on_value(spark):
    got = _eval(spark, ["ab", None], lambda c: T.let(F.upper(c), lambda x: F.concat(x, x)))
    assert got == ["ABAB", None]


# --- URLs ---------------------------------------------------------------------------------

def _segment(url: str, targets=None):
    path = urlparse(url).path if "://" in url else url.split("?")[0].split("#")[0]
    path = re.sub(r";[^/]*$", "", path)
    if not path.startswith("/catalog/"):
        return None
    seg = path[len("/catalog/"):].split("/")[0]
    return seg or None


URLS = [
    "https://shop.example/catalog/gloves/nitrile?p=2",
    "https://shop.example/catalog/gloves",
    "https://shop.example/catalog/",
    "https://shop.example/catalog/glovesx/a",
    "https://shop.example/Catalog/gloves/a",
    "https://shop.example/catalog/gloves;jsessionid=1",
    "https://shop.example/catalog/sutures-surgical-products/x#frag",
    "https://shop.example/blog/catalog/gloves",
    "https://shop.example",
    "/catalog/gloves/a",
    "https://shop.example/catalog//gloves",
]


def test_catalog_segment_matches_urlparse(spark):
    assert _eval(spark, URLS, U.catalog_segment) == [_segment(u) for u in URLS]


def test_strip_query_and_last_path_part(spark):
    vals = ["https://a/b/c?x=1#y", "https://a/b/c/", "https://a/b/c//", "plain"]
    assert _eval(spark, vals, U.strip_query) == ["https://a/b/c", "https://a/b/c/", "https://a/b/c//", "plain"]
    assert _eval(spark, vals, U.last_path_part) == ["c?x=1#y", "c", "c", "plain"]


# --- availability -------------------------------------------------------------------------

# Stored text, text with schema terms mapped, and cleaned text.
AVAIL = [
    ("https://schema.org/InStock", "In Stock", "In Stock"),
    ("http://schema.org/PreOrder", "Special Order", "Special Order"),
    ("https://schema.org/Discontinued", "Discontinued", "Discontinued"),
    ("In Stock", "In Stock", "In Stock"),
    ("In Stock\n  Add to Cart", "In Stock\n  Add to Cart", "In Stock"),
    ("Out of Stock | Notify Me", "Out of Stock | Notify Me", "Out of Stock"),
    ("Notify Me", "Notify Me", None),
    ("", None, None),
    (None, None, None),
    ("add to cart", "add to cart", "add to cart"),
    ("Backorder,  Email Me ,", "Backorder,  Email Me ,", "Backorder"),
    ("  In\tStock  ", "  In\tStock  ", "In\tStock"),
]


def test_availability_mapping_and_cleaning(spark):
    stored = [v for v, _, _ in AVAIL]
    assert _eval(spark, stored, A.schema_mapped) == [mapped for _, mapped, _ in AVAIL]
    assert _eval(spark, stored, A.clean) == [clean for _, _, clean in AVAIL]


# --- price text -----------------------------------------------------------------------------

PRICES = {
    "Qty\nPrice\n1\n$12.50\n10\n$11.00": [(1, "12.50"), (10, "11.00")],
    "Qty\nPrice\n10\n$1,234.00\n1\n$1,300.00": [(1, "1300.00"), (10, "1234.00")],
    "Call for price": [],
    "$9.99 each": [(1, "9.99")],
    "  \n1\n\n$5.00\n1\n$4.00\n": [(1, "4.00")],
    "Qty\n5\nfree\n6\n$3.10": [(6, "3.10")],
    "12\n24\n$2.00": [(12, "24")],
    "": [],
    None: [],
    "Price: $1,999.95 / box": [(1, "1999.95")],
}


def test_tiers_from_text(spark):
    got = _eval(spark, list(PRICES), P.tiers_from_text)
    assert [[(t["qty"], t["price"]) for t in g] for g in got] == list(PRICES.values())


STORED = {
    '{"10": "9.00", "1": "10.00"}': [("1", "$10.00"), ("10", "$9.00")],
    "{}": [("", "")],
    '{"": "12.00"}': [("", "$12.00")],
    "Call for price": [("", "Call for price")],
    '{"1": "3.00", "x": "1"}': [("", "$3.00")],
    '{"2": "1.00", "100": "0.50", "20": "0.75"}': [("2", "$1.00"), ("20", "$0.75"), ("100", "$0.50")],
    "{bad": [("", "{bad")],
    "{'1': '3.00'}": [("", "{'1': '3.00'}")],
    '{"1": "3.00"} sold out': [("", '{"1": "3.00"} sold out')],
}


def test_export_tiers(spark):
    got = _eval(spark, list(STORED), P.export_tiers)
    assert [[(t["Quantity"], t["price_per_unit"]) for t in g] for g in got] == list(STORED.values())


def test_only_one_whole_json_value_is_read(spark):
    bad = ["{'a': 'b'}", '{"a": "b"} x', '{"a": 1}] x', '{"a": 1}, {"b": 2}', '1, "w": 2', "", None, "text", '{"a": ', "[1] [2]"]
    good = ['{"a": "b"}', " [1, 2] ", "7", '"x"', "null", "{}", "[]", '{"a": {"b": [1]}}']
    assert _eval(spark, bad, J.strict_json) == [None] * len(bad)
    assert _eval(spark, good, J.strict_json) == good


def test_tiers_to_map_keeps_order(spark):
    df = spark.createDataFrame([("1\n$2.00\n5\n$1.50",)], "t string")
    out = df.select(P.tiers_to_map(P.tiers_from_text(F.col("t"))).alias("m")).first()["m"]
    assert list(out.items()) == [("1", "2.00"), ("5", "1.50")]


@pytest.mark.parametrize("html,want", [
    ("a &amp;lt; b", "a &lt; b"),
    ("<p> x </p> <b>y</b>", "xy"),
    ("&quot;q&quot; &trade;", '"q" ™'),
])
def test_tag_and_entity_stripping(html, want):
    page = Page(html)
    assert page.text(page.whole) == want


def test_elements_end_where_they_should():
    # Built markup: a cell without its end tag, a stray end tag, an element left open, and one without content.
    page = Page("<table><tr><td>a<td>b</i></tr><tr><td><table><tr><td>in</table>c</table><p>left <b>open<br>end")
    texts = {name: [page.text(e) for e in page.find(lambda e, name=name: e.name == name)] for name in ("tr", "td", "table", "p", "b", "br")}
    assert texts == {"tr": ["ab", "inc", "in"], "td": ["a", "b", "inc", "in"], "table": ["abinc", "in"], "p": ["leftopenend"],
                     "b": ["openend"], "br": [""]}


def test_first_int_and_money(spark):
    vals = ["Qty 6", "12+", "none", None, "$1,234.50 each", "call"]
    assert _eval(spark, vals, P.first_int) == [6, 12, None, None, 1, None]
    assert _eval(spark, vals, P.money) == ["6", "12", None, None, "1234.50", None]


def test_jobs_by_state(spark):
    from vitrine.operators.jobs import jobs_by_state
    state = spark.createDataFrame([("a", "category", "pending"), ("b", "product", "pending"), ("c", "category", "done")],
                                  "url string, job_type string, status string")
    assert [r["url"] for r in jobs_by_state(state, "category").collect()] == ["a"]


def test_split_list(spark):
    got = _eval(spark, ["a, b,,c", " gloves ,sutures-surgical-products ", "", None], T.split_list)
    assert got == [["a", "b", "c"], ["gloves", "sutures-surgical-products"], [], None]
