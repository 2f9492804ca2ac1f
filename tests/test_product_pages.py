"""Product-page extraction on small built pages (all made up for the test), one per markup
form: embedded page data, grouped item rows with sub-groups, cut-off embedded data, a stub
page, error pages and a URL fetched twice."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vitrine.functions import markup as M
from vitrine.operators import pages as PG
from vitrine.operators import product as PR

HOST = "https://shop.example"


def _head(name, brand="Acme", desc="A long enough description text.", price="12.50"):
    return (f"<html><head><title>{name} | Shop Example</title></head><body>"
            f"<h1 class=\"page-title\"><span>{name}</span></h1>"
            f"<div class=\"pdp-brand-review\"><a href=\"/b\"><span itemprop=\"name\">{brand}</span></a></div>"
            f"<div class=\"gallery\"><img src=\"https://cdn/media/catalog/product/a.jpg?w=1&amp;v=2\">"
            f"<img src=\"https://cdn/media/catalog/product/placeholder.jpg\"></div>"
            f"<div class=\"price-box\"><span class=\"price\">From ${price}</span></div>"
            f"<div class=\"product attribute description\"><div class=\"value\">{desc}</div></div>")


def _row(item, name, mfr, desc, avail, price):
    return ("<div class=\"grouped-items\">"
            f"<span data-attr=\"Item #\">{item}</span><span data-attr=\"Product Name\">{name}</span>"
            f"<span data-attr=\"Mfr #\">{mfr}</span><span data-attr=\"Description\">{desc}</span>"
            f"<span data-attr=\"Stock Availability\">{avail}</span><span data-attr=\"Price\">{price}</span></div>")


def _panel(groups):
    body = "".join(f"<div class=\"group-container\"><strong x-text=\"itemgroup\">{g}</strong>{''.join(rows)}</div>"
                   for g, rows in groups)
    return f"<div id=\"personalization-panel\">{body}</div>"


def _live(doc, cut=False):
    text = json.dumps(doc)
    return f"<!-- LIVE_DOM_DATA: {text[:40] if cut else text} -->"


MARKUP_ROWS = [("Group A", [_row("A-1", " Glove  S ", "M1", "100/box", "In Stock\nAdd to Cart",
                                 "Qty\nPrice\n1\n$10.00\n10\n$9.00")]),
               ("Group B", [_row("A-2\nSKU", "", "", "", "Out of Stock", "Call for price"),
                            _row("", "no item", "", "", "", "$1.00")])]

LIVE_DOC = {"product_group_name": "Live Group", "brand": None, "group_description": "From live data.",
            "image_urls": ["https://cdn/media/catalog/product/live.jpg"], "from_price": "5.00",
            "variants_raw": [{"Item #": "L-1\nSKU", "Product Name": "Live One", "Mfr #": " LM ", "Description": "bx/50",
                              "Stock Availability": "In Stock", "Price": "Qty\nPrice\n1\n$5.00\n12\n$4,500.00"},
                             {"Item #": "  ", "Product Name": "dropped"}]}

STUB_DOC = {"product_group_name": "Stub Group", "brand": "Stubco", "group_description": None, "image_urls": [],
            "from_price": "7.25", "variants_raw": []}

T0 = dt.datetime(2026, 3, 1)


def _pages(spark):
    rows = [
        (1, f"{HOST}/live.html", 200, T0, _head("Markup Name", brand="Markup Brand") + "</body>" + _live(LIVE_DOC)),
        (2, f"{HOST}/markup.html", 200, T0, _head("Markup Group") + _panel(MARKUP_ROWS) + "</body></html>"),
        (3, f"{HOST}/cut.html", 200, T0, _head("Cut Group") + _panel(MARKUP_ROWS[:1]) + "</body>" + _live(LIVE_DOC, cut=True)),
        (4, f"{HOST}/stub-item.html", 200, T0, _head("Stub Group") + "</body>" + _live(STUB_DOC)),
        (5, f"{HOST}/gone.html", 404, T0, "<html>Not found</html>"),
        (6, f"{HOST}/error.html", 500, T0, ""),
        (7, f"{HOST}/twice.html", 200, T0, _head("Twice") + _panel([("0", [_row("OLD", "old", "", "", "", "$1.00")])])),
        (8, f"{HOST}/twice.html", 200, T0 + dt.timedelta(days=1),
         _head("Twice") + _panel([("0", [_row("NEW", "new", "", "", "", "$2.00")])])),
        (9, f"{HOST}/empty.html", 200, T0, _head("Empty") + "<p>nothing here</p></body></html>"),
    ]
    return spark.createDataFrame(rows, "page_id bigint, url string, status_code int, fetched_at timestamp, html string")


@pytest.fixture(scope="module")
def extracted(spark):
    per_page = PR.extract_latest(_pages(spark)).filter("status_code = 200")
    return {(r["page_id"], r["item_number"]): r.asDict() for r in PR.explode_rows(per_page).collect()}


def test_keys(extracted):
    assert sorted(extracted) == [(1, "L-1"), (2, "A-1"), (2, "A-2"), (3, "A-1"), (4, "stub-item.html"), (8, "NEW")]


def test_live_rows_fill_missing_brand_from_markup(extracted):
    r = extracted[(1, "L-1")]
    assert r["product_group_name"] == "Live Group"
    assert r["brand"] == "Markup Brand"
    assert r["product_name"] == "Live One"
    assert r["manufacturer_number"] == "LM"
    assert r["price"] == {"1": "5.00", "12": "4500.00"}
    assert r["unit_size"] == r["description"] == "bx/50"
    assert r["group_description"] == "From live data."
    assert r["image_urls"] == ["https://cdn/media/catalog/product/live.jpg"]
    assert (r["extraction_method"], r["validation_status"]) == ("css-selector", "pending")


def test_markup_rows_with_subgroups(extracted):
    a1, a2 = extracted[(2, "A-1")], extracted[(2, "A-2")]
    assert a1["subgroup_name"] == "Group A" and a2["subgroup_name"] == "Group B"
    assert a1["product_name"] == "Glove  S"
    assert a1["price"] == {"1": "10.00", "10": "9.00"}
    assert a1["availability"] == "In Stock\nAdd to Cart"
    assert a2["product_name"] == "A-2"
    assert a2["manufacturer_number"] is None and a2["description"] is None
    assert a2["price"] == {}
    assert a1["product_group_name"] == "Markup Group" and a1["brand"] == "Acme"
    assert a1["image_urls"] == ["https://cdn/media/catalog/product/a.jpg"]


def test_cut_embedded_data_falls_back_to_markup(extracted):
    assert extracted[(3, "A-1")]["product_group_name"] == "Cut Group"


def test_stub_row(extracted):
    r = extracted[(4, "stub-item.html")]
    assert r["product_group_name"] == r["product_name"] == "Stub Group"
    assert r["price"] == {"": "7.25"}
    assert r["availability"] == "Out of Stock"
    assert r["brand"] == "Stubco"


def test_outcomes_per_fetch(spark):
    per_page = PR.extract_pages(_pages(spark))
    got = {r["page_id"]: (r["status"], r["error"], r["variants"]) for r in PG.fetch_outcomes(per_page).collect()}
    assert got[1] == ("tier2_complete", None, 1)
    assert got[2] == ("tier2_complete", None, 2)
    assert got[5] == ("skipped_404", None, 0)
    assert got[6] == ("tier2_failed", "HTTP 500", 0)
    assert got[9] == ("tier2_failed", "No variants extracted", 0)


def test_extraction_does_not_shuffle_html(spark):
    """Pages are parsed where they are read: no shuffle carries the page text."""
    import contextlib
    import io
    import re

    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        PR.explode_rows(PR.extract_latest(_pages(spark))).explain("formatted")
    exchanges = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan.getvalue())
    assert exchanges
    assert not any(re.search(r"\bhtml#", cols) for cols in exchanges)


def _one_page(spark, html, url=f"{HOST}/page.html"):
    page = spark.createDataFrame([(1, url, 200, T0, html)],
                                 "page_id bigint, url string, status_code int, fetched_at timestamp, html string")
    return PR.extract_pages(page)


def test_rows_and_cells_hold_nested_elements(spark):
    price = "<span>Qty</span><span>Price</span><span>1</span><span>$10.00</span><span>6</span><span>$9.00</span>"
    row = ("<div class='x grouped-items'><div><span data-attr='Item #'><b>New!</b><span class='product-item-sku'>N-1</span></span>"
           "</div><div class='grouped-items-note'>note</div><div><span data-attr='Product Name'>Caf&eacute; &frac12; &#8482; &#xd7; &amp;lt;</span></div>"
           f"<div><span data-attr=\"Price\">{price}</span></div></div>")
    got = PR.explode_rows(_one_page(spark, f"<h1>G</h1><div id='personalization-panel'>{row}</div>")).collect()
    assert [(r["item_number"], r["product_name"], r["price"]) for r in got] == [
        ("N-1", "Café ½ ™ × &lt;", {"1": "10.00", "6": "9.00"})]


def test_tier_quantities_of_any_length_are_kept(spark):
    html = _panel([("0", [_row("Q-1", "q", "", "", "", "1\n$2.00\n30000000000\n$1.00")])])
    assert PR.explode_rows(_one_page(spark, html)).first()["price"] == {"1": "2.00", "30000000000": "1.00"}


def test_embedded_stub_comes_before_markup_rows(spark):
    html = _head("Stub Group") + _panel(MARKUP_ROWS) + _live(STUB_DOC)
    assert [r["item_number"] for r in PR.explode_rows(_one_page(spark, html)).collect()] == ["page.html"]


def test_group_fields_read_whole_elements(spark):
    html = ("<div class='pdp-brand-review'></div><a href='/cart'>Your cart</a>"
            "<div class='product-description'><div>First part.</div><div>Second part.</div></div>"
            "<div class='price-box'><div>From</div><div>$1,250.00</div></div>"
            "<img src='https://i/media/catalog/product/a.jpg?x=1'><img data-src=https://i/media/catalog/product/Placeholder-set.jpg>"
            "<img src='https://i/media/catalog/product/b.jpg?placeholder'>"
            "<!-- <img src='https://i/media/catalog/product/hidden.jpg'> -->")
    page = spark.createDataFrame([(html,)], "html string")
    got = page.select(M.page_fields(F.col("html"), "brand", "description", "from_price", "image_urls")).first()[0]
    assert tuple(got) == (None, "First part.Second part.", "1250.00", [
        "https://i/media/catalog/product/a.jpg", "https://i/media/catalog/product/Placeholder-set.jpg"])


def _items(spark, html):
    return [(r["item_number"], r["product_name"], r["price"]) for r in PR.explode_rows(_one_page(spark, html)).collect()]


def test_tags_end_at_their_own_bracket(spark):
    # Script attributes of made-up pages, with a '>' before and after the attributes that matter.
    row = ("<div x-show=\"qty > 0\" class=\"grouped-items\"><span x-if='a > b' data-attr=\"Item #\">G-1</span>"
           "<span data-attr=\"Product Name\" title=\"a > b\">Glove</span><span data-attr='Price'>$2.00</span></div>")
    made_up = "<script>var row = '<div class=\"grouped-items\"><span data-attr=\"Item #\">no</span></div>';</script>"
    assert _items(spark, made_up + row + "<p title='open>text</p>") == [("G-1", "Glove", {"1": "2.00"})]


def test_one_odd_entry_does_not_void_the_others(spark):
    doc = LIVE_DOC | {"variants_raw": ["text", 3, None, {"Item #": "L-1", "Price": "$1.00"}, ["x"], {"Item #": "L-2"}]}
    assert _items(spark, _live(doc)) == [("L-1", "L-1", {"1": "1.00"}), ("L-2", "L-2", {})]


def test_page_data_counts_only_as_json(spark):
    markup = _panel(MARKUP_ROWS[:1])
    for text in ("{'variants_raw': []}", json.dumps(LIVE_DOC) + " trailing", "[1]"):
        assert [r[0] for r in _items(spark, f"{markup}<!-- LIVE_DOM_DATA: {text} -->")] == ["A-1"]
    # Data that names neither variants nor a price says that there is nothing to order.
    assert _items(spark, f"{markup}<!-- LIVE_DOM_DATA: {{}} -->") == []
