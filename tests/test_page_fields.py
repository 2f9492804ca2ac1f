"""Page-level fields checked against independent readings of the same pages: Python's HTML
parser for images and headings, json for embedded page data and model answers."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import json
import os
import re
from html.parser import HTMLParser

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.functions import markup as M
from vitrine.operators import fallback as FB
from vitrine.operators import pages as PG
from vitrine.session import prepare
from vitrine.sources.tables import read_table


class _Images(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.urls: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "img":
            for k, v in attrs:
                if k in ("src", "data-src") and v is not None:
                    self.urls.append(v)


def _images(page_html):
    p = _Images()
    p.feed(page_html)
    out = []
    for u in p.urls:
        u = re.sub(r"[?#].*$", "", u.strip())
        if "/media/catalog/product/" in u and "placeholder" not in u and u not in out:
            out.append(u)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def pages(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    return base, [r.asDict() for r in read_table(spark, base, "product_pages").collect()]


def test_image_urls_match_html_parser(spark, pages):
    base, rows = pages
    want = {r["page_id"]: _images(r["html"]) for r in rows if r["status_code"] == 200}
    got = {r["page_id"]: r["image_urls"] for r in PG.page_image_urls(spark, base).collect()}
    assert got == want


def _live(page_html):
    m = re.search(r"<!-- LIVE_DOM_DATA: (.+?) -->", page_html, re.S)
    if not m:
        return None
    try:
        d = json.loads(m.group(1))
    except ValueError:
        return (False,)
    if not isinstance(d, dict):
        return (False,)
    v = d.get("variants_raw")
    return (True, d.get("product_group_name"), d.get("brand"), d.get("group_description"),
            None if d.get("from_price") is None else str(d.get("from_price")), d.get("image_urls"),
            len(v) if isinstance(v, list) else 0)


def test_livedom_json_matches_json_parser(spark, pages):
    base, rows = pages
    want = {r["page_id"]: _live(r["html"]) for r in rows if _live(r["html"]) is not None}
    got = {}
    for r in PG.livedom_json(spark, base).collect():
        got[r["page_id"]] = (True, r["product_group_name"], r["brand"], r["group_description"], r["from_price"],
                             r["image_urls"], r["n_variants"]) if r["parsed"] else (False,)
    assert got == want


class _Heading(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack, self.h1, self.title, self.in_h1, self.in_title = [], None, None, False, False
        self.buf: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "h1" and self.h1 is None and not self.in_h1:
            self.in_h1, self.buf = True, []
        if tag == "title" and self.title is None:
            self.in_title, self.buf = True, []

    def handle_endtag(self, tag):
        if tag == "h1" and self.in_h1:
            self.in_h1, self.h1 = False, "".join(x.strip() for x in self.buf)
        if tag == "title" and self.in_title:
            self.in_title, self.title = False, "".join(self.buf)

    def handle_data(self, data):
        if self.in_h1 or self.in_title:
            self.buf.append(data)


def test_group_name_matches_html_parser(spark, pages):
    base, rows = pages
    want = {}
    for r in rows:
        if r["status_code"] != 200:
            continue
        p = _Heading()
        p.feed(r["html"])
        if p.h1 is not None:
            want[r["page_id"]] = p.h1.strip()
        else:
            want[r["page_id"]] = (p.title or "").split("|")[0].strip()
    got = {r["page_id"]: r["group_name"] for r in PG.product_group_attributes(spark, base).collect()}
    assert got == want


def test_fallback_answers_built(spark):
    # Made-up model answers: a nested one, an older one for the same page, one cut off and one that is no object.
    full = {"product_group_name": "Gloves", "brand": "Acme", "image_urls": ["https://i/a.jpg?w=1", "https://i/b.jpg#x"], "subgroups": [
        {"subgroup_name": "Small", "variants": [{"item_number": "S-1", "product_name": "Glove S", "price": 10.5}, {"item_number": ""}]},
        {"subgroup_name": None, "variants": [{"item_number": "L-1", "product_name": "", "price": None}]}, {"subgroup_name": "none"}]}
    old = {"subgroups": [{"variants": [{"item_number": "old"}]}]}
    day = [dt.datetime(2026, 3, d) for d in (1, 2)]
    rows = [(1, "u1", day[0], json.dumps(old)), (2, "u1", day[1], json.dumps(full)), (3, "u2", day[0], json.dumps(full)[:80]),
            (4, "u3", day[0], "[1]")]
    answers = spark.createDataFrame(rows, "answer_id bigint, url string, answered_at timestamp, content string")
    got = [(r["answer_id"], r["item_number"], r["product_name"], r["subgroup_name"], r["price"], r["brand"], r["image_urls"])
           for r in FB.flatten_answers(answers).collect()]
    images = ["https://i/a.jpg", "https://i/b.jpg"]
    assert sorted(got) == [(2, "L-1", "L-1", None, {}, "Acme", images), (2, "S-1", "Glove S", "Small", {"1": "10.5"}, "Acme", images)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unparsable_answers_match_json_parser(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = {r["answer_id"] for r in read_table(spark, base, "fallback_answers").collect() if not _parses_as_object(r["content"])}
    assert {r["answer_id"] for r in FB.unparsable_fallback_answers(spark, base).collect()} == want


def _parses_as_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_an_odd_field_does_not_void_an_answer(spark):
    content = json.dumps({"product_group_name": "G", "brand": {"name": "B"}, "image_urls": "https://i/a.jpg?w=1", "subgroups": [
        "odd", {"subgroup_name": "S", "variants": [{"item_number": "1", "price": 2.50}, 7, {"item_number": "2", "price": None}]}]})
    answers = spark.createDataFrame([(1, "u", dt.datetime(2026, 3, 1), content)],
                                    "answer_id bigint, url string, answered_at timestamp, content string")
    got = sorted((r["item_number"], r["subgroup_name"], list(r["price"]), r["image_urls"]) for r in FB.flatten_answers(answers).collect())
    assert got == [("1", "S", ["1"], ["https://i/a.jpg"]), ("2", "S", [], ["https://i/a.jpg"])]


def test_entities_decoded_in_text(spark):
    df = spark.createDataFrame([("<h1>A &amp; B &trade;</h1><div class=\"price-box\">$1,234.50</div>",), (None,)], "html string")
    got = [r["f"] for r in df.select(M.page_fields(df["html"], "group_name", "from_price").alias("f")).collect()]
    assert tuple(got[0]) == (htmllib.unescape("A &amp; B &trade;"), "1234.50") and got[1] is None


def test_few_pages_are_held_at_a_time(spark):
    class Held(list):
        """A field that counts how many fields of other pages are still in memory."""

        alive = 0

        def __init__(self, items):
            super().__init__(items)
            Held.alive += 1

        def __del__(self):
            Held.alive -= 1

    n = 40 * M.PAGES_AT_ONCE + 1
    pages = spark.range(0, n, 1, 1).select("id", F.when(F.col("id") % 7 > 0, F.format_string("<h1>%d</h1>", "id")).alias("html"))
    fields = M.read_pages(F.col("html"), {"name": (M.group_name, "string"), "others": (lambda page: Held([Held.alive]), "array<int>")})
    got = {r["id"]: r["f"] for r in pages.select("id", fields.alias("f")).collect()}
    assert [got[i] and got[i]["name"] for i in range(n)] == [str(i) if i % 7 else None for i in range(n)]
    assert max(f["others"][0] for f in got.values() if f) < M.PAGES_AT_ONCE


def test_python_gets_few_megabytes_of_pages_at_a_time(spark, scratch):
    """However many pages a task reads, also where one page alone is longer than a batch."""
    sizes = F.arrow_udf(lambda pages: pa.array([pages.nbytes] * len(pages), pa.int64()), "long")
    pages = spark.range(0, 800, 1, 1).select(F.repeat(F.lit("<p>"), F.when(F.col("id") == 400, 1_000_000).otherwise(10_000)).alias("html"))
    pages.write.parquet(f"{scratch}/product_pages.parquet")
    got = sorted(r[0] for r in PG.read_pages(prepare(spark), scratch, ["html"]).select(sizes("html")).collect())
    assert len(got) == 800
    assert got[-1] < 6_000_000


def _options(spark, html):
    page = spark.createDataFrame([(1, "https://s/p.html", 200, html)], "page_id bigint, url string, status_code int, html string")
    return {r["item_number"]: r.asDict() for r in PG.option_tables(page).collect()}


def test_captions_of_option_tables(spark):
    captions = {"Item #": "item_number", " PRODUCT NAME ": "product_name", "Mfr #": "manufacturer_number", "Unit": "unit_size",
                "Availability": "availability", "Price": "price"}
    heads = "".join(f"<th>{c}</th>" for c in ["Note", *captions])
    cells = "".join(f"<td>{c}</td>" for c in ["x", "I-1", "Name", "M-1", "box", "In Stock", "$2.00"])
    assert _options(spark, f"<table><tr>{heads}</tr><tr>{cells}</tr></table>")["I-1"] == {
        "page_id": 1, "product_group_url": "https://s/p.html", "table_no": 0, "row_no": 0, "subgroup_name": None, "item_number": "I-1",
        "product_name": "Name", "manufacturer_number": "M-1", "unit_size": "box", "availability": "In Stock", "price": {"1": "2.00"}}


def test_price_cells_hold_tables_of_their_own(spark):
    tiers = "<table><tr><th>Qty</th><th>Price</th></tr><tr><td>Qty 1</td><td>$9.00</td></tr><tr><td>12+</td><td>$1,008.00</td></tr></table>"
    html = ("<table><tr><th>Item #</th><th>Product Name</th><th>Price</th></tr>"
            f"<tr><td>A<td>Glove A<td>{tiers}</tr><tr><td>B</td><td>Glove B</td><td>$3.00</td></tr></table>")
    got = _options(spark, html)
    assert {k: r["price"] for k, r in got.items()} == {"A": {"1": "9.00", "12": "1008.00"}, "B": {"1": "3.00"}}


def test_grids_of_blocks_are_option_tables(spark):
    row = "<div class='row'><span>{0}</span><span><a>Glove {0}</a> new</span><span>In Stock</span><span>$5.00</span></div>"
    html = f"<h3>Sizes</h3><div class='products-grid wide'>{row.format('S')}{row.format('M')}</div>"
    got = _options(spark, html)
    assert {k: (r["product_name"], r["availability"], r["price"], r["subgroup_name"]) for k, r in got.items()} == {
        k: (f"Glove {k}", "In Stock", {"1": "5.00"}, "Sizes") for k in ("S", "M")}


def test_option_tables_built_page(spark):
    # A made-up page with a header-mapped options table under a heading, and a positional one.
    page = ("<h2>Old heading</h2><table><tr><td>x</td></tr></table>"
            "<h3>Nitrile Gloves</h3><p>text</p><table class=\"data\">"
            "<tr><th>Item #</th><th>Product Name</th><th>Mfr #</th><th>Unit</th><th>Availability</th><th>Price</th></tr>"
            "<tr><td>G-1</td><td><a href=\"#\">Glove S</a></td><td>M-1</td><td>100/box</td><td>In stock</td>"
            "<td>$1,071.03</td></tr>"
            "<tr><td>G-2</td><td>Glove M</td><td></td><td>Box 10ct</td><td>Out of Stock</td><td>Call</td></tr>"
            "</table>"
            "<table><tr><td>P-1</td><td><a>Positional</a></td><td>Backorder</td><td>$5.00</td></tr>"
            "<tr><td>P-2</td><td>Second</td><td>In Stock</td><td>$6.00</td></tr></table>")
    df = spark.createDataFrame([(1, "https://s/p.html", 200, page)], "page_id bigint, url string, status_code int, html string")
    got = {r["item_number"]: r.asDict() for r in PG.option_tables(df).collect()}
    assert sorted(got) == ["G-1", "G-2", "P-1", "P-2"]
    g1 = got["G-1"]
    assert (g1["product_name"], g1["manufacturer_number"], g1["unit_size"], g1["availability"], g1["price"],
            g1["subgroup_name"]) == ("Glove S", "M-1", "100/box", "In stock", {"1": "1071.03"}, "Nitrile Gloves")
    assert got["G-2"]["manufacturer_number"] is None and got["G-2"]["price"] == {}
    p1 = got["P-1"]
    assert (p1["product_name"], p1["availability"], p1["price"], p1["subgroup_name"]) == (
        "Positional", "Backorder", {"1": "5.00"}, None)


def test_changed_fetches_with_a_hot_url(spark):
    import datetime as dt

    from pyspark.sql import functions as F
    t0 = dt.datetime(2026, 3, 1)
    # One URL fetched 300 times with content that changes every 7th fetch, plus small URLs.
    rows = [(i, "hot", t0 + dt.timedelta(minutes=i), f"d{i // 7}", 10) for i in range(300)]
    rows += [(1000, "a", t0, "x", 1), (1001, "a", t0 + dt.timedelta(1), "x", 1), (1002, "a", t0 + dt.timedelta(2), "y", 1),
             (1003, "b", t0, "z", 2), (1004, "c", t0, "z", 2), (1005, "c", t0, "z", 3)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, d string, n int")
    want = {}
    prev = {}
    for pid, url, ts, d, n in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if url not in prev:
            want[pid] = "new"
        elif prev[url] != (d, n):
            want[pid] = "changed"
        prev[url] = (d, n)
    # Small partitions are kept as they are, so the hot URL really spans several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for parts in (1, 8, 64):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            got = {r["page_id"]: r["reason"] for r in PG.changed_fetches(df).collect()}
            assert got == want, parts
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        spread = df.repartitionByRange("url", "fetched_at", "page_id").filter("url = 'hot'").select(
            F.spark_partition_id().alias("p")).distinct().count()
        assert spread > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_price_tier_changes_match_python(spark, data_root, folder):
    from vitrine.operators import history
    from vitrine.operators.product import extract_pages

    base = os.path.join(data_root, folder)
    per_page = extract_pages(PG.read_pages(spark, base)).filter("status_code = 200")
    rows = [(r["url"], r["fetched_at"], r["page_id"], v["item_number"], dict(v["price"]))
            for r in per_page.collect() for v in r["rows"]]
    last, want = {}, {}
    for url, ts, pid, item, price in sorted(rows, key=lambda x: (x[0], x[3], x[1], x[2])):
        before = last.get((url, item))
        if before is not None and before[1] != price:
            want[(pid, item)] = (url, before[0], before[1], price)
        last[(url, item)] = (pid, price)
    got = {(r["page_id"], r["item_number"]): (r["url"], r["previous_page_id"], r["old_price"], r["new_price"])
           for r in history.price_tier_changes(spark, base).collect()}
    assert got == want


def test_noise_blocks_are_left_out_whole(spark):
    html = ("<body><div><h3>Customer Reviews</h3><div>great</div><div>again</div></div><p>kept</p><svg><text>icon</text></svg>"
            "<section><p>intro</p><h2>Reviews</h2></section></body>")
    df = spark.createDataFrame([(html,)], "html string")
    assert df.select(PG.clean_text(df["html"])).first()[0] == "kept\nintro\nReviews"


def test_page_text_clean_built_page(spark):
    # A made-up page: furniture, a review block and a related-products block are dropped.
    page = ("<html><head><style>.a{}</style><script>var x = 1;</script></head><body>"
            "<header>Shop header</header><nav>Menu</nav>"
            "<main><h1>Gloves</h1><p>Nitrile  gloves, 100/box</p><!-- a comment -->"
            "<section><h2>Customer Reviews</h2><p>great</p></section>"
            "<div><h3>Related products</h3><p>masks</p></div>"
            "<table><tr><td>G-1</td><td>$1.00</td></tr></table></main>"
            "<footer>Footer text</footer></body></html>")
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(page,), ("x" * 150_000,)], "html string")
    got = [r[0] for r in df.select(PG.clean_text(F.col("html"))).collect()]
    assert got[0].split("\n") == ["Gloves", "Nitrile  gloves, 100/box", "G-1", "$1.00"]
    assert len(got[1]) == 150_000
