"""The fields of product pages, read from their markup.

``page_fields`` cuts each page once, in Arrow batches where the pages lie, and reads all wanted fields from
its elements. What the texts mean (price tiers, missing values) is decided by Spark's own expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.functions import price as P
from vitrine.functions.page_tree import Element, Page

PRODUCT_IMAGE_PATH = "/media/catalog/product/"
_NUMBER = re.compile(r"\d[\d,]*\.?\d*")
#: Product description blocks, tried in this order; the first with more than 10 characters wins.
_DESCRIPTION_BLOCKS = (
    lambda e: e.has_class("product-description"),
    lambda e: e.attribute("itemprop") == "description",
    lambda e: e.attribute("id") == "description",
    lambda e: e.attribute("class") == "product attribute description",
)


def group_name(page: Page) -> str:
    """Text of the first h1, else the <title> part before the first '|', else ''."""
    heading = page.first(lambda e: e.name == "h1")
    if heading:
        return page.text(heading)
    title = page.first(lambda e: e.name == "title")
    return page.text(title).split("|")[0].strip() if title else ""


def brand(page: Page) -> str | None:
    """Text of the link in the brand block, preferring its itemprop=name child; None when empty."""
    link = page.first(lambda e: e.name == "a" and e.around(lambda o: o.has_class("pdp-brand-review")))
    if link is None:
        return None
    return page.text(page.first(lambda e: e.attribute("itemprop") == "name", link) or link) or None


def description(page: Page) -> str | None:
    """First description block whose text is longer than 10 characters, cut to 2000."""
    blocks = [e for e in page.elements if e.name in ("div", "p", "section")]
    for test in _DESCRIPTION_BLOCKS:
        block = next(filter(test, blocks), None)
        if block and len(text := page.text(block)) > 10:
            return text[:2000]
    return None


def from_price(page: Page) -> str | None:
    """First number in the price box, commas removed; None without one."""
    box = page.first(lambda e: e.has_class("price-box"))
    found = _NUMBER.search(" ".join(page.text_nodes(box))) if box else None
    return found[0].replace(",", "") if found else None


def image_urls(page: Page) -> list[str]:
    """Product images: src and data-src of img tags under the catalogue media path, not
    placeholders, query and fragment dropped, first occurrence kept, in document order."""
    urls = [(e.attribute(a) or "").strip() for e in page.find(lambda e: e.name == "img") for a in ("src", "data-src")]
    kept = [re.split("[?#]", u)[0] for u in urls if PRODUCT_IMAGE_PATH in u and "placeholder" not in u]
    return list(dict.fromkeys(kept))


def _is_row(e: Element) -> bool:
    return e.name == "div" and e.has_class("grouped-items")


def _is_container(e: Element) -> bool:
    return e.name == "div" and e.has_class("group-container")


def _item_row(page: Page, row: Element, subgroup: str | None) -> dict:
    cells: dict[str, list[Element]] = {}
    for cell in page.find(lambda e: e.attribute("data-attr") is not None and e.around(_is_row) is row, row):
        cells.setdefault(cell.attribute("data-attr"), []).append(cell)

    def text(label: str) -> str | None:
        return page.text(cells[label][0]) if label in cells else None

    item = None
    if "Item #" in cells:
        sku = page.first(lambda e: e.has_class("product-item-sku"), cells["Item #"][0])
        item = page.text(sku) if sku else "\n".join(page.text_nodes(cells["Item #"][0])).split("\n")[0].strip()
    return {"subgroup_name": subgroup, "item_raw": item, "name_raw": text("Product Name"), "mfr_raw": text("Mfr #"),
            "desc_raw": text("Description"), "avail_raw": text("Stock Availability"),
            "prices": ["\n".join(page.text_nodes(c)) for c in cells.get("Price", [])], "row_text": page.text(row)}


def item_rows(page: Page) -> list[dict]:
    """Rows of the grouped-items markup, in '#personalization-panel' when present, else in the whole page.

    With group containers, each container's heading gives the sub-group; '0' or '' means none.
    """
    panel = page.first(lambda e: e.attribute("id") == "personalization-panel") or page.whole
    names = {}
    for container in page.find(_is_container, panel):
        heading = page.first(lambda e: e.name == "strong" and e.attribute("x-text") is not None, container)
        name = page.text(heading) if heading else ""
        names[container.at] = None if name in ("0", "") else name
    rows = [(row, row.around(_is_container)) for row in page.find(_is_row, panel)]
    return [_item_row(page, row, names[box.at] if names else None) for row, box in rows if not names or (box and box.at in names)]


_TEXT_ROW = ("array<struct<subgroup_name:string,item_raw:string,name_raw:string,mfr_raw:string,desc_raw:string,"
             "avail_raw:string,prices:array<string>,row_text:string>>")
_FIELDS = {"group_name": (group_name, "string"), "brand": (brand, "string"), "description": (description, "string"),
           "from_price": (from_price, "string"), "image_urls": (image_urls, "array<string>"), "item_rows": (item_rows, _TEXT_ROW)}


#: So many pages and their fields are Python objects at a time. Those take several times the memory of an Arrow batch.
PAGES_AT_ONCE = 64


def in_slices(pages: pa.Array, values: Callable[[str], dict], kind: pa.DataType) -> pa.Array:
    """The values of each page, NULL for NULL. Only a slice of the batch is held as Python objects at a time."""
    starts = range(0, max(len(pages), 1), PAGES_AT_ONCE)
    return pa.concat_arrays([pa.array([None if p is None else values(p) for p in pages.slice(start, PAGES_AT_ONCE).to_pylist()], kind)
                             for start in starts])


def read_pages(html: Column, fields: dict) -> Column:
    """A struct of fields of each page, cut once; ``fields`` names functions of a ``Page`` and their types. NULL for NULL."""
    kind = T._parse_datatype_string(", ".join(f"{name}: {of}" for name, (_, of) in fields.items()))
    arrow_kind = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def read(pages: pa.Array) -> pa.Array:
        return in_slices(pages, values, arrow_kind)

    def values(html: str) -> dict:
        page = Page(html)
        return {name: field(page) for name, (field, _) in fields.items()}

    return read(html)


def page_fields(html: Column, *names: str) -> Column:
    """The named fields of a product page as a struct; all of them if none is named."""
    return read_pages(html, {n: _FIELDS[n] for n in names or _FIELDS})


RAW_ROW_TYPE = (
    "struct<subgroup_name:string,item_raw:string,name_raw:string,mfr_raw:string,"
    f"desc_raw:string,avail_raw:string,tiers:{P.TIER_TYPE}>"
)


def priced_rows(rows: Column) -> Column:
    """Item rows with price tiers for their price texts -> array of RAW_ROW_TYPE.

    Price texts are tried last to first until one gives tiers; else the first '$d.dd' amount of the row counts.
    """

    def priced(r: Column) -> Column:
        scanned = F.get(F.filter(F.transform(F.reverse(r["prices"]), P.scan_tiers), lambda t: F.size(t) > 0), 0)
        tiers = F.coalesce(scanned, P.strict_tier(r["row_text"]))
        texts = [r[c].alias(c) for c in ("subgroup_name", "item_raw", "name_raw", "mfr_raw", "desc_raw", "avail_raw")]
        return F.struct(*texts, tiers.alias("tiers")).cast(RAW_ROW_TYPE)

    return F.transform(rows, priced)
