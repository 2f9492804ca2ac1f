"""Generic option tables of product pages, and a page's readable text.

A row belongs to the nearest table around it, and a cell to the nearest row. So a price cell may hold a table
of quantities and prices of its own, and the rows after it are still read.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from vitrine.functions.page_tree import Element, Page

#: What the shop's option tables call their columns.
CAPTIONS = {"item #": "item_number", "product name": "product_name", "mfr #": "manufacturer_number", "unit": "unit_size",
            "availability": "availability", "price": "price"}
#: The columns of a table without captions, by its number of columns.
POSITIONS = {4: ["item_number", "product_name", "availability", "price"],
             6: ["item_number", "product_name", "manufacturer_number", "unit_size", "availability", "price"]}
#: Classes of blocks that lay out products as a grid: their children are rows, whose children are cells.
GRIDS = ("products-table", "product-items", "products-grid", "product-list")
_HEADINGS = ("h2", "h3", "h4")
_AMOUNT = re.compile(r"\d[\d,]*\.?\d*")


def _is_table(e: Element) -> bool:
    return e.name == "table" or (e.name in ("div", "section") and any(map(e.has_class, GRIDS)))


def _rows(page: Page, table: Element) -> list[list[Element]]:
    """The cells of each row that belongs to this very table."""
    if table.name != "table":
        return [list(page.find(lambda e, row=row: e.parent is row, row)) for row in page.find(lambda e: e.parent is table, table)]

    def own(e: Element, names: tuple[str, ...], holder: Element, kind: str) -> bool:
        return e.name in names and e.around(lambda o: o.name in (kind, "table")) is holder

    return [list(page.find(lambda e, row=row: own(e, ("td", "th"), row, "tr"), row))
            for row in page.find(lambda e: own(e, ("tr",), table, "table"), table)]


def _amount(text: str) -> str | None:
    found = _AMOUNT.search(text)
    return found[0].replace(",", "") if found else None


def _prices(page: Page, cell: Element) -> dict[str, str]:
    """Quantity to price: from a table inside the cell, else the cell's first amount for one piece."""
    inner = page.first(lambda e: e.name == "table", cell)
    tiers = {}
    for cells in _rows(page, inner) if inner else []:
        if len(cells) >= 2:
            quantity, price = re.search(r"\d+", page.text(cells[0])), _amount(page.text(cells[1]))
            if quantity and price:
                tiers[str(int(quantity[0]))] = price
    single = _amount(page.text(cell))
    return tiers or ({"1": single} if single else {})


def _option_row(page: Page, fields: list[str | None], cells: list[Element]) -> dict | None:
    named = {f: c for f, c in zip(fields, cells, strict=False) if f}
    row = {f: page.text(c) or None for f, c in named.items() if f != "price"}
    if "product_name" in named and (link := page.first(lambda e: e.name == "a", named["product_name"])):
        row["product_name"] = page.text(link) or row["product_name"]
    if not row.get("item_number") or not row.get("product_name"):
        return None
    return row | {"price": list((_prices(page, named["price"]) if "price" in named else {}).items())}


def option_rows(page: Page) -> list[dict]:
    """Rows with an item number and a name, of every option table of two rows or more.

    The first row maps the columns if it holds captions; else a row of 4 or 6 cells maps them by position. The
    heading is the last h2 to h4 since the table before.
    """
    out, heading, number, behind = [], None, 0, 0
    for element in page.elements:
        if element.at < behind:
            continue
        if element.name in _HEADINGS:
            heading = page.text(element) or None
        if element.name == "table" or _is_table(element):
            if element.name != "table" and page.first(lambda e: e.name == "table", element):
                continue  # a grid around tables: they are read by themselves
            rows = _rows(page, element)
            captions = [CAPTIONS.get(page.text(c).lower()) for c in rows[0]] if rows else []
            for nth, cells in enumerate(rows[1:] if any(captions) else rows) if len(rows) > 1 else ():
                row = _option_row(page, captions if any(captions) else POSITIONS.get(len(cells), []), cells)
                if row:
                    out.append({"table_no": number, "row_no": nth, "subgroup_name": heading, **row})
            number, heading, behind = number + 1, None, element.end
    return out


OPTION_ROWS = (option_rows, "array<struct<table_no:int,row_no:int,subgroup_name:string,item_number:string,product_name:string,"
                            "manufacturer_number:string,unit_size:string,availability:string,price:map<string,string>>>")

_FURNITURE = {"noscript", "svg", "nav", "footer", "header"}
_NOISE = re.compile("review|trending|recently viewed|related", re.I)


def clean_text(page: Page) -> str:
    """The page's text, one text node per line, without furniture and without sections that begin with a
    heading on reviews, trending, recently viewed or related products."""

    def noise(e: Element) -> bool:
        if e.name in _FURNITURE:
            return True
        first = page.elements[e.at + 1] if e.name in ("section", "div", "aside") and e.end > e.at + 1 else None
        return first is not None and first.name in _HEADINGS and bool(_NOISE.search(page.text(first)))

    lines, at = [], 0
    for element in [*filter(noise, page.elements), None]:
        end = element.first_text if element else len(page.texts)
        lines += page.lines(at, end)
        at = max(at, element.last_text) if element else at
    return "\n".join(lines)


CLEAN_TEXT: tuple[Callable, str] = (clean_text, "string")
