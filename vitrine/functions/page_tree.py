"""Cutting a page into elements and texts, in one pass over its markup.

Shops' pages are seldom well-formed, so the pass follows what browsers do: a '>' inside a quoted
attribute does not end a tag, an end tag closes the nearest open element of its name, and what is left
open ends with the element around it. Comments, scripts and styles hold no page text and are left out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape

_INSIDE_TAG = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style)(?=[\s/>]){_INSIDE_TAG}>.*?(?:</\1\s*>|\Z)"""
                     rf"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<inside>{_INSIDE_TAG})>""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Elements without content, which no end tag closes.
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: A new cell, row or list item ends an open one that lacks its end tag, but none outside the list or table.
_ENDS = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "li": {"li"}}
_LISTS = {"table", "ul", "ol"}


class Element:
    """An element: where it lies among the page's elements and texts, and what its start tag says."""

    __slots__ = ("at", "end", "first_text", "last_text", "name", "parent", "tag")

    def __init__(self, name: str, tag: str, parent: Element | None, at: int, first_text: int) -> None:
        self.name, self.tag, self.parent, self.at, self.first_text = name, tag, parent, at, first_text
        self.end = self.last_text = -1

    def attribute(self, name: str) -> str | None:
        """The value of an attribute, entities decoded; '' if it has none, None if there is no such attribute."""
        if name in self.tag:
            for key, value in _ATTRIBUTE.findall(self.tag):
                if key.lower() == name:
                    return unescape(value[1:-1] if value[:1] in ("'", '"') else value)
        return None

    def has_class(self, name: str) -> bool:
        return name in self.tag and name in (self.attribute("class") or "").split()

    def around(self, test: Callable[[Element], bool]) -> Element | None:
        """The nearest element around this one that passes the test."""
        outer = self.parent
        while outer is not None and not test(outer):
            outer = outer.parent
        return outer


class Page:
    """All elements in document order, and all texts. The first element is the page itself."""

    def __init__(self, html: str) -> None:
        self.whole = Element("", "", None, 0, 0)
        self.elements, self.texts = [self.whole], []
        still_open, at = [self.whole], 0
        for found in _MARKUP.finditer(html):
            if found.start() > at:
                self.texts.append(html[at:found.start()])
            at = found.end()
            name = (found["name"] or "").lower()
            if found["end"]:
                self._close(still_open, {name})
            elif name:
                if name in _ENDS:
                    self._close(still_open, _ENDS[name], _LISTS)
                element = Element(name, found["inside"], still_open[-1], len(self.elements), len(self.texts))
                self.elements.append(element)
                still_open.append(element)
                if name in _EMPTY:
                    self._close(still_open, {name})
        if at < len(html):
            self.texts.append(html[at:])
        self._close(still_open, {""})

    def _close(self, still_open: list[Element], names: set[str], within: set[str] = frozenset()) -> None:
        """End the open elements up to the outermost one of these names that no element of ``within`` holds."""
        place = None
        for depth in range(len(still_open) - 1, -1, -1):
            if still_open[depth].name in names:
                place = depth
                if not within:
                    break
            elif still_open[depth].name in within:
                break
        if place is not None:
            for element in still_open[place:]:
                element.end, element.last_text = len(self.elements), len(self.texts)
            del still_open[place:]

    def find(self, test: Callable[[Element], bool], inside: Element | None = None) -> Iterator[Element]:
        """Elements inside another one that pass the test, in document order."""
        inside = inside or self.whole
        return (e for e in self.elements[inside.at + 1:inside.end] if test(e))

    def first(self, test: Callable[[Element], bool], inside: Element | None = None) -> Element | None:
        return next(self.find(test, inside), None)

    def text_nodes(self, element: Element) -> list[str]:
        """The element's texts, entities decoded and outer white space removed, without blank ones."""
        return self.lines(element.first_text, element.last_text)

    def lines(self, first: int, last: int) -> list[str]:
        return [t for text in self.texts[first:last] if (t := unescape(text).strip())]

    def text(self, element: Element) -> str:
        return "".join(self.text_nodes(element))
