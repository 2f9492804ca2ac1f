"""Reading stored text as JSON, strictly.

Spark's JSON reader takes single quotes for double ones and ignores whatever follows the first
value. Text that people or models wrote must not pass that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false"}
_END = "\u0001end"


def strict_json(text: Column) -> Column:
    """The text if it is exactly one JSON value, else NULL.

    It is read as the first element of a list with a closing mark: text that goes on after its
    value, or holds several, leaves the mark in another place or out of reach.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"\\u0001end"]')), "array<string>", STRICT)
    # One comparison of what follows the first value, so that the text is parsed once.
    return F.when(F.slice(listed, 2, 2) == F.array(F.lit(_END)), text)


def json_list(text: Column) -> Column:
    """JSON array text -> array<string>; anything else -> NULL."""
    return F.when(F.ltrim(text).startswith("["), F.from_json(strict_json(text), "array<string>", STRICT))


def json_map(text: Column) -> Column:
    """JSON object text -> map<string,string> in document key order; anything else -> NULL."""
    return F.when(F.ltrim(text).startswith("{"), F.from_json(strict_json(text), "map<string,string>", STRICT))


def typed_json_map(text: Column) -> Column:
    """JSON object text -> map<string,variant>: keys in document order, values with their types."""
    return F.from_json(F.when(F.ltrim(text).startswith("{"), strict_json(text)), "map<string,variant>", STRICT)


def json_objects(listed: Column) -> Column:
    """JSON array text -> array<string> with NULL for every item that is no object; NULL for other text.

    Items are told apart by type, since a string can hold the text of an object.
    """
    types = F.transform(F.from_json(listed, "array<variant>", STRICT), F.schema_of_variant)
    return F.zip_with(F.from_json(listed, "array<string>", STRICT), types, lambda item, kind: F.when(kind.startswith("OBJECT"), item))


def spaced_json(compact: Column) -> Column:
    """Compact JSON text with a blank after each comma and colon between its values."""
    return F.regexp_replace(compact, r'\G((?:[^",:]++|"(?:[^"\\]++|\\.)*+")*+)([,:])', "$1$2 ")


def field_types(doc: Column, *names: str) -> Column:
    """Struct of the JSON types of an object's fields: 'object', 'array', 'string' or another; NULL if absent."""
    found = F.from_json(doc, ", ".join(f"`{n}` variant" for n in names))
    return F.struct(*[F.lower(F.regexp_extract(F.schema_of_variant(found[n]), r"^\w+", 0)).alias(n) for n in names])
