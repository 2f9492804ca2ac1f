"""Stock availability expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import collapse_ws_if_multiline, null_if_empty

# schema.org ItemAvailability terms and the label the shop shows for each.
SCHEMA_ORG_TERMS = {
    "InStock": "In Stock",
    "OutOfStock": "Out of Stock",
    "PreOrder": "Special Order",
    "BackOrder": "Backorder",
    "LimitedAvailability": "In Stock",
}

# Button captions that end up in scraped availability text, removed in this order.
BUTTON_TEXT = ["Notify Me", "Add to Cart", "Email Me"]

# The closed set of availability values the catalogue knows.
KNOWN_VALUES = ["In Stock", "Out of Stock", "Backorder", "Special Order"]


def _term_label(term: Column) -> Column:
    out = term
    for key, label in reversed(list(SCHEMA_ORG_TERMS.items())):
        out = F.when(term == F.lit(key), F.lit(label)).otherwise(out)
    return out


def schema_term(value: Column) -> Column:
    """Any availability value: text after the last '/', mapped to the shop label; '' -> NULL."""
    return null_if_empty(_term_label(F.substring_index(value, "/", -1)))


def schema_mapped(value: Column) -> Column:
    """schema.org URLs mapped to the shop label; other text unchanged; '' -> NULL."""
    is_url = value.rlike(r"^https?://(www\.)?schema\.org/")
    return null_if_empty(F.when(is_url, _term_label(F.substring_index(value, "/", -1))).otherwise(value))


def strip_buttons(value: Column) -> Column:
    """Remove button captions, trimming blanks, commas and pipes after each; '' -> NULL."""
    out = F.coalesce(value, F.lit(""))
    for caption in BUTTON_TEXT:
        out = F.regexp_replace(F.replace(out, F.lit(caption), F.lit("")), r"^[ ,|]+|[ ,|]+$", "")
    return null_if_empty(out)


def clean(value: Column) -> Column:
    """Full cleaning: schema.org mapping, newline collapsing, button removal."""
    return strip_buttons(collapse_ws_if_multiline(schema_mapped(value)))
