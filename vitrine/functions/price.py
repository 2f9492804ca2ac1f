"""Price expressions: quantity-break text to tiers, and stored price maps to export tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.json_text import json_map
from vitrine.functions.text import clean_lines, let

# Quantities of any length that shops write keep all their digits.
TIER_TYPE = "array<struct<qty:decimal(38,0),price:string>>"

# A tier is a line of only digits (the quantity) followed by a line holding a number (the
# price). Matching left to right without overlap consumes both lines of a tier, or moves on
# by one line, exactly like a scan over the cleaned lines.
_TIER_PATTERN = r"(?m)^(\d+)\n[^\n]*?([\d,]*\d[\d,]*\.?\d*)[^\n]*$"
# JSON values that say nothing: null, an empty list or text, zero in any form, false.
_EMPTY_JSON = r"""^\s*(?:null|false|\[\s*\]|""|-?0(?:\.0+)?(?:[eE][+-]?\d+)?)\s*$"""
# Fallback when no tier is found: the first dollar amount with cents.
_STRICT_MONEY = r"\$([\d,]+\.\d{2})"


def _dedupe_last(tiers: Column) -> Column:
    """Keep the last price of each quantity (one pass with an accumulator)."""
    init = F.array().cast(TIER_TYPE)
    return F.aggregate(tiers, init, lambda acc, x: F.concat(F.filter(acc, lambda y: y["qty"] != x["qty"]), F.array(x)))


def scan_tiers(text: Column) -> Column:
    """Tiers found by the line scan only (may be empty), sorted by qty, last price per qty."""

    def from_clean(cleaned: Column) -> Column:
        pairs = F.arrays_zip(
            F.regexp_extract_all(cleaned, F.lit(_TIER_PATTERN), 1).alias("q"),
            F.regexp_extract_all(cleaned, F.lit(_TIER_PATTERN), 2).alias("p"),
        )
        raw = F.transform(pairs, lambda z: F.struct(
            z["q"].try_cast("decimal(38,0)").alias("qty"), F.replace(z["p"], F.lit(","), F.lit("")).alias("price")))
        return F.array_sort(_dedupe_last(F.filter(raw, lambda t: t["qty"].isNotNull())))

    return let(clean_lines(text), from_clean).cast(TIER_TYPE)


def strict_tier(text: Column) -> Column:
    """The first '$d.dd' amount as a quantity-1 tier, else an empty array."""

    def from_money(money: Column) -> Column:
        return F.when(
            money != F.lit(""),
            F.array(F.struct(F.lit(1).alias("qty"), F.replace(money, F.lit(","), F.lit("")).alias("price"))),
        ).otherwise(F.array().cast(TIER_TYPE))

    return let(F.regexp_extract(F.coalesce(text, F.lit("")), _STRICT_MONEY, 1), from_money).cast(TIER_TYPE)


def tiers_from_text(text: Column, fallback_text: Column | None = None) -> Column:
    """Quantity-break price text -> array<struct<qty, price>> sorted by qty.

    Lines are trimmed and blank lines dropped. A line of only digits followed by a line
    holding a number is a tier; a repeated quantity keeps its last price. Without tiers, the
    first '$d.dd' amount in ``fallback_text`` (default: the text itself) gives quantity 1.
    Text without any price gives an empty array.
    """
    fallback = fallback_text if fallback_text is not None else text
    return let(scan_tiers(text), lambda found: F.when(F.size(found) > 0, found).otherwise(strict_tier(fallback)))


def tiers_to_map(tiers: Column) -> Column:
    """Tiers -> map<string,string> quantity text -> price text, in tier order."""
    return F.map_from_entries(
        F.transform(tiers, lambda t: F.struct(t["qty"].cast("string").alias("key"), t["price"].alias("value")))
    )


def export_tiers(price_text: Column) -> Column:
    """Stored price JSON text -> array<struct<Quantity:string, price_per_unit:string>>.

    NULL, an empty object and other empty JSON values (null, [], "", 0, false) give ('', ''). Other text
    that is no JSON object gives ('', text). When every key is an integer, one tier per entry sorted by integer key (ties keep stored order), with '$'
    before the price. Otherwise only the first entry, with an empty quantity.
    """

    def single(q: Column, p: Column) -> Column:
        return F.array(F.struct(q.alias("Quantity"), p.alias("price_per_unit")))

    def dollars(v: Column) -> Column:
        return F.concat(F.lit("$"), F.coalesce(v, F.lit("None")))

    def from_entries(entries: Column) -> Column:
        all_int = F.forall(entries, lambda e: e["key"].rlike(r"^\s*[+-]?\d+\s*$"))
        keyed = F.transform(entries, lambda e, i: F.struct(
            F.trim(e["key"]).try_cast("decimal(38,0)").alias("k"), i.alias("pos"),
            e["key"].alias("key"), e["value"].alias("value")))
        sorted_tiers = F.transform(F.array_sort(keyed), lambda t: F.struct(
            t["key"].alias("Quantity"), dollars(t["value"]).alias("price_per_unit")))
        first = single(F.lit(""), dollars(F.get(entries, 0)["value"]))
        return (F.when(F.size(entries) == 0, single(F.lit(""), F.lit("")))
                .when(all_int, sorted_tiers).otherwise(first))

    empty = price_text.isNull() | price_text.rlike(_EMPTY_JSON)
    return let(F.map_entries(json_map(price_text)), lambda entries: F.when(entries.isNotNull(), from_entries(entries)).when(
        empty, single(F.lit(""), F.lit(""))).otherwise(single(F.lit(""), price_text)))


def first_int(text: Column) -> Column:
    """The first run of digits as an integer ('Qty 6' -> 6, '12+' -> 12); NULL without one."""
    return F.regexp_extract(F.coalesce(text, F.lit("")), r"(\d+)", 1).try_cast("int")


def money(text: Column) -> Column:
    """The first amount ('$1,234.50' -> '1234.50', commas removed); NULL without one."""
    found = F.replace(F.regexp_extract(F.coalesce(text, F.lit("")), r"\$?([\d,]+\.?\d*)", 1), F.lit(","), F.lit(""))
    return F.when(found != F.lit(""), found)
