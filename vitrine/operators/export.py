"""Exports of the variant table: publishable rows, one CSV row per price tier, JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.json_text import strict_json
from vitrine.functions import availability as A
from vitrine.functions import price as P
from vitrine.functions.text import collapse_ws_if_multiline
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import write_table
from vitrine.sources.variants import decode_list, read_variants

CSV_COLUMNS = [
    "product_group_name", "product_name", "brand", "item_number", "manufacturer_number",
    "category_hierarchy", "product_group_url", "Quantity", "price_per_unit", "availability",
    "group_description", "unit_size", "specifications", "image_urls", "scraped_at",
    "extraction_method", "validation_status", "validation_notes",
]

JSON_FIELDS = [
    "product_group_name", "product_name", "brand", "item_number", "manufacturer_number",
    "category_hierarchy", "product_group_url", "price", "unit_size", "specifications",
    "availability", "description", "image_urls", "scraped_at", "extraction_method",
    "validation_status", "validation_notes",
]


def publishable(df: DataFrame) -> DataFrame:
    """Rows the exports publish: markup-extracted and not invalid (a NULL status is excluded)."""
    return df.filter((F.col("extraction_method") == "css-selector") & (F.col("validation_status") != "invalid"))


def export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored column of the published rows; key and filter columns first."""
    prepare(spark)
    rows = publishable(read_variants(spark, base_dir))
    first = ["variant_id", "item_number", "extraction_method", "validation_status"]
    return rows.select(*first, *[c for c in rows.columns if c not in first])


def iso_text(ts: Column) -> Column:
    """ISO-8601 text without zone; microseconds only when non-zero."""
    return F.when(F.date_format(ts, "SSSSSS") == "000000", F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def joined_list(text: Column, sep: str) -> Column:
    """JSON array text joined by ``sep``; text that does not decode stays as it is."""
    return F.coalesce(F.array_join(decode_list(text), sep, "None"), text)


def price_tiers(df: DataFrame) -> DataFrame:
    """(variant_id, tier, Quantity, price_per_unit) for every stored row."""
    return df.select("variant_id", F.posexplode(P.export_tiers(F.col("price"))).alias("pos", "t")).select(
        "variant_id", (F.col("pos") + 1).cast("int").alias("tier"), "t.Quantity", "t.price_per_unit")


def price_tiers_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return price_tiers(read_variants(spark, base_dir, ["variant_id", "price"]))


def csv_rows(df: DataFrame) -> DataFrame:
    """Publishable rows -> one row per price tier with the eighteen text columns.

    Texts are cleaned once per variant, before its row is repeated for each tier.
    """
    text_cols = [c for c in CSV_COLUMNS if c not in ("Quantity", "price_per_unit", "scraped_at")]
    flat = {
        "category_hierarchy": joined_list(F.col("category_hierarchy"), " / "),
        "image_urls": joined_list(F.col("image_urls"), " | "),
    }
    cols = {c: collapse_ws_if_multiline(F.col(c)) for c in text_cols}
    cols["availability"] = A.strip_buttons(cols["availability"])
    cols["scraped_at"] = iso_text(F.col("scraped_at"))
    tiers = F.posexplode(P.export_tiers(F.col("price"))).alias("pos", "t")
    texts = df.withColumns(flat).select("variant_id", "price", *[v.alias(k) for k, v in cols.items()])
    out = texts.select("variant_id", *cols, tiers)
    stub = (F.col("availability") == "Out of Stock") & (F.col("t.Quantity") == "")
    out = out.withColumns({
        "tier": (F.col("pos") + 1).cast("int"),
        "Quantity": F.col("t.Quantity"),
        "price_per_unit": F.col("t.price_per_unit"),
        "item_number": F.when(stub, F.lit(None).cast("string")).otherwise(F.col("item_number")),
        "product_name": F.when(stub, F.lit(None).cast("string")).otherwise(F.col("product_name")),
    })
    return out.select("variant_id", "tier", *CSV_COLUMNS)


def export_csv_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flat export as a CSV folder, and return its rows."""
    prepare(spark)
    work = new_work_dir(spark, "export-csv")
    rows = write_table(csv_rows(publishable(read_variants(spark, base_dir))), f"{work}/rows")
    write_csv(rows, f"{work}/csv")
    return rows


def write_csv(rows: DataFrame, out_dir: str) -> None:
    """Write the flat export as a new CSV folder with a header (UTF-8, NULL as empty).

    Standard CSV quoting: a quote inside a value is doubled, and values keep their outer
    blanks (Spark's writer would otherwise escape with a backslash and trim them).
    """
    (rows.select(*CSV_COLUMNS).write
     .option("header", True).option("encoding", "UTF-8").option("nullValue", "").option("emptyValue", "")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out_dir))


def _escape_non_ascii(t: Column) -> Column:
    """Every character outside printable ASCII as a \\uXXXX escape (lower-case hex, UTF-16
    surrogate pairs beyond the basic plane), cut into code units through the hex encoding."""
    units = F.regexp_extract_all(F.hex(F.encode(t, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    return F.array_join(F.transform(units, lambda u: F.when(
        F.conv(u, 16, 10).cast("int") < 0x7F, F.chr(F.conv(u, 16, 10).cast("int"))
    ).otherwise(F.concat(F.lit("\\u"), F.lower(u)))), "")


def _is_plain_ascii(t: Column) -> Column:
    # As many bytes as characters means ASCII; DEL is the one ASCII character the JSON writer
    # leaves as it is but the ASCII-safe form escapes.
    return (F.octet_length(t) == F.length(t)) & (F.instr(t, "\x7f") == 0)


def ascii_json(text: Column) -> Column:
    """JSON text in the standard ASCII-safe form: characters outside printable ASCII escaped.

    The escaping (array functions, evaluated without code generation) only runs on the rare
    text that needs it.
    """
    return F.when(_is_plain_ascii(text), text).otherwise(_escape_non_ascii(text))


def json_string(c: Column) -> Column:
    """JSON string literal of a text value (quoted and escaped; non-ASCII kept, see ascii_json)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def list_json(arr: Column) -> Column:
    """array<string> -> JSON array text in the stored form ('["a", "b"]', ASCII-safe); NULL stays NULL."""
    items = F.transform(arr, lambda x: F.when(x.isNull(), F.lit("null")).otherwise(json_string(x)))
    return ascii_json(F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")))


def map_json(m: Column) -> Column:
    """map<string,string> -> JSON object text in the stored form (ASCII-safe), in key order; NULL stays NULL."""
    entries = F.transform(F.map_entries(m), lambda e: F.concat(
        json_string(e["key"]), F.lit(": "), F.when(e["value"].isNull(), F.lit("null")).otherwise(json_string(e["value"]))))
    return ascii_json(F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}")))


def json_value(text: Column) -> Column:
    """Stored JSON text as a JSON value when it decodes, else as a JSON string; NULL -> null.

    Line breaks can only stand between the parts of a JSON value; they become blanks, so that a document
    stays on one line.
    """
    value = F.trim(F.translate(text, "\r\n", "  "))
    return F.when(text.isNull(), F.lit("null")).when(strict_json(text).isNotNull(), value).otherwise(json_string(text))


def json_docs(df: DataFrame) -> DataFrame:
    """Publishable rows -> one JSON document each, seventeen fields in fixed order.

    ``description`` carries the group description (the raw description is dropped).
    """
    fields = []
    for name in JSON_FIELDS:
        source = F.col("group_description" if name == "description" else name)
        if name in ("price", "category_hierarchy", "image_urls", "specifications"):
            value = json_value(source)
        elif name == "scraped_at":
            # ISO text is plain ASCII: quoting is all it needs.
            value = F.when(source.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), iso_text(source), F.lit('"')))
        else:
            value = F.when(source.isNull(), F.lit("null")).otherwise(json_string(source))
        fields.append(F.concat(F.lit(f'"{name}": '), value))
    raw = df.select("variant_id", F.concat(F.lit("{"), F.concat_ws(", ", *fields), F.lit("}")).alias("doc"))
    # Characters outside ASCII are escaped once per document (they only occur inside strings).
    return raw.select("variant_id", ascii_json(F.col("doc")).alias("doc"))


def export_json_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the nested export as a JSON Lines folder, and return its documents."""
    prepare(spark)
    work = new_work_dir(spark, "export-json")
    docs = write_table(json_docs(publishable(read_variants(spark, base_dir))), f"{work}/docs")
    write_json_lines(docs, f"{work}/json")
    return docs


def write_json_lines(docs: DataFrame, out_dir: str) -> None:
    """Write one document per line (JSON Lines) as a new text folder."""
    docs.select("doc").write.text(out_dir)


def availability_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    df = read_variants(spark, base_dir, ["variant_id", "availability"])
    mapped = A.schema_mapped(F.col("availability"))
    return df.select("variant_id", "availability", mapped.alias("schema_mapped"), A.clean(F.col("availability")).alias("cleaned"))


# Reference SQL (DuckDB over the stored tables): the rows the exports publish.
EXPORT_ROWS_SQL = """
SELECT * FROM catalog_variants
WHERE extraction_method = 'css-selector' AND validation_status <> 'invalid'
"""

# Reference SQL (DuckDB): stored price text -> ordered export tiers.
PRICE_TIERS_EXPLODE_SQL = """
WITH p AS (SELECT variant_id, price,
                  coalesce(CASE WHEN json_valid(price) THEN json_type(price) = 'OBJECT' END, false) AS ok FROM catalog_variants),
e AS (SELECT p.variant_id, j.key, j.value ->> '$' AS v, j.id AS pos FROM p, json_each(CASE WHEN p.ok THEN p.price ELSE '{}' END) AS j WHERE p.ok),
f AS (SELECT variant_id, bool_and(regexp_full_match(key, '\\s*[+-]?\\d+\\s*')) AS all_int, count(*) AS n
      FROM e GROUP BY variant_id)
SELECT variant_id, 1 AS tier, '' AS "Quantity",
       CASE WHEN price IS NULL THEN '' WHEN NOT json_valid(price) THEN price
            WHEN CAST(CAST(price AS JSON) AS VARCHAR) IN ('null', '[]', '""', 'false') OR TRY_CAST(price AS DOUBLE) = 0 THEN ''
            ELSE price END AS price_per_unit
FROM p WHERE NOT ok
UNION ALL
SELECT p.variant_id, 1, '', '' FROM p LEFT JOIN f USING (variant_id) WHERE p.ok AND f.n IS NULL
UNION ALL
SELECT e.variant_id, CAST(row_number() OVER (PARTITION BY e.variant_id ORDER BY CAST(trim(e.key) AS HUGEINT), e.pos) AS INTEGER),
       e.key, '$' || coalesce(e.v, 'None')
FROM e JOIN f USING (variant_id) WHERE f.all_int
UNION ALL
SELECT variant_id, 1, '', '$' || coalesce(arg_min(v, pos), 'None') FROM e JOIN f USING (variant_id)
WHERE NOT f.all_int GROUP BY variant_id
"""
