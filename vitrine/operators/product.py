"""Product-page extraction: pages -> one row per orderable variant.

Each page is read once, where it lies: the embedded page-data comment by Spark's JSON functions (a single
placeholder row where it lists no variants but a starting price); where that comment is missing or is no
JSON, the grouped item rows of the markup. Extraction runs before any shuffle, so the large ``html`` column
never crosses the network; only the extracted rows (small) are shuffled when the latest fetch per URL is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import markup as M
from vitrine.functions import price as P
from vitrine.functions.json_text import STRICT, strict_json
from vitrine.functions.text import built_once, first_line, null_if_empty, strip_ws
from vitrine.functions.urls import last_path_part
from vitrine.session import prepare
from vitrine.sources.tables import fence, read_table, spread

LIVE_PATTERN = r"(?s)<!-- LIVE_DOM_DATA: (.+?) -->"
# Top-level fields of the embedded page data. Nested values are read as JSON text first and
# typed in a second step, so one odd field does not void the whole document.
_LIVE_SCHEMA = ("product_group_name string, brand string, group_description string, image_urls string, from_price string, "
                "variants_raw string")

VARIANT_FIELDS = [
    "product_group_url", "product_group_name", "product_name", "brand", "item_number",
    "manufacturer_number", "price", "description", "unit_size", "availability",
    "group_description", "subgroup_name", "image_urls", "extraction_method", "validation_status",
]

PAGE_COLUMNS = ["page_id", "url", "status_code", "fetched_at", "html"]


def _falsy(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _live_steps(html: Column, when: Column | None = None) -> list[tuple[str, Column | None]]:
    """Projection steps adding ``live`` (see ``with_live``)."""
    text = F.regexp_extract(html, LIVE_PATTERN, 1)
    found = F.coalesce(F.col("_live_text") != F.lit(""), F.lit(False))
    strict = strict_json(F.when(found, F.col("_live_text")))
    doc = F.col("_live_doc")
    entries = F.from_json(doc["variants_raw"], "array<string>", STRICT)
    # Entries are typed one by one: one that is no object does not void the others.
    variants = F.filter(F.transform(entries, lambda e: F.from_json(F.when(F.ltrim(e).startswith("{"), e), "map<string,string>", STRICT)),
                        lambda v: v.isNotNull())
    live = F.struct(
        found.alias("found"),
        doc.isNotNull().alias("parsed"),
        doc["product_group_name"].alias("product_group_name"),
        doc["brand"].alias("brand"),
        doc["group_description"].alias("group_description"),
        doc["from_price"].alias("from_price"),
        F.from_json(doc["image_urls"], "array<string>").alias("image_urls"),
        variants.alias("variants_raw"),
        F.greatest(F.size(entries), F.lit(0)).alias("n_variants"),
    )
    return [
        ("_live_text", text if when is None else F.when(when, text)),
        ("_live_strict", strict),
        ("_live_doc", F.from_json(F.when(F.ltrim("_live_strict").startswith("{"), F.col("_live_strict")), _LIVE_SCHEMA, STRICT)),
        ("live", live),
        ("_live_text", None),
        ("_live_strict", None),
        ("_live_doc", None),
    ]


def with_live(df: DataFrame, html: Column, when: Column | None = None) -> DataFrame:
    """Add ``live``: the first embedded page-data comment, typed, with found/parsed flags.

    The comment text and its parse are separate projection steps, so the page is searched
    and the JSON parsed once per page however many fields are read from it.
    """
    for name, expr in _live_steps(html, when):
        df = df.withColumn(name, expr) if expr is not None else df.drop(name)
    return df


def _live_row(v: Column) -> Column:
    def get(key: str) -> Column:
        return F.try_element_at(v, F.lit(key))

    return F.struct(
        get("subgroup_name").alias("subgroup_name"),
        first_line(F.coalesce(get("Item #"), F.lit(""))).alias("item_raw"),
        strip_ws(F.coalesce(get("Product Name"), F.lit(""))).alias("name_raw"),
        strip_ws(get("Mfr #")).alias("mfr_raw"),
        strip_ws(get("Description")).alias("desc_raw"),
        strip_ws(get("Stock Availability")).alias("avail_raw"),
        P.tiers_from_text(F.coalesce(get("Price"), F.lit(""))).alias("tiers"),
    ).cast(M.RAW_ROW_TYPE)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per page: the extracted variant rows (``rows``), the path used and group fields.

    Output columns: page_id, url, status_code, fetched_at, path_used, rows (array of
    variant structs; empty for non-200 pages), stub_fields. Narrow transformation: no shuffle.
    """
    df = pages.select(*[c for c in PAGE_COLUMNS if c in pages.columns])
    for name, expr in _extraction_steps():
        df = df.withColumn(name, expr) if expr is not None else df.drop(name)
    return fence(df.select("page_id", "url", "status_code", "fetched_at", "path_used", "rows", "stub_fields"))


@built_once
def _extraction_steps() -> list[tuple[str, Column | None]]:
    """The extraction as an ordered list of (column, expression) projection steps."""
    steps: list[tuple[str, Column | None]] = []
    html = F.col("html")
    ok = F.col("status_code") == 200
    steps += _live_steps(html, ok)
    live = F.col("live")
    live_rows = F.filter(
        F.transform(F.coalesce(live["variants_raw"], F.array().cast("array<map<string,string>>")), _live_row),
        lambda r: r["item_raw"] != F.lit(""),
    )
    steps.append(("live_rows", F.when(F.coalesce(live["parsed"], F.lit(False)), live_rows).otherwise(
        F.array().cast(f"array<{M.RAW_ROW_TYPE}>"))))
    need_enrich = F.coalesce(live["parsed"], F.lit(False)) & (
        _falsy(live["brand"]) | _falsy(live["group_description"]) | _falsy(live["product_group_name"]))
    need_markup = ok & (~F.coalesce(live["parsed"], F.lit(False)) | need_enrich)
    steps.append(("mk", M.page_fields(F.when(need_markup, html))))
    steps.append(("markup_rows", F.when(ok & ~F.coalesce(live["parsed"], F.lit(False)), F.filter(
        M.priced_rows(F.col("mk")["item_rows"]), lambda r: r["item_raw"].isNotNull() & (r["item_raw"] != F.lit(""))))))
    mk = F.col("mk")
    live_images = F.coalesce(live["image_urls"], F.array().cast("array<string>"))
    l_name = F.coalesce(live["product_group_name"], F.lit(""))
    live_group = F.struct(
        F.when(need_enrich & (l_name == F.lit("")), mk["group_name"]).otherwise(l_name).alias("name"),
        F.when(need_enrich & _falsy(live["brand"]), mk["brand"]).otherwise(live["brand"]).alias("brand"),
        F.when(need_enrich & _falsy(live["group_description"]), mk["description"])
        .otherwise(live["group_description"]).alias("description"),
        F.when(need_enrich & (F.size(live_images) == 0), mk["image_urls"]).otherwise(live_images).alias("image_urls"),
    )
    markup_group = F.struct(
        mk["group_name"].alias("name"), mk["brand"].alias("brand"),
        mk["description"].alias("description"), mk["image_urls"].alias("image_urls"))
    no_variants = F.coalesce(live["parsed"], F.lit(False)) & (F.coalesce(live["n_variants"], F.lit(0)) <= 0)
    stub_ok = no_variants & ~_falsy(live_group["name"]) & ~_falsy(live["from_price"])
    path = (
        F.when(~ok, F.lit("none"))
        .when(F.size("live_rows") > 0, F.lit("live"))
        .when(stub_ok, F.lit("stub"))
        .when(F.coalesce(F.size("markup_rows"), F.lit(0)) > 0, F.lit("markup"))
        .otherwise(F.lit("none"))
    )
    steps.append(("path_used", path))
    steps.append(("group", F.when(F.col("path_used") == "markup", markup_group).otherwise(live_group)))
    g = F.col("group")
    raw_rows = (
        F.when(F.col("path_used") == "live", F.col("live_rows"))
        .when(F.col("path_used") == "markup", F.col("markup_rows"))
        .otherwise(F.array().cast(f"array<{M.RAW_ROW_TYPE}>"))
    )

    def variant(r: Column) -> Column:
        item = r["item_raw"]
        desc = null_if_empty(r["desc_raw"])
        return F.struct(
            F.col("url").alias("product_group_url"),
            g["name"].alias("product_group_name"),
            F.coalesce(null_if_empty(r["name_raw"]), item).alias("product_name"),
            g["brand"].alias("brand"),
            item.alias("item_number"),
            null_if_empty(r["mfr_raw"]).alias("manufacturer_number"),
            P.tiers_to_map(r["tiers"]).alias("price"),
            desc.alias("description"),
            desc.alias("unit_size"),
            null_if_empty(r["avail_raw"]).alias("availability"),
            g["description"].alias("group_description"),
            r["subgroup_name"].alias("subgroup_name"),
            g["image_urls"].alias("image_urls"),
            F.lit("css-selector").alias("extraction_method"),
            F.lit("pending").alias("validation_status"),
        )

    stub = F.array(F.struct(
        F.col("url").alias("product_group_url"),
        g["name"].alias("product_group_name"),
        g["name"].alias("product_name"),
        g["brand"].alias("brand"),
        last_path_part(F.col("url")).alias("item_number"),
        F.lit(None).cast("string").alias("manufacturer_number"),
        F.create_map(F.lit(""), live["from_price"]).alias("price"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("unit_size"),
        F.lit("Out of Stock").alias("availability"),
        g["description"].alias("group_description"),
        F.lit(None).cast("string").alias("subgroup_name"),
        g["image_urls"].alias("image_urls"),
        F.lit("css-selector").alias("extraction_method"),
        F.lit("pending").alias("validation_status"),
    ))
    rows = F.when(F.col("path_used") == "stub", stub).otherwise(F.transform(raw_rows, variant))
    stub_any = F.when(ok & F.coalesce(stub_ok, F.lit(False)), F.get(F.array(
        *[F.struct(*[F.col("live_group")[f].alias(f) for f in ("name", "brand", "description", "image_urls")],
                   live["from_price"].alias("from_price"))]), 0))
    steps.append(("live_group", live_group))
    steps.append(("rows", rows))
    steps.append(("stub_fields", stub_any))
    return steps


def latest_fetches(pages: DataFrame) -> DataFrame:
    """page_id of the latest fetch of each URL (greatest fetched_at, then page_id).

    An aggregation with map-side partial results: a URL fetched very often is reduced
    before the shuffle, and the result has one small row per URL.
    """
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("l"))
    return latest.select(F.col("l.page_id").alias("page_id"))


def extract_latest(pages: DataFrame, fetches: DataFrame | None = None) -> DataFrame:
    """Per-page extraction restricted to the latest fetch of each URL (any status).

    Pages are parsed where they are read; the extracted rows are then kept by a semi join
    on the unique page_id, so no URL's fetches are ever gathered in one task. ``fetches``
    (url, fetched_at, page_id of the same pages) may come from a plainer scan than ``pages``.
    """
    per_page = extract_pages(pages)
    source = fetches if fetches is not None else pages
    keep = latest_fetches(source.select("url", "fetched_at", "page_id"))
    return per_page.join(keep, "page_id", "left_semi")


def explode_rows(per_page: DataFrame) -> DataFrame:
    return per_page.select("page_id", F.explode("rows").alias("v")).select("page_id", *[F.col("v")[f].alias(f) for f in VARIANT_FIELDS])


def product_page_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variant rows of the latest 200 fetch of every product page URL."""
    prepare(spark)
    pages = read_table(spark, base_dir, "product_pages", PAGE_COLUMNS)
    latest = extract_latest(spread(pages), pages).filter(F.col("status_code") == 200)
    return explode_rows(latest)


def product_page_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output: latest 200 fetches that gave no rows, with the path that was tried."""
    prepare(spark)
    pages = read_table(spark, base_dir, "product_pages", PAGE_COLUMNS)
    latest = extract_latest(pages).filter(F.col("status_code") == 200)
    return latest.filter(F.size("rows") == 0).select("page_id", "url", "path_used")
