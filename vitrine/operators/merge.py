"""Keyed merges into the variant table.

Writes carry the list of columns they set (``present``): an absent column is left alone, a
present NULL overwrites. A log of writes is folded column by column into one net write per
key (last write wins), which is then merged into the stored table with one full outer join.
Folding uses partial aggregation, so a hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.plans.indexing import dense_index
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import read_table, write_table
from vitrine.sources.variants import decode_list, decode_variants, read_variants

VALUE_COLUMNS = [
    "product_group_name", "product_name", "brand", "manufacturer_number", "category_hierarchy",
    "product_group_url", "price", "description", "unit_size", "availability", "group_description",
    "subgroup_name", "image_urls", "scraped_at", "extraction_method", "validation_status",
]

MERGED_COLUMNS = [
    "variant_id", "item_number", "product_group_name", "product_name", "brand", "manufacturer_number",
    "category_hierarchy", "product_group_url", "price", "description", "unit_size", "specifications",
    "availability", "group_description", "subgroup_name", "image_urls", "scraped_at", "extraction_method",
    "validation_status", "validation_notes",
]

def _new_row_default(column: str) -> Column:
    """Value of a column in a row that is new to the table."""
    defaults = {
        "category_hierarchy": F.array().cast("array<string>"),
        "image_urls": F.array().cast("array<string>"),
        "extraction_method": F.lit("css-selector"),
        "validation_status": F.lit("pending"),
    }
    return defaults.get(column, F.lit(None))


def fold_writes(writes: DataFrame, order: str = "write_id", columns: list[str] | None = None) -> DataFrame:
    """One net write per item_number: per column, the value of the last write (by ``order``)
    whose ``present`` list holds it; ``present`` becomes the sorted union."""
    columns = columns or VALUE_COLUMNS
    has = {c: F.array_contains("present", c) for c in columns}
    # A null value counts like any other; only writes without the column are passed over.
    last = [F.max_by(c, F.when(has[c], F.col(order))).alias(c) for c in columns]
    # Flags tell which of these columns were set, so that only other names travel as lists.
    others = F.array_except("present", F.array(*map(F.lit, columns)))
    folded = writes.groupBy("item_number").agg(
        *last,
        *[F.bool_or(has[c]).alias(f"_{c}") for c in columns],
        F.flatten(F.collect_set(others)).alias("_others"),
        F.count("*").alias("writes"),
        F.max(order).alias("last_write_id"),
        F.min(order).alias("first_write_id"),
    )
    known = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in columns]))
    return folded.select("item_number", F.array_sort(F.array_distinct(F.concat("_others", known))).alias("present"), *columns,
                         "writes", "last_write_id", "first_write_id")


def variant_write_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    writes = read_table(spark, base_dir, "variant_writes")
    return fold_writes(writes).drop("first_write_id")


def upsert(stored: DataFrame, folded: DataFrame, columns: list[str] | None = None,
           used_ids: DataFrame | None = None) -> DataFrame:
    """Merge net writes into a decoded variant table keyed on item_number: one row per item comes back.

    Of stored rows that share an item_number, the one with the highest variant_id counts.
    Present columns overwrite, others keep the stored value; ``specifications`` and
    ``validation_notes`` are never written. New keys start from an empty row and get ids
    above the stored maximum, in order of their first write. ``used_ids`` (variant_id) names ids
    to stay above where rows were removed from ``stored``, so that no id ever names another row.
    """
    columns = columns or VALUE_COLUMNS
    newest = Window.partitionBy("item_number").orderBy(F.desc("variant_id"))
    # Spark drops the others before the shuffle that the join needs anyway.
    single = stored.withColumn("_nth", F.row_number().over(newest)).filter("_nth = 1")
    s = single.select(*[F.col(c).alias(f"s_{c}") if c != "item_number" else F.col(c) for c in MERGED_COLUMNS])
    w = folded.select("item_number", "present", "first_write_id", *[F.col(c).alias(f"w_{c}") for c in columns])
    j = s.join(w, "item_number", "full_outer")
    is_new = F.col("s_variant_id").isNull()
    out = {"item_number": F.col("item_number")}
    for c in MERGED_COLUMNS:
        if c in ("item_number",):
            continue
        old = F.col(f"s_{c}")
        if c in columns:
            base = F.when(is_new, _new_row_default(c)).otherwise(old)
            has = F.coalesce(F.array_contains(F.col("present"), c), F.lit(False))
            out[c] = F.when(has, F.col(f"w_{c}")).otherwise(base)
        elif c == "specifications":
            out[c] = F.when(is_new, F.create_map().cast("map<string,string>")).otherwise(old)
        else:
            out[c] = old
    merged = j.select(*[v.alias(k) for k, v in out.items()])
    # New keys are numbered from the written keys alone (one small row each), so the merge
    # itself runs once; the ids join back on item_number, the partitioning the merge has.
    new_keys = w.select("item_number", "first_write_id").join(stored.select("item_number"), "item_number", "left_anti")
    top = (used_ids if used_ids is not None else stored).agg(F.coalesce(F.max("variant_id"), F.lit(0)).alias("_top"))
    numbered = dense_index(new_keys, [F.col("first_write_id"), F.col("item_number")], "_idx")
    # ``top`` is a single-row aggregate: the join on a constant key is a one-row broadcast.
    numbered = numbered.withColumn("_k", F.lit(1)).join(F.broadcast(top.withColumn("_k", F.lit(1))), "_k")
    new_ids = numbered.select("item_number", (F.col("_top") + F.col("_idx")).alias("_new_id"))
    with_ids = merged.join(new_ids, "item_number", "left")
    return with_ids.withColumn("variant_id", F.coalesce("variant_id", "_new_id")).select(*MERGED_COLUMNS)


def decoded_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_variants(read_variants(spark, base_dir))


def variant_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the variant table with all writes of the log merged in, and return it."""
    prepare(spark)
    writes = read_table(spark, base_dir, "variant_writes")
    return write_table(upsert(decoded_catalog(spark, base_dir), fold_writes(writes)), f"{new_work_dir(spark, 'upsert')}/variants")


def donor_paths(catalog: DataFrame) -> DataFrame:
    """Per product URL: the category path of its lowest-id row with a non-empty path, stored as text or decoded."""
    path = F.col("category_hierarchy")
    if catalog.schema["category_hierarchy"].dataType.typeName() == "string":
        path = decode_list(path)
    ok = path.isNotNull() & (F.size(path) > 0)
    return catalog.groupBy("product_group_url").agg(
        F.min_by(F.when(ok, path), F.when(ok, F.col("variant_id"))).alias("donor"))


def as_writes(rows: DataFrame, donors: DataFrame, columns: list[str]) -> DataFrame:
    """Extracted rows as writes that set ``columns``, and the category path where the URL's stored rows have one.

    ``rows`` has the columns, item_number and ``ord``, the order of the writes.
    """
    found = rows.join(donors, "product_group_url", "left")
    path = F.when(F.col("donor").isNotNull(), F.array(F.lit("category_hierarchy"))).otherwise(F.array().cast("array<string>"))
    return found.select("item_number", *columns, F.col("donor").alias("category_hierarchy"),
                        F.concat(F.array(*[F.lit(c) for c in columns]), path).alias("present"), "ord")


def fill_paths(rows: DataFrame, donors: DataFrame) -> DataFrame:
    """Rows with no or an empty path take the donor path of their URL; else stay as they are."""
    has_own = "category_hierarchy" in rows.columns
    j = rows.join(donors, "product_group_url", "left")
    own = F.col("category_hierarchy") if has_own else F.lit(None).cast("array<string>")
    filled = F.when(own.isNotNull() & (F.size(own) > 0), own).otherwise(
        F.coalesce(F.col("donor"), F.array().cast("array<string>")))
    return j.withColumn("category_hierarchy", filled).drop("donor")


def stub_hierarchy_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.operators.product import product_page_extract
    prepare(spark)
    rows = product_page_extract(spark, base_dir).select("page_id", "item_number", "product_group_url")
    catalog = read_variants(spark, base_dir, ["variant_id", "product_group_url", "category_hierarchy"])
    return fill_paths(rows, donor_paths(catalog)).select("page_id", "item_number", "product_group_url", "category_hierarchy")


def drop_stubs(catalog: DataFrame, extracted_urls: DataFrame) -> DataFrame:
    """Remove listing stubs (json-ld rows) of URLs that now have extracted rows."""
    urls = extracted_urls.select("product_group_url").distinct()
    stubs = F.coalesce(F.col("extraction_method") == "json-ld", F.lit(False))
    keep = catalog.filter(~stubs)
    stub_rows = catalog.filter(stubs).join(urls, "product_group_url", "left_anti")
    return keep.unionByName(stub_rows)


def drop_listing_stubs(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.operators.product import product_page_extract
    prepare(spark)
    catalog = read_variants(spark, base_dir, ["variant_id", "item_number", "product_group_url", "extraction_method"])
    return drop_stubs(catalog, product_page_extract(spark, base_dir))
