"""Normalisation of pending variants: request records and batches, applying model answers,
the no-model path, reset, and the rule versions of unit-size and attribute extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.json_text import field_types, json_list, spaced_json, typed_json_map
from vitrine.functions.text import strip_fences
from vitrine.operators.export import ascii_json
from vitrine.operators.harmonize import specs_json
from vitrine.plans.indexing import dense_index
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import read_table, write_table
from vitrine.sources.variants import read_variants

BATCH_SIZE = 200
REQUEST_FIELDS = ["id", "item_number", "product_name", "raw_unit_size", "group_description", "product_group_name"]


def is_pending(df_method: Column, df_status: Column) -> Column:
    return df_method.isNotNull() & (df_method != "json-ld") & (df_status == "pending")


def _pending(df: DataFrame) -> Column:
    return F.coalesce(is_pending(F.col("extraction_method"), F.col("validation_status")), F.lit(False))


def pending_records(df: DataFrame) -> DataFrame:
    """Stored variants waiting for normalisation, shaped as request records."""
    return df.filter(_pending(df)).select(
        F.col("variant_id").alias("id"), "item_number", "product_name", F.col("unit_size").alias("raw_unit_size"),
        "group_description", "product_group_name")


def normalize_pending_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return pending_records(read_variants(spark, base_dir))


def request_batches(records: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Cut records into documents of ``batch_size`` (the last one may be smaller).

    Records are numbered densely across partitions; batch k holds numbers
    (k-1)*batch_size+1 .. k*batch_size, so every batch but the last is full.
    """
    numbered = dense_index(records, name="_n")
    batched = numbered.withColumn("batch_no", F.floor((F.col("_n") - 1) / batch_size).cast("long") + 1)
    return batched.groupBy("batch_no").agg(
        F.count("*").cast("int").alias("n"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("_n", F.struct(*REQUEST_FIELDS).alias("r")))),
                              lambda x: x["r"]), {"ignoreNullFields": "false"}).alias("request"),
    )


def normalize_requests(spark: SparkSession, base_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    prepare(spark)
    return request_batches(pending_records(read_variants(spark, base_dir)), batch_size)


_ANSWER_RECORD = "id bigint, unit_size string, specifications string"


def answer_records(answers: DataFrame) -> DataFrame:
    """Model answers -> one row per answered record, with (answered_at, batch_id, pos) order.

    Content is fence-stripped and must be a JSON array; anything else is ignored.
    """
    text = strip_fences(F.col("content"))
    arr = json_list(text)
    recs = answers.select("batch_id", "answered_at", F.posexplode(arr).alias("pos", "rec"))
    recs = recs.filter(F.ltrim("rec").startswith("{"))
    parsed = F.from_json("rec", _ANSWER_RECORD)
    recs = recs.withColumn("types", field_types(F.col("rec"), "unit_size", "specifications"))
    return recs.select(parsed["id"].alias("id"),
                       F.when(F.col("types.unit_size") == "string", parsed["unit_size"]).alias("unit_size"),
                       _specs_text(parsed["specifications"], F.col("types.specifications")).alias("specifications"),
                       F.struct("answered_at", "batch_id", "pos").alias("ord")).filter(F.col("id").isNotNull())


def unparsable_answers(answers: DataFrame) -> DataFrame:
    """Side output: answers whose content is not a JSON array after fence stripping."""
    text = strip_fences(F.col("content"))
    return answers.filter(json_list(text).isNull()).select("batch_id", "answered_at")


def _specs_text(raw: Column, kind: Column) -> Column:
    """Answered specifications -> stored text: a string as is, any other value as JSON text, its
    values keeping their types; an empty value (nothing, '', {}, [], 0, false) -> '{}'."""
    stored = ascii_json(spaced_json(F.coalesce(F.to_json(typed_json_map(raw)), raw)))
    empty = raw.isNull() | (raw == "") | ((kind != "string") & F.translate(raw, " \n\t", "").isin("{}", "[]", "0", "false"))
    return F.when(empty, "{}").when(kind == "string", raw).otherwise(stored)


def apply_answers(df: DataFrame, answers: DataFrame) -> DataFrame:
    """Apply answers to pending rows (last answer per id wins) and mark all pending rows normalized."""
    recs = answer_records(answers)
    last = recs.groupBy("id").agg(F.max_by(F.struct("unit_size", "specifications"), F.col("ord")).alias("a"))
    joined = df.join(last.withColumnRenamed("id", "variant_id"), "variant_id", "left")
    pending = _pending(joined)
    answered = pending & F.col("a").isNotNull()
    new_unit = F.col("a.unit_size")
    return joined.withColumns({
        "unit_size": F.when(answered & new_unit.isNotNull() & (new_unit != ""), new_unit).otherwise(F.col("unit_size")),
        "specifications": F.when(answered, F.col("a.specifications")).otherwise(F.col("specifications")),
        "validation_status": F.when(pending, F.lit("normalized")).otherwise(F.col("validation_status")),
        "answered": answered,
    }).drop("a")


def normalize_apply_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the variant table with the model's answers applied, and return what became of each row."""
    prepare(spark)
    df = read_variants(spark, base_dir)
    answers = read_table(spark, base_dir, "norm_answers", ["batch_id", "answered_at", "content"])
    return write_table(apply_answers(df, answers), f"{new_work_dir(spark, 'normalize')}/variants").select("variant_id", "item_number", "unit_size", "specifications",
                                             "validation_status", "answered")


def normalize_answer_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    answers = read_table(spark, base_dir, "norm_answers", ["batch_id", "answered_at", "content"])
    return unparsable_answers(answers)


def skip(df: DataFrame) -> DataFrame:
    """No model available: pending rows become normalized, values untouched."""
    return df.withColumn("validation_status",
                         F.when(_pending(df), F.lit("normalized")).otherwise(F.col("validation_status")))


def normalize_skip(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return skip(read_variants(spark, base_dir)).select("variant_id", "validation_status", "unit_size", "specifications")


def reset(df: DataFrame) -> DataFrame:
    """Markup-extracted rows go back to pending with empty specifications."""
    css = F.coalesce(F.col("extraction_method") == "css-selector", F.lit(False))
    return df.withColumns({
        "validation_status": F.when(css, F.lit("pending")).otherwise(F.col("validation_status")),
        "specifications": F.when(css, F.lit("{}")).otherwise(F.col("specifications")),
    })


def normalize_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return reset(read_variants(spark, base_dir)).select("variant_id", "validation_status", "specifications")


# --- rule versions -------------------------------------------------------------------------

# Package units and their spellings; the first name is the canonical one.
UNIT_ALIASES = {
    "box": ["bx", "box"],
    "pkg": ["pk", "pkg", "pack"],
    "bag": ["bag"],
    "vial": ["vial"],
    "syringe": ["syringe"],
    "tube": ["tube"],
    "bottle": ["bottle"],
    "roll": ["roll"],
    "pair": ["pair"],
    "case": ["case"],
    "each": ["each"],
}
_UNIT = "(" + "|".join(sorted({a for v in UNIT_ALIASES.values() for a in v}, key=len, reverse=True)) + r")(?:es|s)?(?![a-z])"


# A whole number as shops write it, with or without commas between thousands.
_COUNT = r"(\d{1,3}(?:,\d{3})+(?!\d)|\d+)"


def _canonical_unit(alias: Column) -> Column:
    out = F.lit(None).cast("string")
    for unit, aliases in UNIT_ALIASES.items():
        out = F.when(alias.isin(*aliases), F.lit(unit)).otherwise(out)
    return out


def unit_size_rule(raw: Column) -> Column:
    """Raw unit text -> 'N/unit' (or 'Xml/vial'), first matching rule wins, else '1'."""
    t = F.lower(F.coalesce(raw, F.lit("")))
    rules = [
        (rf"(?<![\d.]){_COUNT}\s*/\s*{_UNIT}", 1, 2),
        (rf"(?<![a-z]){_UNIT}\s*/\s*{_COUNT}(?!\.?\d)", 2, 1),
        (rf"\bper\s+{_UNIT}\s+of\s+{_COUNT}(?!\.?\d)", 2, 1),
        (rf"(?<![a-z]){_UNIT}\s+{_COUNT}\s*ct\b", 2, 1),
    ]
    out = None
    for pattern, n_grp, u_grp in rules:
        hit = t.rlike(pattern)
        value = F.concat(F.regexp_extract(t, pattern, n_grp), F.lit("/"), _canonical_unit(F.regexp_extract(t, pattern, u_grp)))
        out = F.when(hit, value) if out is None else out.when(hit, value)
    vial = r"(?<![\d.])\d+\s*vials?\s*,\s*(\d+(?:\.\d+)?)\s*ml\b"
    out = out.when(t.rlike(vial), F.concat(F.regexp_extract(t, vial, 1), F.lit("ml/vial")))
    return out.otherwise(F.lit("1"))


def unit_size_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    recs = pending_records(read_variants(spark, base_dir))
    return recs.select("id", "raw_unit_size", unit_size_rule(F.col("raw_unit_size")).alias("unit_size"))


# Attribute vocabularies for the rule-based specification extractor.
COLOR_WORDS = ["white", "black", "blue", "green", "red", "yellow", "pink", "purple", "orange", "grey", "gray",
               "clear", "lavender", "ivory", "silver", "gold", "teal", "navy"]
FLAVOR_WORDS = ["mint", "cherry", "grape", "bubblegum", "strawberry", "orange", "raspberry", "vanilla", "unflavored",
                "watermelon", "pina colada", "cinnamon"]
MATERIAL_WORDS = ["nitrile", "latex", "vinyl", "polypropylene", "stainless steel", "cotton", "paper", "silicone",
                  "plastic", "carbide", "diamond", "glass", "aluminum", "titanium", "polyethylene"]


def _first_word(text: Column, words: list[str]) -> Column:
    pattern = r"(?i)(?<![a-z])(" + "|".join(sorted(words, key=len, reverse=True)) + r")(?![a-z])"
    found = F.regexp_extract(text, pattern, 1)
    return F.when(found != "", F.initcap(found))


def spec_rule(text: Column) -> Column:
    """Distinguishing attributes from raw variant text -> map (empty when none found)."""
    t = F.coalesce(text, F.lit(""))
    size_pat = r"(?i)(?<![a-z\-])(xx-small|x-small|small|medium|large|x-large|xx-large)(?![a-z])"
    size = F.regexp_extract(t, size_pat, 1)
    shape = F.regexp_extract(t, r"(#\d+[A-Za-z]?)(?![\w])", 1)
    capacity = F.regexp_extract(t, r"(?i)(\d+(?:\.\d+)?\s*(?:ml|oz|g|cc))(?![a-z])", 1)
    dims = F.regexp_extract(t, r"(?i)(\d+(?:\.\d+)?\s*(?:mm|cm|in|\")?\s*x\s*\d+(?:\.\d+)?\s*(?:mm|cm|in|\")?)", 1)
    entries = F.array(
        F.struct(F.lit("Size").alias("k"), F.when(size != "", F.initcap(size)).alias("v")),
        F.struct(F.lit("Shape").alias("k"), F.when(shape != "", shape).alias("v")),
        F.struct(F.lit("Color").alias("k"), _first_word(t, COLOR_WORDS).alias("v")),
        F.struct(F.lit("Capacity").alias("k"), F.when(capacity != "", capacity).alias("v")),
        F.struct(F.lit("Flavor").alias("k"), _first_word(t, FLAVOR_WORDS).alias("v")),
        F.struct(F.lit("Material").alias("k"), _first_word(t, MATERIAL_WORDS).alias("v")),
        F.struct(F.lit("Dimensions").alias("k"), F.when(dims != "", dims).alias("v")),
    )
    return F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))


def spec_extract_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based attributes of each pending variant from its name and raw unit text."""
    prepare(spark)
    recs = pending_records(read_variants(spark, base_dir))
    text = F.concat_ws(" ", F.col("product_name"), F.col("raw_unit_size"))
    specs = spec_rule(text)
    return recs.select("id", "product_group_name", "product_name", "raw_unit_size", specs.alias("specifications"),
                       specs_json(specs).alias("specifications_json"))


def normalize_with_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-driven normalisation with a rule fallback.

    Pending rows answered by the model take the answer (as the normalisation job applies it);
    pending rows the model did not answer get the rule versions of unit size and attributes.
    All pending rows end normalized. ``source`` tells which path set the values.
    """
    prepare(spark)
    df = read_variants(spark, base_dir)
    answers = read_table(spark, base_dir, "norm_answers", ["batch_id", "answered_at", "content"])
    applied = apply_answers(df.withColumn("_was_pending", _pending(df)), answers)
    rules = applied["_was_pending"] & ~applied["answered"]
    text = F.concat_ws(" ", F.col("product_name"), F.col("unit_size"))
    return applied.select(
        "variant_id", "item_number",
        F.when(rules, unit_size_rule(F.col("unit_size"))).otherwise(F.col("unit_size")).alias("unit_size"),
        F.when(rules, specs_json(spec_rule(text))).otherwise(F.col("specifications")).alias("specifications"),
        "validation_status",
        F.when(applied["answered"], F.lit("model")).when(rules, F.lit("rules")).alias("source"),
    )


# Reference SQL (DuckDB over the stored tables) for the selection and status-only steps.
NORMALIZE_PENDING_SCAN_SQL = """
SELECT variant_id AS id, item_number, product_name, unit_size AS raw_unit_size, group_description,
       product_group_name
FROM catalog_variants
WHERE extraction_method IS NOT NULL AND extraction_method <> 'json-ld' AND validation_status = 'pending'
"""

NORMALIZE_SKIP_SQL = """
SELECT variant_id,
       CASE WHEN extraction_method IS NOT NULL AND extraction_method <> 'json-ld'
                 AND validation_status = 'pending' THEN 'normalized' ELSE validation_status END AS validation_status,
       unit_size, specifications
FROM catalog_variants
"""

NORMALIZE_RESET_SQL = """
SELECT variant_id,
       CASE WHEN extraction_method = 'css-selector' THEN 'pending' ELSE validation_status END AS validation_status,
       CASE WHEN extraction_method = 'css-selector' THEN '{}' ELSE specifications END AS specifications
FROM catalog_variants
"""

NORMALIZE_ANSWER_FAILURES_SQL = r"""
WITH t AS (
  SELECT batch_id, answered_at,
         trim(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(content, '^\s+|\s+$', '', 'g'),
                                                                '^```[^\n]*\n?', ''), '`+$', '')),
                             '^json', '')) AS body
  FROM norm_answers)
SELECT batch_id, answered_at FROM t
WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
"""
