"""Model fallback answers: nested group -> sub-groups -> variants, flattened to variant rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.json_text import json_list, strict_json
from vitrine.functions.text import truncate
from vitrine.functions.urls import strip_query
from vitrine.session import prepare
from vitrine.sources.tables import read_table

# Nested values are read as text first and typed one by one, so that an odd field never voids the
# answer. Scalars stay text, so numbers keep their digits.
_ANSWER = "product_group_name string, brand string, group_description string, image_urls string, subgroups string"
_SUBGROUP = "subgroup_name string, variants string"
_VARIANT = ("item_number string, manufacturer_number string, product_name string, unit_size string, "
            "availability string, price string")


def _is_answer(content: Column) -> Column:
    return F.coalesce(F.ltrim(strict_json(content)).startswith("{"), F.lit(False))


def _image_list(text: Column) -> Column:
    """Listed URLs; a lone URL counts as a list of one."""
    lone = F.when(text.isNotNull() & (text != "") & ~text.startswith("{"), F.array(text))
    return F.coalesce(json_list(text), lone, F.array().cast("array<string>"))


def flatten_answers(answers: DataFrame) -> DataFrame:
    """Variant rows of each URL's latest answer; ``ord`` is their order over all answers."""
    latest = answers.groupBy("url").agg(F.max_by(F.struct("answer_id", "answered_at", "content"), F.struct("answered_at", "answer_id")).alias("a"))
    parsed = latest.filter(_is_answer(F.col("a.content"))).select(
        "url", F.col("a.answer_id").alias("answer_id"), F.col("a.answered_at").alias("answered_at"), F.from_json("a.content", _ANSWER).alias("doc"))
    groups = parsed.select("answer_id", "answered_at", "url", "doc", F.posexplode(json_list(F.col("doc.subgroups"))).alias("g", "sg"))
    groups = groups.withColumn("sg", F.from_json("sg", _SUBGROUP))
    rows = groups.select("answer_id", "answered_at", "url", "doc", "g", F.col("sg.subgroup_name").alias("subgroup_name"),
                         F.posexplode(json_list(F.col("sg.variants"))).alias("n", "v")).withColumn("v", F.from_json("v", _VARIANT))
    rows = rows.filter(F.col("v.item_number").isNotNull() & (F.col("v.item_number") != ""))
    price = F.when(F.col("v.price").isNotNull(), F.create_map(F.lit("1"), F.col("v.price"))).otherwise(
        F.create_map().cast("map<string,string>"))
    return rows.select(
        "answer_id", F.col("url").alias("product_group_url"), F.col("v.item_number").alias("item_number"),
        F.coalesce(F.when(F.col("v.product_name") != "", F.col("v.product_name")), F.col("v.item_number")).alias("product_name"),
        F.col("v.manufacturer_number").alias("manufacturer_number"), F.col("v.unit_size").alias("unit_size"),
        F.col("v.availability").alias("availability"), price.alias("price"), "subgroup_name",
        F.col("doc.product_group_name").alias("product_group_name"), F.col("doc.brand").alias("brand"),
        truncate(F.col("doc.group_description"), 200).alias("group_description"),
        F.transform(_image_list(F.col("doc.image_urls")), strip_query).alias("image_urls"),
        F.lit("llm-fallback").alias("extraction_method"), F.lit("pending").alias("validation_status"),
        F.struct("answered_at", "answer_id", "g", "n").alias("ord"))


def fallback_answer_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    answers = read_table(spark, base_dir, "fallback_answers", ["answer_id", "url", "answered_at", "content"])
    return flatten_answers(answers).drop("group_description", "validation_status", "ord")


def unparsable_fallback_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output: answers whose content is not a JSON object."""
    prepare(spark)
    answers = read_table(spark, base_dir, "fallback_answers", ["answer_id", "url", "answered_at", "content"])
    return answers.filter(~_is_answer(F.col("content"))).select("answer_id", "url")


# Reference SQL (DuckDB over the stored tables): answers whose content is not a JSON object.
FALLBACK_ANSWER_FAILURES_SQL = """
SELECT answer_id, url FROM fallback_answers
WHERE NOT coalesce(CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END, false)
"""
