"""From raw documents to an encoded training mix, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; ``run`` writes it as Parquet to
the shared folder and reads it again as the next stage's documents. All stages but the last return
the columns of ``documents``.

Every stage takes any table with these columns, also an empty one. A null text counts as an empty one. Rows that
repeat under one id are told apart by their text; what a stage does with them and with ties says its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import bpe, exact_dedup, mixing, simhash, toxicity
from vitrine.session import new_work_dir
from vitrine.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the stored labels, does not reject; repeated rows all stay or go."""
    return toxicity.without_toxic(docs, toxicity.toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with one text, the one with the largest id; of rows repeated under that id, one."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id; rows without an id belong to no group."""
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its target share of words; the same ones in every run."""
    return mixing.mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, repeats included: id, ids and decoded text. Each row is encoded by itself."""
    return bpe.encode_texts(docs, bpe.vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
