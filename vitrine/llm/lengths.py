"""Token counts of a corpus from an exact histogram of document lengths.

Every document is encoded once, and documents are counted by their number of tokens. All questions
about totals are then sums over that small table: running from the longest length down, they give,
for every context limit, how many documents are longer and how many tokens are left after cutting.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.plans.indexing import checkpointed
from vitrine.session import prepare
from vitrine.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths that are summed up together before the sums over groups are.
GROUP = 1024


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def token_count(text: Column, ranks: bytes) -> Column:
    """Tokens of each whole text; a null text has none, and repeated rows count each. ``ranks`` is the content of the vocabulary file."""

    def counted(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        return pa.array([len(encoding.encode_ordinary(t.as_py() or "")) for t in texts], pa.int64())

    return F.arrow_udf(counted, T.LongType())(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents by ``length``, with running sums; one row for each length that occurs. Null lengths don't count.

    ``documents`` and ``tokens`` are those of that length. ``longer`` documents have more tokens.
    ``tokens_cut`` is what the whole corpus has when every document is cut at this length, and ``quantile``
    the share of documents that are not longer. Sums run within groups of lengths first and then over
    the groups, so no task sees all lengths.
    """
    # Saved, as it is used twice and documents should be encoded once.
    counts = checkpointed(lengths.dropna(subset="length").groupBy("length").agg(F.count("*").alias("documents")))
    counts = counts.withColumn("tokens", F.col("length") * F.col("documents")).withColumn("part", F.floor(F.col("length") / GROUP))
    after = Window.partitionBy("part").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("documents").alias("part_documents"), F.sum("tokens").alias("part_tokens"))
    beyond = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    over = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    parts = parts.select("part", over("part_documents", beyond).alias("documents_beyond"), over("part_tokens", beyond).alias("tokens_beyond"),
                         F.sum("part_documents").over(Window.partitionBy()).alias("all_documents"),
                         F.sum("part_tokens").over(Window.partitionBy()).alias("all_tokens"))
    sums = counts.join(parts, "part").withColumn("longer", over("documents", after) + F.col("documents_beyond"))
    sums = sums.withColumn("tokens_longer", over("tokens", after) + F.col("tokens_beyond"))
    return sums.select("length", "documents", "tokens", "longer",
                       (F.col("all_tokens") - F.col("tokens_longer") + F.col("length") * F.col("longer")).alias("tokens_cut"),
                       (1 - F.col("longer") / F.col("all_documents")).alias("quantile"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``longer``, ``tokens_cut`` and ``tokens`` of the corpus for any context limits, from the histogram alone."""
    spark = histogram.sparkSession
    asked = spark.createDataFrame([(n,) for n in limits], "context long")
    cut = F.least("length", "context") * F.col("documents")
    longer = F.when(F.col("length") > F.col("context"), F.col("documents")).otherwise(0)
    each = histogram.withColumn("context", F.explode(F.array(*[F.lit(n).cast("long") for n in limits])))
    found = each.groupBy("context").agg(F.sum(longer).alias("longer"), F.sum(cut).alias("tokens_cut"), F.sum("tokens").alias("tokens"))
    return asked.join(found, "context", "left").fillna(0)


def vocabulary_ranks(folder: str | None = None) -> bytes:
    """Content of the vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The histogram of token counts of all documents, with totals for every context limit."""
    docs = read_table(prepare(spark), base_dir, "documents", ["text"])
    return length_histogram(docs.select(token_count(F.col("text"), vocabulary_ranks()).alias("length")))
