"""Mixing sources to target weights by repeating whole documents.

The words of each source are added up, and its target divided by that sum is its repetition rate.
Each document of the source is taken as often as the whole part of the rate says, and once more
with a probability equal to the rest. That draw depends on the document's id and a seed alone, so
every run takes the same rows, whatever the partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import prepare
from vitrine.sources.tables import read_table

#: A source is repeated at most so often; what its weight asks beyond that goes to the others.
MOST_REPEATS = 3
#: Seeds that are tried for each source; the one whose draw comes nearest to the target is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle`` and again from 1 to the sources in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % cycle + 1)


def targets(sources: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to sources with a ``size`` and a ``weight``: a share of all sizes, at most ``most_repeats`` times the own.

    Where a share stops at that limit, the excess goes to the other sources by weight, again and
    again until none is above. That ends with one level: a source gets the level times its weight or its
    limit. Sources reach their limits in the order of limit / weight, so running sums find the level.
    """
    limit = F.col("size") * F.lit(float(most_repeats))
    rows = sources.withColumn("at", limit / F.col("weight"))
    before = Window.orderBy("at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("level", left / weight_left)
    # The first source that its share does not bring to its limit has the level of all that follow.
    first = F.min(F.when(F.col("level") <= F.col("at"), F.struct("at", (-F.col("level")).alias("below")))).over(everything)
    share = F.least(F.coalesce(-first["below"], F.col("at")) * F.col("weight"), limit)
    return rows.withColumn("target", share).drop("at", "level")


def _draw(seed: Column | int) -> Column:
    """A number from 0 up to 1 that the id and the seed decide."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    return F.shiftrightunsigned(F.xxhash64("id", seed), 11) / F.lit(float(1 << 53))


def repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weigh=cyclic_weights, most_repeats: float = MOST_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """``docs`` as ``row`` (a struct of all columns) with id, size, source, source_size, target and ``copies``.

    A source without words has target and copies 0. Rows repeated under one id are drawn alike. One
    source may hold most rows: sources are added up before the shuffle and joined back as a small table.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    narrow = rows.select("id", "source", "size")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("size"))
    plan = targets(weigh(sizes), most_repeats).withColumnRenamed("size", "source_size")
    plan = plan.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    plan = plan.withColumn("whole", F.floor(F.col("rate") + 1e-9)).withColumn("rest", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
    plan = plan.select(F.col("source").alias("of"), "source_size", "target", "whole", "rest")
    own = F.col("source").eqNullSafe(F.col("of"))
    # The words that each seed would add, all in one pass.
    words = [F.sum(F.when(_draw(s) < F.col("rest"), F.col("size")).otherwise(0)).alias(f"w{s}") for s in range(seeds)]
    drawn = narrow.join(plan, own).groupBy(*plan.columns).agg(*words)
    missed = [F.struct(F.abs(F.col("whole") * F.col("source_size") + F.col(f"w{s}") - F.col("target")).alias("by"), F.lit(s).alias("seed"))
              for s in range(seeds)]
    plan = drawn.select(*plan.columns, F.array_min(F.array(*missed))["seed"].alias("seed"))
    copies = F.col("whole") + (_draw(F.col("seed")) < F.col("rest")).cast("long")
    return rows.join(plan, own).select("row", "id", "size", "source", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows, all columns unchanged, each as often as the mix takes it."""
    taken = repetitions(docs, **options).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its size in words, its source's size and target, and the words that the mix takes of it."""
    found = repetitions(read_table(spark, base_dir, "documents", ["doc_id", "text", "source"]))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
