"""Applying decisions about keys to whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_rows(docs: DataFrame, key: list[Column], kept: DataFrame, each: Column | None = None) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is a row of ``kept``, one for each key (and value of ``each``).

    Null equals null in a key. The columns of ``docs`` come back unchanged, whatever their names:
    they travel as one struct, apart from the columns used here.
    """
    keys = kept.select(F.struct(*[F.col(c).alias(f"k{n}") for n, c in enumerate(kept.columns)]).alias("key"))
    tagged = docs.select(F.struct("*").alias("row"), F.struct(*[k.alias(f"k{n}") for n, k in enumerate(key)]).alias("key"),
                         (F.lit(None) if each is None else each).cast("long").alias("each"))
    nth = F.row_number().over(Window.partitionBy("key", "each").orderBy("key"))
    found = tagged.join(keys, "key", "left_semi").withColumn("nth", nth)
    return found.filter("nth = 1").select("row.*")
