"""One name per maker: brand names without legal forms, trade marks and notes on renaming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.text import null_if_empty, strip_ws
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import write_table
from vitrine.sources.variants import read_variants

#: Ends of company names that say how a company is set up, not who it is.
LEGAL_FORMS = ["ab", "ag", "bv", "co", "company", "corp", "corporation", "gmbh", "inc", "incorporated", "kg", "limited", "llc", "llp", "ltd",
               "plc", "pty", "sa", "sas", "spa", "srl"]
#: What is left out of a name, in this order: marks, notes in brackets, notes on other names, legal forms at the end.
_LEFT_OUT = [r"[®™©℠]|\((?:r|tm|c)\)", r"\([^)]*\)|\[[^\]]*\]", r"\s*[,;/–-]?\s*\b(?:formerly|previously|now|a division of|part of|by)\b.*$",
             rf"(?:[\s,.&]+(?:{'|'.join(''.join(f'{c}[.]?' for c in form) for form in LEGAL_FORMS)}))+\s*$"]


def maker_name(brand: Column) -> Column:
    """The brand as shown, without what ``_LEFT_OUT`` names; the brand itself where nothing would be left."""
    bare = reduce(lambda text, pattern: F.regexp_replace(text, f"(?i){pattern}", ""), _LEFT_OUT, brand)
    return F.coalesce(null_if_empty(strip_ws(F.regexp_replace(bare, r"(?U)\s+", " "))), null_if_empty(strip_ws(brand)))


def one_name_per_maker(df: DataFrame, trade_words: tuple[str, ...] = ("dental",)) -> DataFrame:
    """Add ``maker``, the name that most variants of the same maker carry; ties go to the first in code point order.

    Names are of one maker if they have the same letters and digits in any case. A name that ends in a trade
    word belongs to the maker without it, if the table knows that one ("Acme Dental" and "Acme"). A missing or
    empty brand has no maker. Brands are counted first, so a frequent one is no burden on a single task.
    """
    names = df.groupBy("brand").agg(F.count("*").alias("n")).withColumn("name", maker_name(F.col("brand"))).filter("name is not null")
    key = F.lower(F.regexp_replace("name", r"[^\p{L}\p{N}]", ""))
    names = names.withColumn("key", F.when(key == "", F.col("name")).otherwise(key))
    short = F.regexp_replace("key", rf"(?<=.)(?:{'|'.join(trade_words)})$", "")
    known = names.select(F.col("key").alias("short"), F.lit(True).alias("known")).distinct()
    names = names.withColumn("short", short).join(known, "short", "left").withColumn("key", F.when(F.col("known"), F.col("short")).otherwise(F.col("key")))
    spellings = names.groupBy("key", "name").agg(F.sum("n").alias("n"))
    first = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("n"), "name"))
    chosen = spellings.withColumn("nth", first).filter("nth = 1").select("key", F.col("name").alias("maker"))
    makers = names.join(chosen, "key").select("brand", "maker")
    return df.join(makers, "brand", "left")


def normalize_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the variant table with one brand name per maker, and return each variant's old and new brand."""
    prepare(spark)
    table = write_table(one_name_per_maker(read_variants(spark, base_dir)), f"{new_work_dir(spark, 'brands')}/variants")
    return table.select("variant_id", "brand", "maker")
