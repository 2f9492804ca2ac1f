"""Exact deduplication with keyed streaming state.

Arriving rows are reduced to a digest of their normalised text, their id and the place where the text
lies: its file and row. A stream folds them into state that holds, per digest, the largest id, the place
of its text and the number of rows. The state lies in RocksDB on disk and never expires, so that a copy is
found however late it comes. Rows whose digest is shared are hits: their texts are fetched from their places
and compared in full with the text of the row that stays, so a collision of digests never drops a text.

Only built-in operators run on the executors. Digests, not texts, enter the stream; a digest held
by a large share of all rows is counted before the shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.rows import pick_rows
from vitrine.plans.indexing import checkpointed
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import read_table
from vitrine.streaming.sinks import batch_writer, read_latest, use_rocksdb_state


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def in_file(docs: DataFrame) -> Column:
    """The place of each row of a table that was just read from files."""
    at = docs.metadataColumn("_metadata")
    return F.struct(at["file_path"].alias("file"), at["row_index"].alias("row"))


def fold_arrivals(spark: SparkSession, arrivals_dir: str, state_dir: str, classes_dir: str) -> DataFrame:
    """Fold all rows of ``arrivals_dir`` that the state has not seen yet; return every class so far.

    Called again with the same folders after more files arrived, it reads only those. A class has
    the digest, the largest id (``keep``) and the number of rows.
    """
    use_rocksdb_state(spark)
    # Otherwise each partition of the state reserves megabytes of disk, however little it holds.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    schema = spark.read.parquet(arrivals_dir).schema
    seen = spark.readStream.schema(schema).parquet(arrivals_dir)
    classes = seen.groupBy("digest").agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("n"))
    query = (classes.writeStream.outputMode("update").foreachBatch(batch_writer(classes_dir))
             .option("checkpointLocation", state_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest(spark, classes_dir, ["digest"], classes.schema)


def exact_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256,
                  place: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: id, digest, keep_id, group_size and kept.

    Texts are equal when identical after A-Z are lower-cased, null being empty. The row with the
    largest id stays; of rows repeated under that id, one. A null id is smaller than any other.
    ``place`` tells where each row lies (see ``in_file``); without it, the texts are saved first.
    """
    spark = prepare(docs.sparkSession)
    work = new_work_dir(spark, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), (F.lit(None) if place is None else place).alias("place"))
    if place is None:
        texts.drop("place").write.parquet(f"{work}/texts")
        saved = spark.read.schema(texts.drop("place").schema).parquet(f"{work}/texts")
        texts = saved.withColumn("place", in_file(saved))
    texts.select("id", "place", digest(normalised(F.col("text"))).alias("digest")).write.parquet(f"{work}/arrivals")
    rows = spark.read.parquet(f"{work}/arrivals")
    classes = fold_arrivals(spark, f"{work}/arrivals", f"{work}/state", f"{work}/classes")
    # Saved, so that joins with it can split a digest that many rows share.
    shared = checkpointed(classes.filter("n > 1").select("digest", "keep"))

    # Hits: compare each text with the one that stays; keep a text only where it differs. Places are
    # unique, so fetching the texts by them spreads the copies of one text over all tasks.
    found = rows.join(shared, "digest").withColumnRenamed("place", "at")
    hits = texts.select("place", normalised(F.col("text")).alias("text")).join(found, F.col("place") == F.col("at")).drop("at")
    hits.write.parquet(f"{work}/hits")
    hits = spark.read.parquet(f"{work}/hits")
    stays = checkpointed(hits.filter(F.col("place") == F.col("keep.place")).select("digest", F.col("text").alias("stays")))
    compared = hits.select("id", "digest", "text").join(stays, "digest", "left")
    other = F.when(~F.col("text").eqNullSafe(F.col("stays")), F.col("text"))
    compared = checkpointed(compared.select("id", "digest", other.alias("other")))
    same = F.struct("digest", "other")
    groups = compared.groupBy(same.alias("same")).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = checkpointed(groups)
    found = compared.withColumn("same", same).join(groups, "same").select("id", "digest", "keep_id", "group_size")
    single = classes.filter("n = 1").select(F.col("keep.id").alias("id"), "digest", F.col("keep.id").alias("keep_id"),
                                            F.lit(1).cast("long").alias("group_size"))
    # Only rows repeated under one id meet in this window; dealt by id, copies of one text spread out.
    again = F.row_number().over(Window.partitionBy("id", "digest", "keep_id").orderBy("id"))
    return single.unionByName(found.repartition("id").withColumn("again", again), allowMissingColumns=True).select(
        "id", "digest", "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.coalesce("again", F.lit(1)) == 1)).alias("kept"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", place: Column | None = None) -> DataFrame:
    """The rows, all columns unchanged, of which none has the text of another: the largest id stays."""
    kept = exact_classes(docs, id_col, text_col, place=place).filter("kept").select("id", "digest")
    return pick_rows(docs, [F.col(id_col), sha256(normalised(F.col(text_col)))], kept)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the doc_id that stays for its text, the number of such rows and whether it is the one."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    found = exact_classes(docs, place=in_file(docs))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
