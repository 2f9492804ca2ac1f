"""Near-duplicates by SimHash, found with tables of distances to reference fingerprints.

A text's fingerprint has 64 bits; each is 1 if it is set in over half the hashes of the text's
word shingles. Texts are linked when their fingerprints differ in at most three bits.

By the triangle inequality, two fingerprints that differ in d bits have distances to any third one
that differ by at most d. So the distances to a fixed set of reference fingerprints are computed
once per fingerprint, and a pair whose distances to any of them differ by more than three bits is
discarded without a look at the pair itself; survivors are verified bit by bit.

Such tables alone would still meet every pair. Rows therefore meet only in cells: cut into five
parts, two fingerprints at most three bits apart agree in two of them. Each fingerprint goes to ten
cells, one for each two parts (25 or 26 bits), and no link is lost. Most cells hold one fingerprint
only; these are counted and go no further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.blocks import Forest, in_blocks, sweep, whole_blocks
from vitrine.llm.components import components
from vitrine.llm.exact_dedup import normalised
from vitrine.llm.rows import pick_rows
from vitrine.plans.indexing import checkpointed
from vitrine.session import prepare
from vitrine.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
BLANKS = " \t\n\x0b\x0c\r"
REFERENCES = np.random.default_rng(64).integers(0, 1 << 64, 24, dtype=np.uint64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (a long) of each document; rows repeated with id and text count once.

    Words are separated by ASCII white space, A-Z lower-cased. A text with fewer words than a
    shingle is one shingle; one without words, or null, has fingerprint zero. All shingles of the
    whole text count, in as many rows as there are shingles, which are summed up before the shuffle.
    """
    text = F.btrim(normalised(F.col(text_col)), F.lit(BLANKS))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("t"), F.split(text, f"[{BLANKS}]+").alias("words"))
    last = F.greatest(F.size("words") - shingle_words, F.lit(0))
    each = words.select("id", "t", "words", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    shingle = F.array_join(F.slice("words", F.col("i") + 1, shingle_words), " ")
    each = each.select("id", "t", F.when(F.col("words")[0] != "", F.xxhash64(shingle)).alias("h"))
    # One sum counts two bits: bit i in its lower half and bit i + 32 in its upper half.
    pair = F.lit((1 << 32) + 1)
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(pair)).alias(f"s{i}") for i in range(32)]
    counted = each.groupBy("id", "t").agg(F.count("h").alias("n"), *sums)
    low, high = (lambda i: F.col(f"s{i}").bitwiseAND(F.lit((1 << 32) - 1))), (lambda i: F.shiftrightunsigned(f"s{i}", 32))
    bits = [F.when((low(i) if i < 32 else high(i - 32)) * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), i))
            .otherwise(F.lit(0).cast("long")) for i in range(64)]
    return counted.select("id", reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def cell_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks such that fingerprints at most ``max_bits`` apart agree under one of them.

    Of ``max_bits`` + 2 parts, differing bits leave two untouched, so each mask takes two parts.
    """
    parts = [sum(1 << int(b) for b in part) for part in np.array_split(np.arange(64), max_bits + 2)]
    masks = [a | b for a, b in combinations(parts, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the ids of distinct ``fingerprint``s that join all that are close.

    Each link is a verified pair. Of a dense group, only as many links are returned as connect it.
    """
    cells = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(cell_masks(max_bits))])
    first = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(REFERENCES[0].astype(np.int64)))))
    rows = classes.select("id", "fingerprint", F.explode(cells).alias("cell"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            ids, prints = table["id"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            distances = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
            forest, found = Forest(len(ids)), []
            for i, j in sweep(table["block"].to_numpy(), distances[:, 0], max_bits):
                new = forest.apart(i, j)
                i, j = i[new], j[new]
                near = np.abs(distances[i] - distances[j]).max(axis=1, initial=0) <= max_bits
                i, j = i[near], j[near]
                near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
                i, j = i[near], j[near]
                forest.link(i, j)
                found.append((ids[i], ids[j]))
            a, b = (np.concatenate([x[k] for x in found]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return in_blocks(rows, "fingerprint", first, sparse=True).mapInArrow(compared, "a long, b long")


def near_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                 max_bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` (smallest id reachable over links) of each document.

    An id that two texts share has a row for each. Rows with a null id are linked with nothing and
    have a null component. Documents with one fingerprint are one class, searched once however many
    there are.
    """
    prepare(docs.sparkSession)
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    classes = checkpointed(prints.dropna().groupBy("fingerprint").agg(F.min(F.col("id").cast("long")).alias("id")))
    linked = components(close_links(classes, max_bits))
    reached = classes.join(linked, classes["id"] == linked["node"], "left")
    reached = reached.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    out = prints.join(reached, "fingerprint", "left")
    return out.select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """The rows, all columns unchanged, without near-duplicates: of each group the smallest id stays.

    Of rows without an id, one stays for each id and text hash, as they belong to no group.
    """
    found = near_classes(docs, id_col, text_col, shingle_words, max_bits)
    stays = found.filter(F.col("id").isNull() | (F.col("id") == F.col("component_id"))).select("id")
    return pick_rows(docs, [F.col(id_col)], stays, each=F.when(F.col(id_col).isNull(), F.xxhash64(text_col)))


def simhash_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and the smallest doc_id of its near-duplicates."""
    found = near_classes(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
