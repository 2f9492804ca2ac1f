"""Hard negatives for training embeddings: rows of another label that score close below a positive.

Both searches, for the positives of an anchor and for its negatives, ask for vectors whose inner product
with the anchor reaches a threshold. Vectors are sorted into buckets by length, so that within a bucket a
threshold on the product is one on the angle. Each bucket keeps a sorted list for every coordinate of its
unit vectors. A vector within a given angle of the anchor has each coordinate in a known range, which is
narrow where the anchor's own coordinate is large. The ranges of the anchor's few largest coordinates are
looked up in the sorted lists; only vectors in all of them are scored. The threshold rises as results are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.scoring import meet, usable_vectors, whole
from vitrine.plans.indexing import checkpointed
from vitrine.session import prepare

#: Length buckets for each doubling of the length.
BUCKETS = 8
#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 5
SLACK = 1e-9


class Bucket:
    """Vectors of similar length with one sorted list per coordinate."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max(initial=0.0)
        # One line per coordinate, so that what a search reads of it lies together.
        self.units = np.ascontiguousarray((vectors / np.where(lengths > 0, lengths, 1)[:, None]).T)
        self.order = np.argsort(self.units, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(self.units, self.order, axis=1)

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray:
        """Rows that may have an inner product of at least ``least`` with the query; none that has is missing."""
        length = np.linalg.norm(query)
        everything = np.arange(len(self.vectors))
        if least <= 0:
            return everything
        cosine = least / (length * self.longest) if length * self.longest > 0 else np.inf
        if cosine > 1 + SLACK:
            return everything[:0]
        angle = np.arccos(min(cosine, 1.0))
        focus = np.argsort(-np.abs(query), kind="stable")[:FOCUS]
        own = np.arccos(np.clip(query[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - SLACK, np.cos(np.maximum(own - angle, 0)) + SLACK
        at = [self.sorted[f].searchsorted(x, "left") for f, x in zip(focus, low, strict=True)]
        end = [self.sorted[f].searchsorted(x, "right") for f, x in zip(focus, high, strict=True)]
        # The other coordinates are looked at for the rows of the shortest range alone. Where even that one is long,
        # picking its rows out takes longer than a look at all rows where they lie.
        shortest = np.subtract(end, at).argmin()
        rows = self.order[focus[shortest], at[shortest]:end[shortest]]
        few = len(rows) < len(everything) / 4
        rows, units = (rows, self.units[focus[:, None], rows]) if few else (everything, self.units[focus])
        return rows[((units >= low[:, None]) & (units <= high[:, None])).all(axis=0)]

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Picking many rows out takes longer than scoring all of them where they lie.
        return self.vectors[rows] @ query if len(rows) < len(self.vectors) / 16 else (self.vectors @ query)[rows]


def best_in_windows(bucket: Bucket, ids: np.ndarray, allowed: np.ndarray, query: np.ndarray, windows: np.ndarray,
                    k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each (low, high) of ``windows`` the ids and scores of the ``k`` best allowed rows that score in between.

    Ties go to the smaller id. Rows in the direction of the anchor's largest coordinate are scored first, since
    what they reach raises the threshold for the others.
    """
    first = int(np.abs(query).argmax()) if len(query) else 0
    likely = (bucket.order[first] if len(query) else np.arange(len(ids)))[::-1 if len(query) and query[first] > 0 else 1][:16 * k]
    lows, highs = windows.T

    def within(rows: np.ndarray, least: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """The best of ``rows`` in each window, without those that score below ``least``."""
        rows = rows[allowed[rows]]
        scores = bucket.scores(rows, query)
        reached = (scores >= least) & (scores <= highs.max())
        found, scores = ids[rows[reached]], scores[reached]
        # All windows are cut from one sorted list.
        best = np.lexsort((found, -scores))
        found, scores = found[best], scores[best]
        starts, ends = np.searchsorted(-scores, -highs, "left"), np.searchsorted(-scores, -lows, "right")
        return [(found[at:end], scores[at:end]) for at, end in zip(starts, np.minimum(ends, starts + k), strict=True)]

    seen = within(likely, lows.min())
    least = min(max(low, scores[-1]) if len(scores) == k else low for low, (_, scores) in zip(lows, seen, strict=True))
    yield from within(bucket.candidates(query, least), least)


def _bucketed(rows: DataFrame, size: int, scale: int) -> DataFrame:
    """Adds the length of each vector as a whole-number vector, and its length bucket."""

    def measured(batches):
        for batch in batches:
            lengths = np.linalg.norm(whole(batch["vector"], size, scale), axis=1)
            bucket = np.floor(np.log2(np.maximum(lengths, 1)) * BUCKETS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths), pa.array(bucket)],
                                             names=[*batch.schema.names, "length", "bucket"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(measured, f"{kinds}, length double, bucket int")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int, negatives: int, lowest: int, highest: int, scale: int) -> DataFrame:
    """Negatives of each anchor and positive: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``rows`` has ``id``, ``vector`` and ``label``; ``is_anchor`` marks the anchors. Components are turned into
    floor(scale * component), and a score is the inner product of these whole numbers. An anchor's positives
    are the ``positives`` highest-scoring other rows of its label. For each of them, the ``negatives``
    highest-scoring rows of other labels are returned whose score is ``lowest`` to ``highest`` percent of the
    positive's. Ties go to the smaller id. A positive that scores below zero has no negatives.

    Rows with a null label take no part. Which vectors take no part, and what repeated ids give, says
    ``scoring.usable_vectors``. Vectors of different lengths compare as if the shorter one went on with zeros.
    """
    prepare(rows.sparkSession)
    rows = rows.select("id", "vector", "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).filter("label is not null")
    rows, size = usable_vectors(rows, scale)
    rows = checkpointed(_bucketed(rows, size, scale))
    # Buckets are few, however many rows there are: BUCKETS for each doubling of the length.
    ends = {r["bucket"]: r["longest"] for r in rows.groupBy("bucket").agg(F.max("length").alias("longest")).collect()}
    buckets = F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(end).alias("longest")) for b, end in ends.items()])
    anchors = rows.filter("is_anchor").select("id", "vector", "label", "length")

    def search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The best ``k`` rows in each of an anchor's ``windows`` (low and high in turn)."""

        def compare(asked: pa.Table, others: pa.Table) -> pa.Table:
            ids, labels, own = others["id"].to_numpy(), others["label"].combine_chunks(), asked["id"].to_numpy()
            codes = pa.concat_arrays([labels, asked["label"].combine_chunks()]).dictionary_encode().indices.to_numpy()
            bucket, queries = Bucket(whole(others["vector"], size, scale)), whole(asked["vector"], size, scale)
            out = [[np.empty(0)] for _ in range(4)]
            for i, windows in enumerate(asked["windows"].to_pylist()):
                allowed = ((codes[:len(ids)] == codes[len(ids) + i]) == same_label) & (ids != own[i])
                found = best_in_windows(bucket, ids, allowed, queries[i], np.reshape(windows, (-1, 2)), k)
                for w, (some, scores) in enumerate(found):
                    for column, values in zip(out, (np.full(len(some), own[i]), np.full(len(some), w), some, scores), strict=True):
                        column.append(values)
            return pa.table([np.concatenate(c).astype(np.int64) for c in out], names=["anchor_id", "window", "id", "score"])

        best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        found = meet(anchors, rows.select("id", "vector", "label", "cell"), compare, "anchor_id long, window long, id long, score long")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    if not ends:
        buckets = F.array().cast("array<struct<bucket:int,longest:double>>")
    each = F.explode(buckets).alias("b")
    asked = anchors.withColumn("windows", F.array(F.lit(float("-inf")), F.lit(float("inf")))).select("*", each)
    by_label = rows.withColumn("cell", F.struct("label", "bucket"))
    found = search(asked.select("id", "vector", "label", "windows", F.struct("label", F.col("b.bucket").alias("bucket")).alias("cell")),
                   by_label, True, positives)
    found = checkpointed(found.filter("score >= 0").select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    # The windows of all positives of an anchor are searched together, in order of the positives' ids.
    low, high = F.col("positive_score") * lowest / 100, F.col("positive_score") * highest / 100
    wanted = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score", low.alias("low"), high.alias("high")))).alias("p"))
    asked = anchors.join(wanted, anchors["id"] == wanted["anchor_id"]).select("id", "vector", "label", "length", "p", each)
    reached = F.col("length") * F.col("b.longest") * (1 + SLACK) >= F.array_min("p.low")
    asked = asked.filter(reached).select("id", "vector", "label", F.flatten(F.transform("p", lambda p: F.array(p["low"], p["high"]))).alias("windows"),
                                         F.col("b.bucket").alias("cell"))
    negative = search(asked, rows.withColumn("cell", F.col("bucket")), False, negatives)
    windows = wanted.select("anchor_id", F.posexplode("p").alias("window", "p"))
    return negative.join(windows, ["anchor_id", "window"]).select(
        "anchor_id", "p.positive_id", "rank", F.col("id").alias("negative_id"), "p.positive_score", F.col("score").alias("negative_score"))
