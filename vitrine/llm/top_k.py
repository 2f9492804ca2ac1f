"""Exact search for the highest inner products, with a table of distances to pivots.

The inner product of two vectors follows from their lengths and their distance, and the triangle
inequality bounds that distance from below: it is at least the difference of the two vectors' distances to
any third one. So the distances of all vectors to a fixed set of pivots are computed once and saved. For a
query, the greatest of these differences gives each candidate a bound on its score without a look at the
candidate. Candidates are scored in the order of their bounds, until no bound is left that reaches the
lowest score found.

Vectors lie in the cell of their nearest pivot. A query is first compared with its own cell. The score of
its last result there tells which other cells it still has to see.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.scoring import meet, usable_vectors, whole
from vitrine.plans.indexing import checkpointed
from vitrine.session import prepare
from vitrine.sources.tables import read_table

PIVOTS = 32
#: Rows that the pivots are chosen from. Pivots only decide how much work a search takes, never its result.
PIVOT_SAMPLE = 1024
#: What rounding the distances to single precision may take from a bound, as a share of the squared lengths.
SLACK = 1e-5
FOUND = "query_id long, id long, score long"


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _numbers(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def choose_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """The zero vector, which makes lengths count, and vectors that each lie far from those before."""
    pivots = np.zeros((1, sample.shape[1]))
    while len(pivots) < n and len(sample):
        far = _distances(sample, pivots).min(axis=1)
        if not far.max() > 0:
            break
        pivots = np.vstack([pivots, sample[far.argmax()]])
    return pivots


def best_of_block(query: np.ndarray, spots: np.ndarray, least: float, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows that score at least ``least``; ties go to the smaller id.

    ``spots`` and ``table`` hold the distances of the query and of the rows to each pivot; the first pivot is
    the zero vector, so its distances are the lengths.
    """
    apart = np.abs(table - spots[:, None]).max(axis=0)
    squares = table[0] ** 2 + spots[0] ** 2
    bound = (squares - apart ** 2) / 2 + SLACK * squares + SLACK
    found, scores = np.empty(0, dtype=np.int64), np.empty(0)

    def score(rows: np.ndarray) -> None:
        nonlocal found, scores, least
        # Picking many rows out takes longer than scoring all of them where they lie.
        new = vectors[rows] @ query if len(rows) < len(vectors) / 16 else (vectors @ query)[rows]
        reached = new >= least
        found, scores = np.append(found, ids[rows[reached]]), np.append(scores, new[reached])
        keep = np.lexsort((found, -scores))[:k]
        found, scores = found[keep], scores[keep]
        if len(scores) == k:
            least = max(least, scores[-1])

    first = np.argpartition(-bound, 4 * k)[:4 * k] if len(bound) > 4 * k else np.arange(len(bound))
    score(first)
    bound[first] = np.nan  # reaches nothing any more
    left, step = np.flatnonzero(bound >= least), 8 * k
    if len(left) < len(vectors) / 4:
        left = left[np.argsort(-bound[left])]
    else:  # the bounds tell too little apart to go by their order
        step = len(left)
    for at in range(0, len(left), max(step, 1)):
        if bound[left[at]] < least:
            break
        score(left[at:at + step])
    return found[scores >= least], scores[scores >= least]


def top_products(rows: DataFrame, is_query, k: int, scale: int) -> DataFrame:
    """The ``k`` rows with the highest scores for each query: query_id, rank (from 1), id and score.

    ``rows`` has ``id`` and ``vector``; the column ``is_query`` marks the queries. Components are turned
    into floor(scale * component), and the score is the inner product of these whole numbers. Ties go to
    the smaller id, and a query is no result of its own. A query gets fewer results if there are no more rows.
    Vectors of different lengths compare as if the shorter one went on with zeros. Which vectors take no part,
    and what repeated ids give, says ``scoring.usable_vectors``.
    """
    prepare(rows.sparkSession)
    rows, size = usable_vectors(rows.select("id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query")), scale)
    rows = checkpointed(rows)
    sample = rows.orderBy(F.xxhash64("vector"), "id").limit(PIVOT_SAMPLE).select("vector").toArrow()
    pivots = choose_pivots(whole(sample["vector"], size, scale))

    kind = rows.schema["vector"].dataType.simpleString()

    def measured(batches):
        for batch in batches:
            spots = _distances(whole(batch["vector"], size, scale), pivots)
            # The zero vector has no cell, unless there is no other pivot.
            cell = spots[:, 1:].argmin(axis=1) if len(pivots) > 1 else np.zeros(len(spots), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(spots), pa.list_(pa.float64())), pa.array(cell)],
                                             names=[*batch.schema.names, "spots", "cell"])

    table = checkpointed(rows.mapInArrow(measured, f"id long, vector {kind}, is_query boolean, spots array<double>, cell long"))

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        own, ids = queries["id"].to_numpy(), others["id"].to_numpy()
        wanted, vectors = whole(queries["vector"], size, scale), whole(others["vector"], size, scale)
        spots, near = (_numbers(t["spots"].combine_chunks(), len(pivots)) for t in (queries, others))
        spots, near = spots.astype(np.float32), np.ascontiguousarray(near.T, dtype=np.float32)
        out = [[np.empty(0)] for _ in range(3)]
        for i, least in enumerate(queries["least"].to_numpy()):
            # The query itself may be one of the rows, hence one more.
            found, scores = best_of_block(wanted[i], spots[i], least, ids, vectors, near, k + 1)
            other = found != own[i]
            for column, values in zip(out, (np.full(other.sum(), own[i]), found[other], scores[other]), strict=True):
                column.append(values)
        return pa.table([np.concatenate(c).astype(np.int64) for c in out], names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    queries = table.filter("is_query").drop("is_query")
    others = table.drop("is_query")
    at_home = checkpointed(meet(queries.withColumn("least", F.lit(float("-inf"))), others, compare, FOUND)
                           .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))

    # How near and how far from each pivot a cell's vectors lie: one row for each of at most PIVOTS cells.
    spans = [f(F.col("spots")[p]) for f in (F.min, F.max) for p in range(len(pivots))]
    cells = table.groupBy("cell").agg(F.array(*spans).alias("span")).collect()
    spans, names = np.array([c["span"] for c in cells]).reshape(len(cells), 2, len(pivots)), np.array([c["cell"] for c in cells], dtype=np.int64)

    def sent(batches):
        for batch in batches:
            spots, least = _numbers(batch["spots"], len(pivots)), batch["least"].to_numpy()
            gap = np.maximum(spans[None, :, 0] - spots[:, None], spots[:, None] - spans[None, :, 1]).max(axis=2).clip(0)
            squares = spots[:, :1] ** 2 + spans[None, :, 1, 0] ** 2
            bound = (squares - gap ** 2) / 2 + SLACK * squares + SLACK
            query, cell = np.nonzero((bound >= least[:, None]) & (names != batch["cell"].to_numpy()[:, None]))
            out = batch.take(pa.array(query))
            yield out.set_column(out.schema.get_field_index("cell"), "cell", pa.array(names[cell]))

    last = at_home.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("reached"))
    asked = queries.join(last, "id", "left").select(*queries.columns, F.coalesce("reached", F.lit(float("-inf"))).alias("least"))
    away = checkpointed(asked.mapInArrow(sent, asked.schema))
    found = at_home.drop("rank").unionByName(meet(away, others, compare, FOUND))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings that score highest for every twentieth one (vec_id divisible by 20)."""
    rows = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    rows = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_products(rows, F.col("id") % 20 == 0, k=20, scale=64).withColumnRenamed("id", "vec_id")
