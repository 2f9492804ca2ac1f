"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term. A factorization machine also learns a small
vector per term, whose dot products weigh every pair of terms of a text, so that an insult
next to a mention of a group can count for more than the two on their own.

Terms are the words of the whole text and their beginnings (which catch inflected and compounded
forms), hashed into a fixed number of buckets. The model is fitted once on a bounded sample of
labelled texts; scoring runs over all rows in Arrow batches where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import read_table

BITS = 18
BUCKETS = 1 << BITS
#: Besides each whole word, so many first characters of it are terms.
BEGINNINGS = (3, 4, 5, 6)
#: Bytes of text that are looked at together; bounds the memory of a task whatever the texts' lengths.
WINDOW = 1 << 21
#: Labelled texts that a model is fitted on, at most.
SAMPLE_ROWS = 8000
#: Texts that score at least this are taken for toxic.
REJECT = 0.5
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[128:] = True
#: Weights of the bytes of a window, and what undoes them, in arithmetic modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_WEIGHTS, _UNDONE = (np.cumprod(np.append(np.uint64(1), np.full(WINDOW - 1, b, dtype=np.uint64)), dtype=np.uint64)
                     for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _windows(letter: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of at most WINDOW bytes that end behind a word or a text where one ends at all."""
    at = 0
    while at < len(letter):
        end = min(at + WINDOW, len(letter))
        if end < len(letter):
            gaps = np.flatnonzero(~letter[at:end])
            behind = max(at + int(gaps[-1]) + 1 if len(gaps) else at, int(bounds[np.searchsorted(bounds, end, side="right") - 1]))
            end = behind if behind > at else end
        yield at, end
        at = end


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, bucket) pairs of the texts, sorted; nulls and wordless texts have none.

    ``wanted`` marks the buckets to keep.
    """
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    found = []
    for at, end in _windows(letter := _LETTER[raw], bounds):
        inside, part = letter[at:end], raw[at:end]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)] - at
        first[edges] = inside[edges]  # a word never runs on into the next text
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        rows = np.searchsorted(bounds, starts + at, side="right") - 1
        # Sums of weighted bytes up to each place give the hash of any piece by one subtraction.
        sums = np.append(np.uint64(0), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _WEIGHTS[:len(part)], dtype=np.uint64))
        characters = np.append(np.flatnonzero((part & 0xC0) != 0x80), len(part))
        nth = np.searchsorted(characters, starts)
        for stops in (ends, *(characters[np.minimum(nth + k, len(characters) - 1)] for k in BEGINNINGS)):
            some = slice(None) if stops is ends else stops < ends
            value = (sums[stops[some]] - sums[starts[some]]) * _UNDONE[starts[some]]
            bucket = (((value ^ (value >> np.uint64(32))) * np.uint64(_BASE)) >> np.uint64(64 - BITS)).astype(np.int64)
            keep = slice(None) if wanted is None else wanted[bucket]
            found.append(_distinct((rows[some][keep] << BITS) | bucket[keep]))
    pairs = _distinct(np.concatenate(found))
    return pairs >> BITS, pairs & (BUCKETS - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _margins(n: int, rows: np.ndarray, cols: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row the sum of weights and of the factor products of all term pairs; and the summed factors."""
    each = table[cols]
    sums = np.stack([np.bincount(rows, each[:, k], minlength=n) for k in range(table.shape[1])], axis=1)
    squares = np.bincount(rows, (each[:, 1:] ** 2).sum(axis=1), minlength=n)
    return sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums[:, 1:]


@dataclass(frozen=True)
class FactorizationMachine:
    """score = sigmoid(bias + weights of the terms + factor products of all pairs of terms).

    ``place`` gives each bucket its row of ``table``, or -1 for buckets that the model ignores;
    column 0 of ``table`` holds the weights, the others the factors.
    """

    bias: float
    place: np.ndarray
    table: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, buckets = terms(texts, self.place >= 0)
        return _sigmoid(self.bias + _margins(len(texts), rows, self.place[buckets], self.table)[0])


def _telling(n: int, rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray, least: int, clear: float) -> np.ndarray:
    """The buckets in ``least`` texts or more whose presence goes with a label: it is ``clear`` standard
    deviations off what chance would give."""
    seen = np.bincount(buckets, minlength=BUCKETS)
    toxic = np.bincount(buckets, labels[rows], minlength=BUCKETS)
    share = labels.mean()
    z = (toxic - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share) * (1 - seen / n), 1e-9) + 0.25)
    return np.flatnonzero((seen >= least) & (np.abs(z) >= clear))


def fit(n: int, rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray, factors: int = 4, epochs: int = 30,
        rate: float = 0.03, decay: float = 0.02, batch: int = 256, least: int = 3,
        clear: float = 3.0, seed: int = 7) -> FactorizationMachine:
    """Fit on ``n`` texts, given by their sorted (row, bucket) pairs, by Adam on the logistic loss.

    With no labelled text, or with one label only, every text gets the share of that label,
    smoothed by one text of each.
    """
    labels = np.asarray(labels, dtype=np.float64)
    share = (labels.sum() + 1) / (n + 2)
    bias, place = float(np.log(share / (1 - share))), np.full(BUCKETS, -1, dtype=np.int32)
    if len(np.unique(labels)) < 2:
        return FactorizationMachine(bias, place, np.zeros((1, factors + 1)))
    used = _telling(n, rows, buckets, labels, least, clear)
    place[used] = np.arange(len(used))
    rows, cols = rows[(known := place[buckets] >= 0)], place[buckets[known]]
    starts = np.searchsorted(rows, np.arange(n + 1))
    rng = np.random.default_rng(seed)
    table = np.concatenate([np.zeros((len(used), 1)), rng.normal(0, 0.01, (len(used), factors))], axis=1)
    mean, square, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = rng.permutation(n)
        for some in np.array_split(order, max(1, n // batch)):
            own = np.repeat(np.arange(len(some)), sizes := (starts[some + 1] - starts[some]))
            flat = cols[np.arange(len(own)) + np.repeat(starts[some] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)]
            margin, sums = _margins(len(some), own, flat, table)
            error = (_sigmoid(bias + margin) - labels[some]) / len(some)
            slope = decay / n * table
            slope[:, 0] += np.bincount(flat, error[own], minlength=len(used))
            pull = error[own, None] * (sums[own] - table[flat, 1:])
            for k in range(factors):
                slope[:, k + 1] += np.bincount(flat, pull[:, k], minlength=len(used))
            step += 1
            bias -= rate * float(error.sum())
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            table -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(bias, place, table)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit a model on at most ``sample_rows`` labelled rows, picked by the hash of their id.

    Null labels and null ids teach nothing; of several labels for one id the highest counts, and of
    several texts the greatest. The terms are hashed where the texts lie, so the driver gets bucket numbers and never a text.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    picked = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows)  # so few rows may be broadcast
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    texts = texts.groupBy("id").agg(F.max(F.struct("text", "label")).alias("t")).select("id", "t.text", "t.label")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buckets = terms(batch["text"])
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], lists], names=["id", "label", "buckets"])

    kind = texts.schema["id"].dataType.simpleString()
    sample = texts.mapInArrow(hashed, f"id {kind}, label int, buckets array<int>").toArrow()
    sample = sample.sort_by("id")  # the same model whatever the order of the tasks
    buckets = sample["buckets"].combine_chunks()
    sizes = pc.list_value_length(buckets).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(sample.num_rows), sizes.astype(np.int64))
    return fit(sample.num_rows, rows, buckets.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
               np.minimum(sample["label"].to_numpy(), 1))


def score(model: FactorizationMachine, text: Column) -> Column:
    """The model's score of a text column, from 0 to 1; null and empty texts get the score of no term."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return scored(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Marks the fifth of all ids whose labels no model here learns from, so that they can test it."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, base_dir: str) -> FactorizationMachine:
    """The model of the stored ``labels`` and ``documents``, without the held-out ids."""
    return learn(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels").filter(~held_out()))


def without_toxic(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """The rows, all columns unchanged, whose text scores below REJECT."""
    return docs.filter(score(model, F.col(text_col)) < REJECT)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its toxicity: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on)."""
    model = toxicity_model(spark, base_dir)
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    scored = docs.select("doc_id", held_out().alias("held_out"), score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT).cast("int"))
