"""Byte-pair encoding with word ends, and decoding.

A word starts as a doubly linked list of symbols. A priority queue holds every adjacent pair that
can merge, by rank and then place. The best pair is taken and merged, its neighbours' new pairs
join the queue, and entries whose symbols have changed meanwhile are skipped: a word of n symbols
takes n log n steps, however long it is. Decoding puts the vocabulary's strings after each other.

The vocabulary file is in the JSON format of the public ``tokenizers`` library, for a model with an
end-of-word suffix. Encoding equals that library's without special tokens added.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 500_000
#: Words longer than this are encoded anew each time, so that the cache stays small.
CACHED_LENGTH = 64


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary: itself where it is visible, else from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class WordBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        letters = _byte_letters()
        self.inner = [vocab[letters[b]] for b in range(256)]
        self.last = [vocab[letters[b] + end] for b in range(256)]
        # merges[rank] is (left, right, merged); ranks finds the rank by left and right in one number.
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.size = max(vocab.values()) + 1
        self.ranks = {a * self.size + b: rank for rank, (a, b, _) in reversed(list(enumerate(self.merges)))}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (vocab | self.added).items()}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self._known: dict[str, array] = {}

    def merged(self, word: str) -> array:
        """The ids of one word."""
        *head, tail = word.encode("utf-8")
        symbols = [self.inner[b] for b in head]
        symbols.append(self.last[tail])
        n, size, ranks = len(symbols), self.size, self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is rank * n + place, so the queue gives the lowest rank first, and of one rank the leftmost.
        queue = [rank * n + i for i, (a, b) in enumerate(pairwise(symbols)) if (rank := ranks.get(a * size + b)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            left, right, both = self.merges[rank]
            j = after[i]
            if j == n or symbols[i] != left or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = both, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get(both * size + symbols[k])) is not None:
                    heapq.heappush(queue, rank * n + i)
            if (h := before[i]) >= 0 and (rank := ranks.get(symbols[h] * size + both)) is not None:
                heapq.heappush(queue, rank * n + h)
        return array("I", [s for s in symbols if s >= 0])

    def _word(self, word: str) -> array:
        found = self._known.get(word)
        if found is None:
            found = self.merged(word)
            if len(word) <= CACHED_LENGTH:
                if len(self._known) >= CACHED_WORDS:
                    self._known.clear()
                self._known[word] = found
        return found

    def _plain(self, text: str, out: array) -> None:
        text = unicodedata.normalize("NFC", text)
        # Letter by letter, so without the special form of a final sigma.
        for word in self.words.findall(text.replace("Σ", "σ").lower()):
            out.extend(self._word(word))

    def encode(self, text: str | None) -> array:
        """The ids of a whole text; special tokens that stand in it get their own ids."""
        out, at = array("I"), 0
        text = text or ""
        for found in self.special.finditer(text):
            self._plain(text[at:found.start()], out)
            out.append(self.added[found[0]])
            at = found.end()
        self._plain(text[at:] if at else text, out)
        return out

    def decode(self, ids) -> str:
        """The tokens' strings, with blanks between them, as a vocabulary without a decoder asks."""
        return " ".join([self.strings[i] for i in ids if i in self.strings])


@cache
def bpe(definition: str) -> WordBpe:
    """One encoder for each Python worker, whose memory of words all its batches share."""
    return WordBpe(definition)


#: Rows encoded at a time.
ROWS = 256


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``ids`` (the token ids) and ``decoded`` of every whole text; a null text is an empty one.

    Each row of ``docs`` gives one, also where rows or ids repeat.
    ``definition`` is the content of the vocabulary file. It travels to the tasks with the code, so
    executors need no copy of the file.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = [coder.encode(text) for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                flat = np.frombuffer(b"".join(found), dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                decoded = pa.array([coder.decode(x) for x in found], pa.string())
                yield pa.RecordBatch.from_arrays([part["id"], ids, decoded], names=["id", "ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encoded, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")


@F.arrow_udf(T.StringType())
def sha256_of_ids(ids: pa.Array) -> pa.Array:
    """Digest of each list of ids as little-endian unsigned 32-bit integers."""
    flat, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum([0, *ids.value_lengths().to_pylist()])
    return pa.array([hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in pairwise(ends)], pa.string())


def vocabulary(folder: str | None = None) -> str:
    """Content of the vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encoded_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and of its decoded text."""
    found = encode_texts(docs, definition)
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        sha256_of_ids("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded: doc_id, n_tokens and digests of the ids and the decoded text."""
    return encoded_digests(read_table(spark, base_dir, "documents", ["doc_id", "text"]), vocabulary())
