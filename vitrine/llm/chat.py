"""Chat formatting: turns of conversations assembled column by column into one text buffer.

The lengths of all segments of a batch (a header for the role, the text, a footer) are added up to
offsets, and numpy copies headers and texts to their places in one preallocated buffer, which
becomes an Arrow string column without another copy.

A turn reads ``<s>role`` and a line break, then the text, then ``</s>``; texts that are not the
assistant's stand between ``[INST]`` and ``[/INST]``. Where a text holds such a control string
itself, a backslash goes behind its bracket, and one more if there are some already, so that the
format can be read back exactly.

Turns are dealt by ranges of (conversation, turn), so a very long conversation spreads over many
tasks. It comes back in several pieces, whose texts put together are the formatted conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
#: Control strings, with any backslashes that escape them.
_CONTROL = r"([<\[])(\\*(?:/?s>|/?INST\]))"
_ESCAPED = re.compile(r"([<\[])\\(\\*(?:/?s>|/?INST\]))")
#: Bytes of text in a piece, unless one turn alone has more.
PIECE_BYTES = 1 << 22
#: Longer texts are copied one by one, as their indices would take more memory than they do.
LONG_TEXT = 1 << 16


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), _CONTROL, r"\1\\\2")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _frame(role: str) -> tuple[bytes, bytes]:
    """Header and footer of a role's turns. A line break in a role is written as \\n."""
    name = escaped(pa.array([role.replace("\\", "\\\\").replace("\n", "\\n")]))[0].as_py()
    inner = ("", "") if role == ASSISTANT else ("[INST] ", " [/INST]")
    return f"<s>{name}\n{inner[0]}".encode(), f"{inner[1]}</s>".encode()


def _scatter(out: np.ndarray, to: np.ndarray, source: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> None:
    """Copy ``sizes`` bytes from ``at`` in the source to ``to`` in the output, for all segments at once."""
    for k in np.flatnonzero(sizes > LONG_TEXT):
        out[to[k]:to[k] + sizes[k]] = source[at[k]:at[k] + sizes[k]]
    short = sizes <= LONG_TEXT
    to, at, sizes = to[short], at[short], sizes[short]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(to, sizes) + within] = source[np.repeat(at, sizes) + within]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The buffer of all formatted turns, where each turn starts (and the last ends), and each text's start and end."""
    coded = pc.fill_null(roles, "").dictionary_encode()
    frames = [_frame(role) for role in coded.dictionary.to_pylist()]
    kind = coded.indices.to_numpy()
    edges = np.frombuffer(b"".join(part for frame in frames for part in frame), dtype=np.uint8)
    widths = np.array([[len(a), len(b)] for a, b in frames]).reshape(-1, 2)
    places = (np.cumsum(widths) - widths.ravel()).reshape(-1, 2)

    texts = escaped(texts.cast(pa.large_string()))
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    sizes, source = np.diff(at), np.frombuffer(data or b"", dtype=np.uint8)

    ends = np.cumsum(widths[kind].sum(axis=1) + sizes)
    starts = np.concatenate([[0], ends])
    begin = starts[:-1] + widths[kind, 0]
    out = np.empty(starts[-1], dtype=np.uint8)
    _scatter(out, starts[:-1], edges, places[kind, 0], widths[kind, 0])
    _scatter(out, begin, source, at[:-1], sizes)
    _scatter(out, begin + sizes, edges, places[kind, 1], widths[kind, 1])
    return out, starts, begin, begin + sizes


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about PIECE_BYTES of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(size):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + PIECE_BYTES, side="right")))
        yield at, end
        at = end


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = TaskContext.get().partitionId() << 33
    for batch in batches:
        for at, end in _groups(batch["text"]):
            part = batch.slice(at, end - at)
            out, starts, begin, close = assemble(part["role"], part["text"])
            ids = part["id"]
            # A piece begins where the conversation changes.
            runs = pc.run_end_encode(ids).run_ends.to_numpy()
            cuts = np.concatenate([[0], runs]).astype(np.int64)
            text = pa.LargeStringArray.from_buffers(len(runs), pa.py_buffer(starts[cuts].astype(np.int64)), pa.py_buffer(out))
            learn = np.flatnonzero(pc.fill_null(pc.equal(part["role"], ASSISTANT), False).to_numpy(zero_copy_only=False))
            origin = starts[cuts[np.searchsorted(cuts, learn, side="right") - 1]]
            spans = pa.StructArray.from_arrays([pa.array(begin[learn] - origin), pa.array(close[learn] - origin)], ["start", "end"])
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(learn, cuts).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(cuts[:-1])), pa.array(piece + np.arange(len(runs))), pa.array(np.diff(cuts)), text.cast(pa.string()), spans],
                names=["id", "piece", "n_turns", "text", "loss"])
            piece += len(runs)


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Formatted conversations in pieces: id, piece, n_turns, text and loss.

    The pieces of a conversation, in order of ``piece``, make up its text. ``loss`` lists the byte ranges
    of a piece that a model learns to write: the texts of the assistant. Rows go by turn, null first,
    and of one turn by role and text. Null roles and texts are empty ones; rows with a null id are
    one conversation.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    order = ["id", "turn", "role", "text"]
    dealt = rows.repartitionByRange("id", "turn", "role").sortWithinPartitions(*order).select("id", "role", "text")
    kind = rows.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(_formatted, f"id {kind}, piece long, n_turns long, text string, loss array<struct<start: long, end: long>>")


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    for turn in text.split("</s>")[:-1]:
        role, _, body = turn.removeprefix("<s>").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
        if role != ASSISTANT:
            body = body.removeprefix("[INST] ").removesuffix(" [/INST]")
        yield role, unescaped(body)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted pieces back; only running digests of the current conversation are held."""
    now: dict | None = None

    def closed() -> dict:
        return now | {"turns_sha256": now["turns_sha256"].hexdigest(), "loss_sha256": now["loss_sha256"].hexdigest()}

    schema = None
    for batch in batches:
        done = []
        schema = schema or pa.schema([("conv_id", batch.schema.field("id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for conv, text, spans in zip(*(batch[c].to_pylist() for c in ("id", "text", "loss")), strict=True):
            if now is None or conv != now["conv_id"]:
                if now is not None:
                    done.append(closed())
                now = {"conv_id": conv, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                       "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
            for role, said in read_turns(text):
                now["turns_sha256"].update(f"{role}\n{said}\n".encode())
                now["n_turns"] += 1
            raw = text.encode()
            for span in spans:
                learnt = unescaped(raw[span["start"]:span["end"]].decode())
                now["loss_sha256"].update(learnt.encode())
                now["loss_chars"] += len(learnt)
            now["formatted_chars"] += len(text)
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if now is not None:
        yield pa.RecordBatch.from_pylist([closed()], schema=schema)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns and their digest, and the same of all learnt text.

    A digest needs its text in order, so one task reads a conversation, piece by piece.
    """
    pieces = format_chats(turns).select("id", "piece", "text", "loss")
    kind = pieces.schema["id"].dataType.simpleString()
    return pieces.repartition("id").sortWithinPartitions("id", "piece").mapInArrow(
        _digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
