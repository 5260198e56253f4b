"""Conversations as training text with a loss mask that fits the tokens.

A whole conversation is rendered with control tokens around each turn's role and
text and encoded once, with the character offsets of every token.  The spans of
the assistant's texts are sorted, so a binary search gives the span a token may
lie in.  Control tokens always split the text where they stand, so no token
reaches over the border of a turn.

Control strings inside texts are escaped: a ``<``, any number of backslashes and a ``|`` get one
backslash more, which reading the text back takes away.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END), re.DOTALL)
LEARNED_ROLE = "assistant"
SPAN = "struct<start: int, end: int>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the sorted spans the model learns to write."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token, given by (start, end), lies in one of the sorted spans."""
    if not spans or not len(offsets):
        return np.zeros(len(offsets), bool)
    starts, ends = np.array(spans).T
    at = np.searchsorted(starts, offsets[:, 0], side="right") - 1
    return (at >= 0) & (offsets[:, 1] <= ends[at]) & (offsets[:, 1] > offsets[:, 0])


def covered(offsets: np.ndarray) -> list[dict[str, int]]:
    """Spans of characters under consecutive tokens, joined where they touch."""
    out: list[dict[str, int]] = []
    for a, b in offsets.tolist():
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"start": a, "end": b})
    return out


def _tokenizer(definition: str):
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([START, MIDDLE, END])
    return tokenizer


def _formatted(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for i in range(batch.num_rows):
                turns = [(t["role"] or "", t["text"] or "") for t in batch.column("turns")[i].as_py()]
                text, spans = render(turns)
                encoded = tokenizer.encode(text, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
                mask = loss_mask(offsets, spans)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(i, 1), pa.array([text]), pa.array([encoded.ids], pa.list_(pa.int32())), pa.array([mask.tolist()], pa.list_(pa.bool_())),
                     pa.array([covered(offsets[mask])], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["id", "formatted", "input_ids", "loss_mask", "loss_spans"])

    return run


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, formatted, input_ids, loss_mask, loss_spans) for each conversation.

    ``tokenizer_file`` is a byte-level BPE definition, by default ``byte_bpe_50k.json`` in the
    folder of the environment variable TOKENIZER_DIR; the caller reads it and the tasks
    get its content.  Turns are ordered by ``turn_col``, then role and text, nulls first;
    repeated rows are turns of their own, and null roles and texts are empty.
    Rows without an id are one conversation.  A conversation is one training
    text and has to fit in a task's memory.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = turns.sparkSession.sparkContext.broadcast(f.read())
    kind = turns.schema[id_col].dataType.simpleString()
    row = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    whole = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return (whole.mapInArrow(_formatted(definition), f"id {kind}, formatted string, input_ids array<int>, loss_mask array<boolean>, loss_spans array<{SPAN}>")
            .withColumnRenamed("id", id_col))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("formatted"), batch.column("loss_spans"), strict=True):
            text = text.as_py()
            turns = [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(text)]
            learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans.as_py())
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                         ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(turns: DataFrame, tokenizer_file: str | None = None, id_col: str = "conv_id") -> DataFrame:
    """Counts and digests of turns and learned texts, read back from the formatted conversations."""
    kind = turns.schema[id_col].dataType.simpleString()
    return (format_conversations(turns, tokenizer_file, id_col).select(F.col(id_col).alias("id"), "formatted", "loss_spans")
            .mapInArrow(_read_back, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
            .withColumnRenamed("id", id_col))
