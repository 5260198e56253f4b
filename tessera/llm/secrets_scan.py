"""Secrets in texts, also where they are hidden under layers of encoding.

A worklist starts with the text itself.  Every layer is scanned with the same
patterns and gives further ones: one with all its percent and backslash escapes
decoded and the plain text between them, and one for each base64 passage and the gzip
or zlib stream in it.  Layers that have been seen are skipped, until none is left.  A layer knows
which characters of the text its own came from, so a secret found three
layers deep is reported where it stands in the text.
"""

from __future__ import annotations

import binascii
import codecs
import hashlib
import re
import sys
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Percent escapes, where a plus sign next to one is a blank of an encoded form, escaped code points, and other escapes of strings.
ESCAPE = re.compile(r"""((?:\+?%[0-9A-Fa-f]{2})+\+?)|\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2})|u\{([0-9A-Fa-f]{1,6})\}|U([0-9A-Fa-f]{8})|(["'/\\nrt]))""")
CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}
#: Base64 may be wrapped over lines, also quoted, indented or with written-out line ends; its first line may be short.
_BREAK = r"(?:[ \t]*\r?\n[ \t>]*|(?:\\r)?\\n)"
BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{{1,15}}{_BREAK})?[A-Za-z0-9+/_-]{{16,}}(?:{_BREAK}[A-Za-z0-9+/_-]+)*={{0,2}}")
BREAK = re.compile(_BREAK)
MARK = re.compile("[/_-]")
#: Base64 of the first bytes of a gzip or zlib stream.
STREAM = re.compile(r"H4sI|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]")
#: UTF-8 text among other bytes, and the least of it that can hold a secret or a further encoding.
TEXT = re.compile(rb"(?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}){12,}+")
LEAST_TEXT = re.compile(rb"[\t\n\r -~]{12}|(?:[\t\n\r -~]\x00){11}")
#: The same in UTF-16, of either byte order.
WIDE = re.compile(rb"(?:[\t\n\r -~]\x00){11,}+")
#: Bytes before and after a text may look like more of it; its place is corrected by so many characters at most.
STRAY = 32
#: Compressed streams are read to their end, in pieces of about so many bytes.
PIECE_BYTES = 1 << 20
#: Pieces are cut at characters that no secret, escape or base64 passage goes across.
CUT = re.compile(r"""[^A-Za-z0-9+/_.=\-"':%\\\s>{}]|[.:"'=\n]\r?\n""")
#: A piece without such a character grows to so many characters; after that the next one repeats its end.
UNBROKEN, REPEATED = 64 << 20, 1 << 16


class Layer(NamedTuple):
    """Decoded text; character i came from starts[i] to ends[i] of the whole text (None: from itself)."""

    text: str
    starts: np.ndarray | None
    ends: np.ndarray | None


def patterns_in(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of every match in one layer."""
    lowered = text.lower()
    if any(w in lowered for w in ASSIGN_WORDS):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def _plain(escape: re.Match) -> str:
    """What an escape stands for; one beyond Unicode stands for itself."""
    if escape[1]:
        return unquote_to_bytes(escape[1].replace("+", " ")).decode(errors="replace")
    if escape[6]:
        return CONTROLS.get(escape[6], escape[6])
    point = int(escape[2] or escape[3] or escape[4] or escape[5], 16)
    return chr(point) if point <= sys.maxunicode else escape[0]


def _unescaped(text: str) -> Layer | None:
    """The whole text with every escape decoded and the plain text between them; None if there are none."""
    if "%" not in text and "\\" not in text:
        return None
    parts, starts, ends, at = [], [], [], 0
    for m in ESCAPE.finditer(text):
        parts += [text[at:m.start()], _plain(m)]
        starts += [at, m.start()]
        ends += [0, m.end()]  # 0: plain, each character came from itself
        at = m.end()
    if not parts:
        return None
    parts.append(text[at:])
    sizes = np.array([len(p) for p in parts])
    start, end = np.repeat([*starts, at], sizes), np.repeat([*ends, 0], sizes)
    start += np.where(end == 0, np.arange(len(start)) - np.repeat(np.cumsum(sizes) - sizes, sizes), 0)
    return Layer("".join(parts), start, np.where(end == 0, start + 1, end))


def _bytes(packed: str) -> bytes:
    """Bytes of base64 without padding; a last character that makes no byte is left out."""
    packed = packed[:-1] if len(packed) % 4 == 1 else packed
    return binascii.a2b_base64(packed + "=" * (-len(packed) % 4))


def _inflated(packed: str) -> Iterator[tuple[bytes, int]]:
    """(piece, characters read) of the gzip or zlib streams that follow each other at the start of base64 text."""
    stream, data, at, full = zlib.decompressobj(47), b"", 0, False
    while data or full or at < len(packed):
        if not data and not full:
            data = _bytes(packed[at:at + PIECE_BYTES])
            at += PIECE_BYTES
        try:
            piece = stream.decompress(data, PIECE_BYTES)
        except zlib.error:
            return
        data, full = stream.unconsumed_tail, len(piece) == PIECE_BYTES
        if stream.eof:
            data, full = stream.unused_data, False
            stream = zlib.decompressobj(47)
        elif not piece:
            continue
        yield piece, min(len(packed), -(-(min(at, len(packed)) * 3 // 4 - len(data)) * 4 // 3))


def _inflated_texts(packed: str) -> Iterator[str]:
    """The text of the streams in pieces that cut nothing in two."""
    decoder, kept, size = codecs.getincrementaldecoder("utf-8")("replace"), [], 0
    for piece, _ in _inflated(packed):
        text = decoder.decode(piece)
        cut = max((m.end() for m in CUT.finditer(text, max(0, len(text) - 4096))), default=0) or max((m.end() for m in CUT.finditer(text)), default=0)
        if cut:
            yield "".join([*kept, text[:cut]])
            kept, size = [], 0
        kept.append(text[cut:])
        size += len(text) - cut
        if size > UNBROKEN:
            whole = "".join(kept)
            yield whole
            kept, size = [whole[-REPEATED:]], REPEATED
    yield "".join([*kept, decoder.decode(b"", True)])


def _places(passage: str) -> tuple[np.ndarray, list[int]]:
    """Where each base64 character of a wrapped passage stands in it, and which of them begin a line."""
    places, lines, at = [], [0], 0
    for m in BREAK.finditer(passage):
        places.append(np.arange(at, m.start()))
        lines.append(lines[-1] + m.start() - at)
        at = m.end()
    return np.concatenate([*places, np.arange(at, len(passage))]), lines


def unpacked_passages(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, decoded) of all that base64 hides.

    Base64 characters right before or after a passage, such as a path or a word, shift or
    spoil its bytes.  So a run is decoded from each of its first four characters, one of which fits
    wherever the passage starts, and the texts among the bytes are taken.  Compressed streams
    are found by how they begin.
    """
    for m in BASE64.finditer(text):
        body = m[0].rstrip("=")
        joined = BREAK.sub("", body)
        packed = joined.replace("-", "+").replace("_", "/")
        readable = [(shift, data) for shift in range(4) if LEAST_TEXT.search(data := _bytes(packed[shift:]))]
        streams = [t.start() for t in STREAM.finditer(packed)]
        if not readable and not streams:
            continue
        places, lines = _places(body)
        marks = [x.start() for x in MARK.finditer(joined)]
        escape = ESCAPE.match(text, max(m.start() - 1, 0))  # its digits run into the passage
        begins = np.array(sorted({*lines, *(x + 1 for x in marks), *([escape.end() - m.start()] if escape else [])}))
        closes = np.array(sorted({*lines[1:], *marks, len(packed)}))

        def span(a: int, b: int) -> tuple[int, int]:
            return m.start() + int(places[a]), m.end() if b == len(packed) else m.start() + int(places[b - 1]) + 1

        for shift, data in readable:
            for t in TEXT.finditer(data):
                if LEAST_TEXT.search(t[0]):
                    first, last = t.start(), t.end() - 1
                    a = shift + first // 3 * 4 + first % 3
                    b = len(packed) if t.end() == len(data) else shift + last // 3 * 4 + last % 3 + 2
                    near = begins[(begins >= a) & (begins < min(a + STRAY, b)) & ((begins - shift) % 4 == 0)]
                    far = closes[(closes <= b) & (closes > max(b - STRAY, a + STRAY))]
                    yield *span(int(near[0]) if len(near) else a, int(far[-1]) if len(far) else b), WIDE.sub(lambda w: w[0].replace(b"\0", b""), t[0]).decode(errors="replace")
        read = 0
        for at in streams:
            if at >= read and (length := max((n for _, n in _inflated(packed[at:])), default=0)):
                read = at + length
                for piece in _inflated_texts(packed[at:]):
                    if piece:
                        yield *span(at, read), piece


def _inner_layers(layer: Layer) -> Iterator[Layer]:
    """A layer for every base64 passage, each of whose characters came from all of the passage."""
    for start, end, decoded in unpacked_passages(layer.text):
        if layer.starts is not None:
            start, end = layer.starts[start], layer.ends[end - 1]
        yield Layer(decoded, np.broadcast_to(start, len(decoded)), np.broadcast_to(end, len(decoded)))


def secret_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(plain, all) spans as sorted (start, kind number, end) in code points of ``text``.

    Plain ones stand in the text as it is; the others also include what decoding uncovers.
    """
    plain = sorted((a, KINDS.index(kind), b) for kind, a, b in patterns_in(text))
    spans, seen, work = set(plain), set(), [iter([Layer(text, None, None)])]
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        if layer.starts is not None:
            mark = hashlib.blake2b(layer.text.encode(errors="surrogatepass"), digest_size=16).digest(), int(layer.starts[0])
            if mark in seen:
                continue
            seen.add(mark)
            spans.update((int(layer.starts[a]), KINDS.index(kind), int(layer.ends[b - 1])) for kind, a, b in patterns_in(layer.text))
        if (plainer := _unescaped(layer.text)) is not None:
            if layer.starts is not None:
                plainer = Layer(plainer.text, layer.starts[plainer.starts], layer.ends[plainer.ends - 1])
            work.append(iter([plainer]))
        work.append(_inner_layers(layer))
    return plain, sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [secret_spans(t.as_py() or "") for t in batch.column("text")]
        named = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans[i]] for spans in found], kind) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *named], ["id", "plain", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, plain, spans) for every row of ``docs``: arrays of (kind, start, end).

    ``plain`` holds the secrets that stand in the text as it is, ``spans`` those and the
    ones found under encodings.  Null and empty texts have none.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    span = "array<struct<kind: string, start: long, end: long>>"
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_scan, f"id {kind}, plain {span}, spans {span}").withColumnRenamed("id", id_col))
