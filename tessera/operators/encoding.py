"""Encoding bodies as id sequences and decoding them back.

Both look ids up in arrays held by the expression itself: characters by their code point,
tokens by their id.  So a body is encoded where it stands, without a row for each
character, a join or a shuffle.  The arrays are bounded by the number of Unicode code points.
Code points are split into pages of 256, and pages without a known character
share one, which keeps the array close to the size of the vocabulary.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import code_points
from tessera.operators.joins import broadcast_if_small
from tessera.operators.vocabulary import CLS, PAD, SEP, UNK, token_occurrences

KEY = ["shard", "line_no"]
SEQ_LEN = 64
PAGE_BITS = 8


def token_ids(bodies: DataFrame, vocab: DataFrame) -> DataFrame:
    """(shard, line_no, pos, token, token_id); unknown tokens get the [UNK] id."""
    return token_occurrences(bodies).join(broadcast_if_small(vocab), "token", "left").select(
        *KEY, "pos", "token", F.coalesce(F.col("token_id"), F.lit(UNK)).cast("int").alias("token_id"))


def constant_ints(values: list[int]) -> Column:
    """A constant array; Spark evaluates it once, when it plans the query."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def id_of(vocab: DataFrame) -> Callable[[Column], Column]:
    """A function from a column of single characters to their ids, [UNK] for unknown ones."""
    ids = {ord(r["token"]): r["token_id"] for r in vocab.select("token", "token_id").collect() if len(r["token"]) == 1}
    pages = {page: i for i, page in enumerate(sorted({c >> PAGE_BITS for c in ids}), 1)}
    size = 1 << PAGE_BITS
    entries = [UNK] * (size * (len(pages) + 1))
    for c, i in ids.items():
        entries[pages[c >> PAGE_BITS] * size + c % size] = i
    page_of = constant_ints([pages.get(page, 0) for page in range((sys.maxunicode >> PAGE_BITS) + 1)])
    entry = constant_ints(entries)

    def look_up(token: Column) -> Column:
        code = F.ascii(token)
        return F.element_at(entry, F.element_at(page_of, F.shiftright(code, PAGE_BITS) + 1) * size + code % size + 1)

    return look_up


def token_of(vocab: DataFrame) -> Callable[[Column], Column]:
    """A function from a column of ids to their tokens; an id outside the vocabulary fails the job."""
    tokens = {r["token_id"]: r["token"] for r in vocab.select("token", "token_id").collect()}
    if not tokens:
        raise ValueError("the vocabulary is empty")
    used = set("".join(tokens.values()))
    between = next(c for c in map(chr, range(0xE000, sys.maxunicode)) if c not in used)
    listed = F.split(F.lit(between.join(tokens.get(i, "") for i in range(max(tokens) + 1))), between)

    def look_up(token_id: Column) -> Column:
        token = F.when((token_id >= 0) & (token_id <= max(tokens)), F.element_at(listed, token_id + 1))
        return F.when(token != "", token).otherwise(F.raise_error(F.concat(F.lit("id not in the vocabulary: "), F.coalesce(token_id.cast("string"), F.lit("null")))))

    return look_up


def encode(bodies: DataFrame, vocab: DataFrame, key: list[str] | None = None) -> DataFrame:
    """(key..., ids): [CLS], the body's token ids, [SEP]; empty text gives [2, 3].

    ``key`` names the columns to keep, by default (shard, line_no).
    """
    ids = F.transform(code_points(F.coalesce("body", F.lit(""))), id_of(vocab))
    return bodies.select(*(key or KEY), F.concat(F.array(F.lit(CLS)), ids, F.array(F.lit(SEP))).alias("ids"))


def decode(encoded: DataFrame, vocab: DataFrame, key: list[str] | None = None) -> DataFrame:
    """(key..., text): tokens of all ids but [CLS] and [SEP], in order.

    [PAD] and [UNK] appear literally; an id outside the vocabulary fails the
    job instead of being skipped.
    """
    shown = F.filter("ids", lambda i: F.coalesce(~i.isin(CLS, SEP), F.lit(True)))
    return encoded.select(*(key or KEY), F.array_join(F.transform(shown, token_of(vocab)), "").alias("text"))


def pad_to(ids: Column, length: int | Column) -> Column:
    """Ids cut or right-padded with [PAD] to ``length``."""
    n = F.lit(length) if isinstance(length, int) else length
    return F.slice(F.concat(ids, F.array_repeat(F.lit(PAD), F.greatest(n - F.size(ids), F.lit(0)))), 1, n)
