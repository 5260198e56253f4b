"""Cleaning of verse lines into bodies, step by step.

The rules, in order: full-width colons become ASCII colons; a line must
hold exactly one colon; the body is the text after it (untrimmed); a body
containing any blocklisted substring is dropped; a body longer than 61 code
points is dropped whole.  Duplicate and empty bodies are kept.  All steps are
narrow: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import BLOCKLIST, MAX_BODY_CHARS, body_of, colon_count, is_blocked, normalize_colons, title_of

KEY = ["shard", "line_no"]


def normalize_delimiter(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", normalize_colons(F.col("line")))


def filter_single_delimiter(lines: DataFrame) -> DataFrame:
    return lines.where(colon_count(F.col("line")) == 1)


def extract_body(lines: DataFrame) -> DataFrame:
    return lines.select(*KEY, title_of(F.col("line")).alias("title"), body_of(F.col("line")).alias("body"))


def filter_blocklist(bodies: DataFrame, blocklist: Sequence[str] = BLOCKLIST) -> DataFrame:
    return bodies.where(~is_blocked(F.col("body"), blocklist)).select(*KEY, "body")


def filter_max_length(bodies: DataFrame, max_chars: int = MAX_BODY_CHARS) -> DataFrame:
    return bodies.where(F.length("body") <= max_chars)


def clean(lines: DataFrame, max_chars: int = MAX_BODY_CHARS, blocklist: Sequence[str] = BLOCKLIST) -> DataFrame:
    """(shard, line_no, body) of the lines that pass every rule."""
    return (
        lines.transform(normalize_delimiter)
        .transform(filter_single_delimiter)
        .transform(extract_body)
        .transform(lambda d: filter_blocklist(d, blocklist))
        .transform(lambda d: filter_max_length(d, max_chars))
    )


def rejection_reason(line, max_chars: int = MAX_BODY_CHARS):
    """Why a (CR-stripped) line fails cleaning, or 'kept'."""
    norm = normalize_colons(line)
    n = colon_count(norm)
    body = body_of(norm)
    return (
        F.when(n == 0, "no_colon")
        .when(n > 1, "extra_colon")
        .when(is_blocked(body), "blocklist")
        .when(F.length(body) > max_chars, "too_long")
        .otherwise("kept")
    )
