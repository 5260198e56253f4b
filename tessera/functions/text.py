"""Column expressions for verse lines: delimiters, bodies, blocklist, tokens."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_WIDTH_COLON = "："
COLON = ":"
# Substrings that disqualify a verse body, matched literally: full-width and
# ASCII parentheses, a double underscore, book-title marks, lenticular and
# square brackets.
BLOCKLIST = ["（", "）", "(", ")", "__", "《", "》", "【", "】", "[", "]"]
MAX_BODY_CHARS = 61
# Clause terminators of generated verse: full-width comma and full stop.
TERMINATORS = ["，", "。"]


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def normalize_colons(line: Column) -> Column:
    """Every full-width colon replaced by an ASCII colon."""
    return F.replace(line, F.lit(FULL_WIDTH_COLON), F.lit(COLON))


def colon_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(COLON), F.lit("")))


def title_of(line: Column) -> Column:
    return F.substring_index(line, COLON, 1)


def body_of(line: Column) -> Column:
    """Text after the (single) colon, untrimmed."""
    return F.substring_index(line, COLON, -1)


def is_blocked(body: Column, blocklist: Sequence[str] = BLOCKLIST) -> Column:
    """Whether ``body`` contains a blocklisted text.

    One pattern for all of them, so that Spark, which puts the expression for ``body`` in place of the column, works it out once.
    """
    return body.rlike("|".join(map(re.escape, blocklist))) if blocklist else F.lit(False)


def code_points(text: Column) -> Column:
    """The text as an array of one-code-point strings ([] for empty text).

    A regular expression matching any single code point is used rather than
    a split on the empty pattern, whose result for empty text has varied
    between Spark versions.
    """
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def clauses(text: Column) -> Column:
    """The non-empty pieces of a verse between its clause terminators, untrimmed."""
    return F.regexp_extract_all(text, F.lit(f"[^{''.join(TERMINATORS)}]+"), 0)
