"""Reproducible uniform numbers derived from text.

``u(t) = (h + 0.5) / 2**32`` where ``h`` is the integer value of the first
eight hex digits of the MD5 of the UTF-8 text ``t``.  The value lies in the
open interval (0, 1) and depends only on the text, so draws built on it do
not change with partitioning, row order or the engine computing them.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def text_key(*parts: Column) -> Column:
    """The parts joined by ':' as one string column (ids in decimal)."""
    return F.concat_ws(":", *[p.cast("string") for p in parts])


def uniform(text: Column) -> Column:
    """u(text) as a double column."""
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_32)


def race_key(text: Column, weight: Column | None = None) -> Column:
    """Exponential race key -ln(u(text)) / weight.

    Taking the row with the least key draws each row with probability
    proportional to its weight (Efraimidis and Spirakis), which needs only a
    min aggregate instead of a global sort or a cumulative scan.
    """
    key = -F.log(uniform(text))
    return key if weight is None else key / weight


def uniform_py(text: str) -> float:
    """u(text) computed in Python; equal to :func:`uniform`."""
    h = int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)
    return (h + 0.5) / TWO_32


def race_key_py(text: str, weight: float = 1.0) -> float:
    return -math.log(uniform_py(text)) / weight
