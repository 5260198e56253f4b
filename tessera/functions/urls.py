"""Column expressions for web addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of an http or https address, without user name and port; null if there is none."""
    authority = F.regexp_extract(url, r"(?i)\Ahttps?://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"(?s)\A.*@", ""), r":[0-9]*\z", "")
    return F.nullif(F.lower(host), F.lit(""))
