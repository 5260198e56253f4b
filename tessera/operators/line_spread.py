"""How far the lines of texts spread over sites.

A line that stands on most pages would put most rows of a join into one task.  Such lines are
few by arithmetic: at most ``1 / COMMON_SHARE`` of them can each make up that share of all lines.  They are
looked up in a broadcast table of that bounded size and only the others are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Space, tab, carriage return, no-break space and ideographic space.
BLANKS = " \t\r 　"
#: Lines that make up this share of all lines are looked up without a shuffle.
COMMON_SHARE = 1e-4


def text_lines(pages: DataFrame, *keep: str) -> DataFrame:
    """(keep, line): one row for every line of ``text`` that has more than blanks, without those around it."""
    trimmed = F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    return pages.select(*keep, F.explode(F.filter(trimmed, lambda line: line != "")).alias("line"))


def line_spreads(pages: DataFrame) -> DataFrame:
    """(line, spread, occurrences) of every different line; ``spread`` counts the non-null hosts that hold it.

    Occurrences on one host are counted before lines are gathered, both times with partial sums on every partition.
    """
    on_host = text_lines(pages, "host").groupBy("line", "host").agg(F.count(F.lit(1)).alias("n"))
    return on_host.groupBy("line").agg(F.count("host").alias("spread"), F.sum("n").alias("occurrences"))


def page_spreads(pages: DataFrame, spreads: DataFrame) -> DataFrame:
    """(page_id, lines, shared_lines, max_spread) of every page that has lines.

    Lines are matched by their SHA-256, so that long ones aren't shuffled again.
    """
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    known = spreads.select(digest, "spread", "occurrences")
    total = spreads.agg(F.sum("occurrences")).first()[0] or 0
    is_common = F.col("occurrences") >= F.lit(max(total * COMMON_SHARE, 1.0))
    common = F.broadcast(known.where(is_common).select("digest", "spread"))
    lines = text_lines(pages, "page_id").select("page_id", digest)
    rest = lines.join(common, "digest", "left_anti").join(known.where(~is_common).select("digest", "spread"), "digest")
    return lines.join(common, "digest").unionByName(rest).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("spread") >= 2, 1)).alias("shared_lines"), F.max("spread").alias("max_spread"))
