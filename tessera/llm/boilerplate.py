"""Lines that spread over many sites, removed from all but one document.

A line's spread is its number of distinct sites.  HyperLogLog sketches of the
sites, one per line hash, merge in a partial aggregation, so a line in a third of
all documents costs one sketch per task.  Sketches within their error of the
threshold are settled by exact distinct counts, for those lines alone.
Everything is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.mixing import word_count

MIN_SITES = 10
#: Lines of more words than this don't recur by chance; they need fewer sites.
LONG_WORDS = 50
LONG_MIN_SITES = 2
#: log2 of the sketch's number of slots; its relative error is about 1.04 / sqrt(slots).
SKETCH_BITS = 10
#: Estimates within so many standard errors of the threshold are counted exactly.
ERRORS = 5


def site_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """(id, at, site, long, h1, h2) for each non-blank line; the hashes ignore white space at its ends."""
    lines = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("\0")).alias("site"),
                        F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
    line = F.btrim("line", F.lit(" \t\x0b\x0c\r"))
    long = F.when(F.length(line) > 2 * LONG_WORDS, word_count(line) > LONG_WORDS).otherwise(False)
    return lines.where(line != "").select("id", "at", "site", long.alias("long"), F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES, long_min_sites: int = LONG_MIN_SITES) -> DataFrame:
    """(h1, h2) of the lines on at least ``min_sites`` distinct sites, or ``long_min_sites`` for long ones."""
    margin = ERRORS * 1.04 / 2 ** (SKETCH_BITS / 2)
    least = F.when(F.col("long"), long_min_sites).otherwise(min_sites)
    spread = (lines.groupBy("h1", "h2").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.max("long").alias("long"))
              .select("h1", "h2", F.hll_sketch_estimate("sketch").alias("sites"), least.alias("least"))
              .where(F.col("sites") >= F.col("least") * (1 - margin)).checkpoint())
    near = spread.where(F.col("sites") <= F.col("least") * (1 + margin)).select("h1", "h2", "least")
    exact = (lines.join(near, ["h1", "h2"]).select("h1", "h2", "least", "site").distinct()
             .groupBy("h1", "h2", "least").count().where(F.col("count") >= F.col("least")).select("h1", "h2"))
    return spread.where(F.col("sites") > F.col("least") * (1 + margin)).select("h1", "h2").union(exact)


def between_cuts(row: Column) -> Column:
    """The lines of (cuts, lines) between each cut and the next."""
    def part(k: Column) -> Column:
        after, until = F.get(row["cuts"], k), F.get(row["cuts"], k + 1)
        return F.slice(row["lines"], after + 2, until - after - 1)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(row["cuts"]) - 2), part))


def without_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                        min_sites: int = MIN_SITES, long_min_sites: int = LONG_MIN_SITES) -> DataFrame:
    """(id, text, n_lines, n_removed) for every row of ``docs``.

    A line on ``min_sites`` sites or more (``long_min_sites`` if it has over 50 words)
    stays only where it first stands, by id and position.  Blank lines always stay.  A missing site counts as one site of
    its own.  Null texts stay null, and rows without an id stay as they are.
    """
    from tessera.session import checkpoint_dir

    checkpoint_dir(docs.sparkSession)
    lines = site_lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col, site_col)
    found = lines.join(widespread_lines(lines, min_sites, long_min_sites), ["h1", "h2"]).select("h1", "h2", "id", "at").checkpoint()
    first = found.groupBy("h1", "h2").agg(F.min(F.struct("id", "at")).alias("first"))
    removed = (found.join(first, ["h1", "h2"]).where(F.struct("id", "at") != F.col("first"))
               .groupBy("id").agg(F.collect_set("at").alias("removed")))
    text_lines = F.split(F.col(text_col), "\n")
    # What stays lies between the removed lines; each part is copied once, however many there are.
    cuts = F.concat(F.array(F.lit(-1)), F.sort_array("removed"), F.array(F.size(text_lines)))
    kept = F.flatten(F.transform(F.array(F.struct(cuts.alias("cuts"), text_lines.alias("lines"))), between_cuts))
    return (docs.select(F.col(id_col).alias("id"), text_col).join(removed, "id", "left")
            .select(F.col("id").alias(id_col), F.when(F.col("removed").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.when(F.col(text_col).isNull(), 0).otherwise(F.size(text_lines)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed")))
