"""Benchmark passages in training documents, found by winnowed fingerprints.

Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
case.  A benchmark window is ``span`` consecutive words of an item; an item of
fewer words is one window.  The smallest hash of the word k-grams in each window
is its fingerprint, so two texts that share a window share its fingerprint.
Fingerprints of documents join those of the benchmark; documents that are hit are
read again, and each hit is extended word by word to the windows around it.
Everything is made of built-in functions.

Arrays are unfolded with the outer generators only: for the inner ones the
optimizer adds a filter on the array's size and moves it below the
projections, where it evaluates the nested hash expressions again for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import checkpoint_dir

SPAN = 10
GRAM = 5
#: Parts that a document's wanted hashes are dealt into.
PARTS = 32
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters that separate words: all but digits and letters.
SEPARATORS = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())


def benchmark_words(text: Column | str) -> Column:
    """The words of a text in order; null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def _ahead(array: str, n: int) -> str:
    return ", ".join(["x", *(f"get({array}, i + {j})" for j in range(1, n))])


def _fingerprints(df: DataFrame, gram: int, span: int) -> DataFrame:
    """``df`` (words, ...) with ``grams``, a hash per position, and ``prints``, the smallest of each window."""
    return (df.withColumn("hashes", F.expr("transform(words, x -> xxhash64(x))"))
            .withColumn("grams", F.expr(f"transform(hashes, (x, i) -> xxhash64({_ahead('hashes', gram)}))")).drop("hashes")
            .withColumn("prints", F.expr(f"array_distinct(transform(grams, (x, i) -> least({_ahead('grams', span - gram + 1)}, x)))")))


def _surrounded(df: DataFrame, gram: int, span: int, edge: str) -> DataFrame:
    """A row for each gram of ``df`` in its ``wanted`` hashes: ``at``, ``print`` and ``around``, the words of every window with it.

    Each gram is looked up in the part of ``wanted`` with its remainder.  The arrays are bound to ``row``, since the
    optimizer would move their expressions into the functions that run for every gram.
    """
    reach = span - gram
    padded = F.concat(F.array_repeat(F.lit(edge), reach), "words", F.array_repeat(F.lit(edge), reach))
    parts = F.expr(f"transform(sequence(0, {PARTS - 1}), part -> filter(wanted, x -> pmod(x, {PARTS}) = part))")
    return (df.withColumn("row", F.array(F.struct(padded.alias("padded"), parts.alias("parts"), "grams")))
            .withColumn("near", F.expr(f"""flatten(transform(row, row -> transform(
                filter(transform(row.grams, (x, i) -> struct(i as at, x as print)), g -> array_contains(get(row.parts, cast(pmod(g.print, {PARTS}) as int)), g.print)),
                g -> struct(g.at, g.print, slice(row.padded, g.at + 1, {span + reach}) as around))))"""))
            .drop("words", "grams", "prints", "wanted", "row").select("*", F.inline_outer("near")).drop("near"))


def benchmark_hits(docs: DataFrame, items: DataFrame, span: int, gram: int) -> DataFrame:
    """(id, start, span, item) wherever ``span`` words of an item stand in a document.

    ``docs`` is (id, words), ``items`` is (item, words).
    """
    items = _fingerprints(items, gram, span)
    item_grams = _surrounded(items.withColumn("wanted", F.col("prints")), gram, span, ">").withColumnsRenamed({"at": "item_at", "around": "item_around"}).checkpoint()
    prints = broadcast_if_small(item_grams.select("print").distinct())
    wanted = (_fingerprints(docs, gram, span).select("id", F.explode_outer("prints").alias("print")).join(prints, "print")
              .groupBy("id").agg(F.collect_set("print").alias("wanted")))
    found = _surrounded(_fingerprints(docs.join(wanted, "id"), gram, span).select("id", "words", "grams", "prints", "wanted"), gram, span, "<")
    windows = F.expr(f"""filter(sequence(0, {span - gram}), s -> size(around) >= s + {span} and slice(around, s + 1, {span}) = slice(item_around, s + 1, {span}))""")
    return (found.join(broadcast_if_small(item_grams), "print").select("id", "item", "at", F.explode_outer(windows).alias("s")).where("s is not null")
            .select("id", (F.col("at") - (span - gram) + F.col("s")).alias("start"), F.lit(span).alias("span"), "item").distinct())


def decontamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text", span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """(id, n_words, n_hit, items, contaminated) for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items`` is the sorted array of items (as strings) with one.  Null and wordless texts
    have no hits, a null item id is left out of ``items`` but its windows count, and
    an empty benchmark hits nothing.  Rows without an id are reported as clean.
    The length classes of short items number at most ``span`` - 1.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), benchmark_words(F.col(text_col)).alias("words"))
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), benchmark_words(F.col(item_text_col)).alias("words"))
             .withColumn("length", F.least(F.size("words"), F.lit(span))).where("length > 0"))
    hits = None
    for length in sorted(r["length"] for r in items.select("length").distinct().collect()):
        some = benchmark_hits(docs, items.where(F.col("length") == length).drop("length"), length, gram if length == span else length)
        hits = some if hits is None else hits.union(some)
    counted = docs.select("id", F.size("words").cast("long").alias("n_words"))
    if hits is None:
        found = counted.withColumns({"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")})
    else:
        covered = F.expr("""aggregate(array_sort(collect_set(struct(start, start + span as stop))), struct(0L as n, 0L as upto),
            (a, x) -> struct(a.n + greatest(0L, x.stop - greatest(a.upto, x.start)) as n, greatest(a.upto, x.stop) as upto), a -> a.n)""")
        spans = hits.select("id", F.col("start").cast("long").alias("start"), F.col("span").cast("long").alias("span"), "item")
        per_doc = spans.groupBy("id").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
        found = (counted.join(per_doc, "id", "left")
                 .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>"))}))
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "items", (F.col("n_hit") > 0).alias("contaminated"))
