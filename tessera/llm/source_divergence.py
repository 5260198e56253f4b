"""How far the vocabularies of the sources of each language lie apart, in exact numbers.

A source's smoothed share of a term depends on the term's count there alone, and few
different counts occur.  So two sources are compared through their joint table: how
many terms have count a in one and count b in the other.  All joint tables come from
matrix products.  A block of terms is a matrix of indicator columns, one for each
(source, count level), and the product of its transpose with itself holds the block's
part of every joint table.  The cells are priced once each and summed over the blocks.

Blocks have a bounded number of terms and sources, so a language or source that holds
most of the data only means more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import runs_of, text_slices
from tessera.operators.joins import broadcast_if_small
from tessera.session import checkpoint_dir, free_finished

#: Terms in fewer documents of their language are left out.
LEAST_DOCUMENTS = 3
#: Terms listed for a source.
TOP_TERMS = 200
#: Shares are whole numbers out of this.
UNIT = 1_000_000_000
#: Terms and sources that a block has about.
BLOCK_TERMS = 4096
BLOCK_SOURCES = 64
#: Terms multiplied at once: those with small counts everywhere have few levels, so many of them fit.
SLICE_TERMS, SLICE_FREQUENT_TERMS, FREQUENT_FROM = 1024, 64, 64

LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) batches to (lang, source, term, n, docs): counts within some documents."""
    for batch in batches:
        for part in text_slices(batch):
            starts, ends, data, offsets = runs_of(part.column("text"), LETTERS)
            if not len(starts):
                continue
            lengths = np.r_[0, np.cumsum(ends - starts)]
            terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(LOWER[data[LETTERS[data]]])]).dictionary_encode()
            names = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True))
            groups = {name: i for i, name in enumerate(dict.fromkeys(names))}
            of_doc = np.array([groups[name] for name in names])
            width = len(terms.dictionary)
            per_doc, n = np.unique((np.searchsorted(offsets, starts, side="right") - 1) * width + terms.indices.to_numpy(), return_counts=True)
            cells, at = np.unique(of_doc[per_doc // width] * width + per_doc % width, return_inverse=True)
            langs, sources = (pa.array(x, pa.string()) for x in zip(*groups, strict=True))
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(cells // width)), sources.take(pa.array(cells // width)), terms.dictionary.take(pa.array(cells % width)).cast(pa.large_string()).cast(pa.string()),
                 pa.array(np.bincount(at, n).astype(np.int64)), pa.array(np.bincount(at).astype(np.int64))],
                ["lang", "source", "term", "n", "docs"])


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of terms with these counts, from whole numbers of any size."""
    return (1 + UNIT * (counts.astype(object) + 1) // (total + terms)).astype(np.int64)


def prices(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def one_hot(counts: np.ndarray, totals: list[int], terms: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each column of ``counts`` (a source) the indicator columns of its levels, and their shares."""
    columns, of = [], []
    for column, total in zip(counts.T, totals, strict=True):
        levels, at = np.unique(column, return_inverse=True)
        columns.append((at[:, None] == np.arange(len(levels))).astype(np.float32))  # sums below 2 ** 24 are exact
        of.append(shares(levels, total, terms))
    return columns, of


def divergence_of(counts: np.ndarray, totals: list[int], terms: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Summed prices of every source in ``left`` against every one in ``right``, and the other way, for a block of terms (rows of ``counts``)."""
    value = np.zeros((len(totals), len(totals)), np.int64)
    counts = counts[np.argsort(-counts.max(axis=1, initial=0), kind="stable")]
    frequent = int(np.count_nonzero(counts.max(axis=1, initial=0) >= FREQUENT_FROM))
    cuts = [*range(0, frequent, SLICE_FREQUENT_TERMS), *range(frequent, len(counts), SLICE_TERMS), len(counts)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        columns, of = one_hot(counts[a:b], totals, terms)
        matrix, q = np.hstack([columns[j] for j in right]), np.concatenate([of[j] for j in right])
        firsts = np.cumsum([0, *(len(of[j]) for j in right[:-1])])
        for i in left:
            joint, p = (columns[i].T @ matrix).astype(np.int64), of[i][:, None]
            value[i, right] += np.add.reduceat((joint * prices(p, q)).sum(axis=0), firsts)
            if left is not right:
                value[right, i] += np.add.reduceat((joint * prices(q, p)).sum(axis=0), firsts)
    return value


def compare_block(rows: pa.Table) -> pa.Table:
    """Rows (lang, low, high, chunk, source, total, terms, term, n) of one block to (lang, source, item, value, seen, unseen).

    ``seen``: terms in the block.  ``unseen``: price of a term that neither source has.  Rows
    without a term only name a source.
    """
    low, high, terms = (rows.column(c)[0].as_py() for c in ("low", "high", "terms"))
    named = rows.filter(pc.is_null(rows.column("term")))
    sources, totals = named.column("source").to_pylist(), named.column("total").to_pylist()
    chunk = named.column("chunk").to_numpy()
    cells = rows.filter(pc.is_valid(rows.column("term")))
    term = cells.column("term").combine_chunks().dictionary_encode()
    counts = np.zeros((len(term.dictionary), len(sources)), np.int64)
    counts[term.indices.to_numpy(), pc.index_in(cells.column("source"), pa.array(sources, pa.string())).to_numpy()] = cells.column("n").to_numpy()
    left = np.flatnonzero(chunk == low)
    right = left if low == high else np.flatnonzero(chunk == high)
    both = np.zeros((len(sources), len(sources)), bool)
    both[np.ix_(left, right)] = both[np.ix_(right, left)] = True
    np.fill_diagonal(both, False)
    value = divergence_of(counts, totals, terms, left, right) if len(counts) and len(left) and len(right) else np.zeros(both.shape, np.int64)
    none = np.concatenate([shares(np.zeros(1, np.int64), total, terms) for total in totals]) if terms else np.ones(len(totals), np.int64)
    i, j = np.nonzero(both)
    names = pa.array(sources, pa.string())
    return pa.table({"lang": pa.array([rows.column("lang")[0].as_py()] * len(i), pa.string()), "source": names.take(pa.array(i)), "item": names.take(pa.array(j)),
                     "value": value[i, j], "seen": np.full(len(i), len(counts), np.int64), "unseen": prices(none[i], none[j])})


def share(count: str, total: str) -> Column:
    """:func:`shares` as a column."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10,0)) * cast({count} + 1 as decimal(20,0))) div cast({total} + terms as decimal(20,0))")


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets every source apart.

    A term is a run of letters (any character beyond ASCII counts as one), A-Z in lower
    case.  Each language keeps the terms that at least ``least_documents`` of its documents
    have.  A share is p = 1 + floor(10^9 (count + 1) / (all counts + kept terms)), and p
    differs from q by floor((p - q)^2 / q).

    Part ``pair`` compares a source with every other one of its language, summed over all
    kept terms.  Part ``term`` lists up to ``top_terms`` terms that a source has more of than
    its language, by how much they differ.  Ranks start from 1, ties go by the item.

    Null texts, languages and sources count as empty strings.  A source without terms is
    compared like any other; where a language keeps no term, all differences are 0.  An
    empty table gives an empty result.  Repeated rows count each time.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = (texts.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).checkpoint())
    free_finished(docs.sparkSession)
    of_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents).drop("docs")
    kept = counts.drop("docs").join(of_lang, ["lang", "term"]).checkpoint()
    free_finished(docs.sparkSession)

    languages = of_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    groups = texts.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(languages, "lang", "left")
    chunks = F.ceil(F.col("sources") / BLOCK_SOURCES)
    groups = (groups.join(F.broadcast(sizes), "lang").na.fill(0, ["total", "terms", "total_lang"])
              .withColumn("chunk", F.pmod(F.xxhash64("source"), chunks)).withColumn("chunks", chunks)
              .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)))).checkpoint()
    known = kept.join(broadcast_if_small(groups), ["lang", "source"])

    def placed(rows: DataFrame, block: Column, term: Column, n: Column) -> DataFrame:
        """Every row once for each block of two chunks of sources that its source is in."""
        return (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumn("block", block)
                .select("lang", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "block", "chunk", "source", "total", "terms", term.alias("term"), n.alias("n")))

    cells = placed(known, F.pmod(F.xxhash64("term"), F.col("blocks")), F.col("term"), F.col("n"))
    names = placed(groups, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), F.lit(None).cast("string"), F.lit(None).cast("long"))
    blocks = cells.union(names).groupBy("lang", "low", "high", "block")
    pairs = (blocks.applyInArrow(compare_block, "lang string, source string, item string, value long, seen long, unseen long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.max("unseen").alias("unseen"))
             .join(F.broadcast(sizes.select("lang", F.coalesce("terms", F.lit(0)).alias("terms"))), "lang")
             .withColumn("value", F.col("value") + (F.col("terms") - F.col("seen")) * F.col("unseen")))
    distinctive = (known.withColumns({"p": share("n", "total"), "q": share("n_lang", "total_lang")}).where("p > q")
                   .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
              for part, rows in (("pair", pairs), ("term", distinctive))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))
