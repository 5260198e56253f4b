import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.fill_in_middle import Bitmap, BoundarySet, Runs, SortedArray, fill_in_middle, restored


def by_hand(key, text):
    """The example of one text, from its lines as a list."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text or ""
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    return len(lines), form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def test_examples_and_their_way_back(spark):
    texts = ["", None, "one line", "a\nb\nc", "a\nb\n", "\n\n\n", "é\n漢字\n😀 end", "has <S> inside\nand more\n", "<<P\n<S\nM>>\n", "\r\n \n\x0b\n", "x\n" * 90_000, "\n" * 70_000 + "end"]
    rows = [(i + 40 * turn, t, "other") for turn in range(4) for i, t in enumerate(texts)] + [(3, "a\nb\nc", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((r.doc_id, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output) for r in made) == \
        sorted((i, n, form, p or 0, m or 0, out) for i, t, _ in rows for n, form, p, m, out in [by_hand(i, t)])
    assert sorted((r.doc_id, r.back) for r in made) == sorted((i, t or "") for i, t, _ in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb\n"), (None, None)], "doc_id long, text string")
    assert sorted((r.n, r.doc_id) for r in fill_in_middle(docs).collect()) == [(0, None), (2, None)]
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_share_of_texts_that_are_cut(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    forms = {r.form: r["count"] for r in fill_in_middle(docs, cut_percent=40, suffix_first_percent=25).groupBy("form").count().collect()}
    assert forms["plain"] == pytest.approx(1800, abs=120)
    assert forms["spm"] == pytest.approx(300, abs=80)


@pytest.mark.parametrize(("low", "kind"), [(range(0, 60_000, 7), Bitmap), (range(5, 900, 9), SortedArray), ([*range(10_000), *range(20_000, 50_000)], Runs)])
def test_containers_find_their_members(low, kind):
    offsets = np.array([*low, *(x + (3 << 16) for x in low)])
    found = BoundarySet(offsets)
    assert [type(x) for x in found.containers] == [kind, kind]
    assert len(found) == len(offsets)
    ranks = [0, 1, len(low) - 1, len(low), len(offsets) // 3, len(offsets) - 1]
    assert [found.select(r) for r in ranks] == offsets[ranks].tolist()
