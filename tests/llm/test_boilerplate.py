"""Removal of widespread lines against exact site counts in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

from tessera.llm.boilerplate import without_boilerplate


def brute_force(rows, min_sites):
    sites, first = defaultdict(set), {}
    for i, text, site in sorted(rows):
        for at, line in enumerate((text or "").split("\n")):
            if key := line.strip(" \t\x0b\x0c\r"):
                sites[key].add(site)
                first.setdefault(key, (i, at))
    out = {}
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        keep = [x for at, x in enumerate(lines) if not (k := x.strip(" \t\x0b\x0c\r")) or len(sites[k]) < min_sites or first[k] == (i, at)]
        out[i] = (None if text is None else "\n".join(keep), 0 if text is None else len(lines), len(lines) - len(keep))
    return out


def test_lines_removed_equal_exact_counts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        lines = [rng.choice([f"common {rng.randint(0, 3)}", f" rare {rng.randint(0, 90)}\r", "", f"only {i}"]) for _ in range(rng.randint(1, 12))]
        rows.append((i, "\n".join(lines), f"s{rng.randint(0, 40)}"))
    rows += [(900, None, "s1"), (901, "", "s2"), (902, "common 1\ncommon 1", "s3")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    for min_sites in (3, 12):
        got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in without_boilerplate(df, min_sites=min_sites).collect()}
        assert got == brute_force(rows, min_sites)


def test_long_passages_need_fewer_sites(spark):
    passage, limit, own = (" ".join(f"{word}{i}" for i in range(n)) for word, n in (("passage", 51), ("limit", 50), ("own", 60)))
    rows = [(1, f"{passage}\nshort\n{limit}\n{own}", "a"), (2, f"x\n {passage} \nshort\n{limit}", "b"), (3, own, "a")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"x\nshort\n{limit}", 1), 3: (own, 0)}


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string, at string, removed int"
    rows = [(1, "x\ny", None, "a", 1), (2, "x", "s", None, None), (None, "x", "t", "b", 2)]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_boilerplate(spark.createDataFrame(rows, schema), min_sites=2).collect()}
    assert got == {1: ("x\ny", 0), 2: ("", 1), None: ("x", 0)}
    assert without_boilerplate(spark.createDataFrame([], schema)).collect() == []


def test_long_documents_of_shared_lines(spark):
    text = "\n".join(f"shared line {i}" for i in range(40_000))
    df = spark.createDataFrame([(i, text + f"\nown {i}", f"s{i}") for i in range(2)], "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_boilerplate(df, min_sites=2).collect()}
    assert got == {0: (text + "\nown 0", 0), 1: ("own 1", 40_000)}
