"""Benchmark hits against a search of every window."""

from __future__ import annotations

import random
import re

from tessera.llm.decontamination import decontamination_report

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, item_text in items:
            v = words(item_text)
            n = min(10, len(v))
            windows = {tuple(v[j:j + n]) for j in range(len(v) - n + 1)} if n else set()
            for j in range(len(w) - n + 1):
                if n and tuple(w[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    found.add(str(item))
        out[i] = (len(w), len(hit), sorted(found))
    return out


def test_hits_equal_those_of_every_window(spark):
    rng = random.Random(3)
    pool = [f"t{i}" for i in range(60)] + ["É", "größe"]
    items = [(i, " ".join(rng.choices(pool, k=rng.choice([3, 9, 10, 11, 40])))) for i in range(25)]
    items += [(90, None), (91, " .,! "), (92, items[0][1]), (93, "solo")]
    docs = []
    for i in range(60):
        parts = rng.choices(pool, k=rng.choice([0, 5, 30, 200]))
        for _ in range(rng.randint(0, 3)):
            source = words(rng.choice(items[:25])[1])
            a = rng.randrange(len(source))
            parts[len(parts) // 2:len(parts) // 2] = source[a:a + rng.randint(1, 25)]
        docs.append((i, ", ".join(p.upper() if p[0] == "t" else p for p in parts)))
    docs += [(100, None), (101, ""), (102, "x solo. y"), (103, " ".join(f"{t}" for _, t in items[:25]) * 20)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination_report(df, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == brute_force(docs, items)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 3, "x"), (None, "a b", None, None)], "doc_id long, text string, start int, item string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in decontamination_report(docs, none).collect()] == [(2, 0, [], False)] * 2
    items = spark.createDataFrame([(7, "A b")], "item_id long, text string")
    assert {r["doc_id"]: r["n_hit"] for r in decontamination_report(docs, items).collect()} == {1: 2, None: 0}
    assert decontamination_report(docs.limit(0), items).collect() == []


def test_copy_of_a_long_item(spark):
    text = " ".join(f"w{i * 7919 % 30011}" for i in range(30_000))
    docs = spark.createDataFrame([(1, f"before {text} after"), (2, "something else")], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"]) for r in decontamination_report(docs, spark.createDataFrame([(1, text)], "item_id long, text string")).collect()}
    assert got == {1: (30_002, 30_000), 2: (2, 0)}
