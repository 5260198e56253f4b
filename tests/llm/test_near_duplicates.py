"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm.near_duplicates import PAIR_MARK_COLUMNS, SIMILARITY, near_duplicate_components, open_pairs, still_open


def brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x20\x09-\x0d]+", lowered)
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                component[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_corpus() -> list[tuple]:
    """Random words with copies that differ a little, a shared passage in most texts, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    rows = []
    for family in range(12):
        base = rng.choices(words, k=rng.choice([6, 9, 30, 70, 300]))
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy) + (f" {passage}" if family % 3 else ""))
    rows += [None, "", " \t\n", "One two", "one TWO", "one two three", "É a b c d e f", "é a b c d e f", "x " * 3000, "x " * 9]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return list(zip(order, rows, strict=True))


@pytest.mark.parametrize("common_from", [50, 2])
def test_components_equal_those_of_all_pairs(spark, common_from):
    rows = made_up_corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_components(df, common_from=common_from).collect()}
    assert got == brute_force(rows)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_components(empty).collect() == []
    text = "a b c d e f g h"
    rows = [(3, text, "x", 1), (3, text, "x", 1), (None, text, None, None), (7, text, None, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string, id int")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicate_components(df).collect())
    assert got == [(0, None), (3, 3), (3, 3), (7, 3)]


def test_pairs_that_meet_under_many_entries_are_made_once(spark):
    rows = [(entry, node) for entry in range(30) for node in (1, 2, 3)] + [(40, 1), (40, 4), (41, 3), (41, 4), (50, 2), (50, 3)]
    lists = spark.createDataFrame(rows, "entry long, node long").selectExpr("*", "100L n", "node part")
    marks = spark.range(1, 5).selectExpr("id node", *(f"0L {x}" for x in PAIR_MARK_COLUMNS))
    assert sorted(map(tuple, open_pairs(lists, marks, SIMILARITY).collect())) == [(2, 1), (3, 1), (3, 2), (3, 2), (4, 1), (4, 3)]


def test_a_round_settles_its_leader_and_merged_entries(spark):
    rows = [(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 2, 2), (2, 3, 3), (3, 1, 1), (3, 2, 2), (3, 3, 2)]
    lists = spark.createDataFrame(rows, "entry long, node long, part long").selectExpr("*", "100L n", "node rare", *(f"0L mark{i}" for i in range(4)))
    assert sorted((r.entry, r.node) for r in still_open(lists, 0).collect()) == [(2, 2), (2, 3)]
