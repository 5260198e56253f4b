"""Cleaning and counting verse costs what the corpus holds, not what the rules or the files number."""

from __future__ import annotations

import pytest

from tessera.operators import cleaning, vocabulary
from tessera.plans import language_model


def test_a_longer_blocklist_does_not_repeat_the_work_on_a_line(spark):
    lines = spark.createDataFrame([("a", 1, "t:b")], "shard string, line_no int, line string")

    def steps(blocklist):
        return cleaning.clean(lines, blocklist=blocklist)._jdf.queryExecution().optimizedPlan().toString().count("substring_index")

    assert steps(["(", ")", "__", "[", "]"]) == steps(["("])


@pytest.mark.parametrize(("blocklist", "kept"), [(["."], {"b|c", "b", ""}), (["|", "__"], {"b.", "b", ""}), ([], {"b|c", "b.", "b", ""}), ([""], set())])
def test_blocked_texts_are_taken_literally(spark, blocklist, kept):
    lines = spark.createDataFrame([("a", i, f"t\uff1a{b}") for i, b in enumerate(["b|c", "b.", "b", ""])], "shard string, line_no int, line string")
    assert {r.body for r in cleaning.clean(lines, blocklist=blocklist).collect()} == kept


def test_characters_are_counted_before_the_shuffle_whatever_the_number_of_shards(spark):
    bodies = spark.createDataFrame([(f"s{i:03}", 5 - i % 3, "x\U00020000x" if i else "\0yx") for i in reversed(range(300))] + [(None, None, "y"), (None, 7, "zy"), ("s", 1, None)],
                                   "shard string, line_no int, body string").coalesce(1)
    found = vocabulary.token_frequencies(bodies)
    assert {tuple(r) for r in found.collect()} == {("x", 599, "s000", 5, 2), ("\U00020000", 299, "s001", 4, 1), ("\0", 1, "s000", 5, 0), ("y", 3, None, 7, 1), ("z", 1, None, 7, 0)}
    assert "shard" not in "".join(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line)


def test_loss_by_shard_does_not_shuffle_pairs_of_every_shard(spark, table_folder):
    schema = "line_id long, shard string, line_no int, line string, loaded_at timestamp"
    rows = [(i, f"s{i}", 0, "t:" + "ab" * (i + 1), None) for i in range(8)]
    found = language_model.lm_loss_by_shard(spark, table_folder("verse_lines", rows, schema))
    assert {r.shard: (r.sequences, r.targets, r.unknown) for r in found.collect()} == {f"s{i}": (1, 2 * i + 3, 0) for i in range(8)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [shard" in line and "context_id" in line.split("]")[0]]
