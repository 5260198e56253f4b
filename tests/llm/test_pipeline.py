"""The corpus pipeline over small made-up tables: what each stage keeps, odd rows, empty tables, stopped runs."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_text_screens import toxic_corpus

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "what rises at noon over the old stone bridge when nobody looks up"  # made up
COPIED = " ".join(f"copy{i}" for i in range(200))


@pytest.fixture
def folder(table_folder):
    corpus = toxic_corpus(400, 5)
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text, _ in corpus]
    rows += [(1000, COPIED, "en", "s0", 1), (1001, f"{COPIED} end", None, None, None), (1002, f"so {ITEM} then", "en", "s1", 1)]
    rows += [(1003, None, "en", "s1", None), (1004, "", "en", None, 0), (1005, "said twice", "en", "s2", 9), (1005, "said twice", "en", "s2", 9)]
    rows += [(None, "without an id", None, "s2", 3)]
    table_folder("labels", [(i, 1, label) for i, _, label in corpus], "doc_id long, quality int, toxic int")
    table_folder("benchmark", [("a", ITEM), ("b", None)], "item_id string, text string")
    return table_folder("documents", rows, DOCUMENTS)


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_each_stage_takes_out_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    toxic = {i for i, _, label in toxic_corpus(400, 5) if label}
    mild = corpus_pipeline.remove_toxic(spark, docs, folder)
    kept = ids(mild)
    assert len(toxic & set(kept)) <= 0.03 * len(toxic) and len(set(range(400)) - toxic - set(kept)) <= 4
    assert kept[-8:] == [1000, 1001, 1002, 1003, 1004, 1005, 1005, None]
    single = ids(corpus_pipeline.keep_one_of_near_copies(spark, docs, folder))
    assert single[-6:] == [1000, 1002, 1003, 1004, 1005, None]
    assert ids(corpus_pipeline.remove_contaminated(spark, docs, folder)) == [i for i in ids(docs) if i != 1002]


def test_a_stopped_run_goes_on_behind_its_last_stage(spark, folder, monkeypatch):
    calls, stages = [], corpus_pipeline.STAGES

    def watched(name, stage, fails):
        def call(*args):
            calls.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(name, stage, name == "decontamination") for name, stage in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, "nightly")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(name, stage, False) for name, stage in stages])
    result = corpus_pipeline.run(spark, folder, "nightly")
    assert calls == [name for name, _ in stages[:3]] + [name for name, _ in stages[2:]]
    rows = result.collect()
    assert {"doc_id", "text", "shard", "slot"} <= set(result.columns) and rows
    assert not {1001, 1002} & {r["doc_id"] for r in rows}


def test_an_empty_table_comes_out_empty(spark, table_folder):
    table_folder("labels", [], "doc_id long, quality int, toxic int")
    table_folder("benchmark", [], "item_id string, text string")
    assert corpus_pipeline.run(spark, table_folder("documents", [], DOCUMENTS)).collect() == []
