"""Each stage of the corpus pipeline on odd documents, and the stages in a row."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

# Made up: columns named like those that the operators compute.
CLASHING = ["score", "kept", "n_words", "n_removed", "copies", "component_id", "decoded_text"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables: good texts, copies, a shared passage, and odd ones."""
    path = str(tmp_path_factory.mktemp("corpus"))
    def text(i):
        return " ".join(random.Random(i).choices([f"word{n}" for n in range(300)], k=150))
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(i, text(i)) for i in range(40)] + [(40, text(3)), (41, text(3) + " more"), (42, None), (43, ""), (44, "short")]
    rows += [(45, text(45) + " " + passage), (46, passage + " " + text(46))]
    names = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    table = spark.createDataFrame([(i, t, "ab"[i % 2], *(f"{c} {i}" for c in CLASHING)) for i, t in rows], names)
    table.write.parquet(os.path.join(path, "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(path, "labels.parquet"))
    return path


def check_columns(before, after):
    """Same columns in the same order, with each row's own values in those that don't change."""
    assert after.columns == before.columns
    for row in after.collect():
        assert [row[c] for c in CLASHING] == [f"{c} {row['doc_id']}" for c in CLASHING]


def test_stages_keep_other_columns(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    good = corpus_pipeline.keep_good_texts(spark, docs, folder)
    check_columns(docs, good)
    ids = {r[0] for r in good.select("doc_id").collect()}
    assert set(range(30)) <= ids and not ids & {42, 43, 44}

    apart = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    check_columns(docs, apart)
    assert {r[0] for r in apart.select("doc_id").collect()} == set(range(47)) - {40, 41}

    cut = corpus_pipeline.cut_repeats(spark, apart, folder)
    check_columns(docs, cut)
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert "shared5" in texts[45] and "shared5" not in texts[46] and set(texts) == set(range(47)) - {40, 41, 42, 43}

    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    check_columns(docs, mixed)


def test_whole_run_decodes_to_its_texts(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    rows = tokens.collect()
    assert rows and all(r["decoded"] and r["tokens"] for r in rows)
    assert all(len(r["tokens"]) // 4 == len(r["decoded"].split(" ")) for r in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, folder, odd, stage):
    assert stage(spark, odd.where("false"), folder).count() == 0
    assert "doc_id" in stage(spark, odd, folder).columns
