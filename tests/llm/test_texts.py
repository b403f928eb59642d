"""Quality rules, repeated passages and near-duplicates against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from odd_texts import ODD_TEXTS

from tradelens.llm import jaccard_join, quality_rules, substring_dedup
from tradelens.llm.components import connected_components
from tradelens.llm.word_hashes import text_slices


def words_of(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts, near copies of some at many distances, and passages that some share."""
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        texts.append([f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 5, 12, 40, 130, 300]))])
    passage = [f"p{i}" for i in range(70)]
    for source in texts[:40]:
        for share in (0.0, 0.01, 0.02, 0.04, 0.08):
            texts.append([f"n{rng.randrange(9999)}" if rng.random() < share else w for w in source])
    for text in texts[::7]:
        at = rng.randrange(len(text) + 1)
        text[at:at] = passage[rng.randrange(10):]
    rng.shuffle(texts)
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(t)) for i, t in enumerate(texts)] + [
        (1000 + i, t) for i, t in ODD_TEXTS]
    return rows


def test_words_and_windows_hash_by_content():
    texts = [None, "a b  c", "", "a b c", "c\nb a", " a b c ", "ab c"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    (_, found), = text_slices(batch)
    assert np.diff(found.offsets).tolist() == [len(words_of(t)) for t in texts]
    at, hashes = found.windows(3)
    assert found.text_of_word[at].tolist() == [1, 3, 4, 5]
    assert hashes[0] == hashes[1] == hashes[3] != hashes[2]


def test_regular_patterns_hash_apart():
    # Made up: two words, and two texts of two words, in which a pattern and its opposite alternate.
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    for pair, gap in (("ab", ""), (("one", "two"), " ")):
        texts = [gap.join(pair[s ^ turned] for s in signs) for turned in (0, 1)]
        batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
        (_, hashed), = text_slices(batch)
        ends = hashed.offsets
        first, second = hashed.spans(ends[:-1], ends[1:])
        assert first != second


def test_repeats_match_plain_search(spark, corpus):
    table = spark.createDataFrame(corpus, "doc_id long, text string")
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(table).collect()}
    seen = set()
    for key, text in sorted(corpus):
        words = words_of(text)
        gone, own = [False] * len(words), set()
        for i in range(len(words) - 49):
            window = tuple(words[i:i + 50])
            own.add(window)
            if window in seen:
                gone[i:i + 50] = [True] * 50
        seen |= own
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        assert (found[key].text, found[key].n_words, found[key].n_removed) == (kept, len(words), sum(gone))
    assert sum(r.n_removed for r in found.values()) > 5000


def test_repeats_leave_rows_without_key(spark):
    text = " ".join(f"w{i}" for i in range(80))
    table = spark.createDataFrame([(None, text, 1), (2, text, 2), (None, text, 3)],
                                  "doc_id long, text string, n_words int")
    assert [r.n_removed for r in substring_dedup.remove_repeats(table).collect()] == [0, 0, 0]
    assert substring_dedup.remove_repeats(table.where("false")).count() == 0


def test_similar_groups_match_all_pairs(spark, corpus, monkeypatch):
    sets, holders = {}, defaultdict(list)
    label = {}
    for key, text in sorted(corpus):
        words = [w.lower() for w in words_of(text)]
        sets[key] = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4
                     else {tuple(words)} if words else set())
        label[key] = key
        shared = Counter(other for s in sets[key] for other in holders[s])
        for other, n in shared.items():
            if 100 * n >= 80 * (len(sets[key]) + len(sets[other]) - n) and label[other] != label[key]:
                low, high = sorted((label[key], label[other]))
                label = {k: low if v == high else v for k, v in label.items()}
        for s in sets[key]:
            holders[s].append(key)
    want = {(k, len(sets[k]), label[k]) for k in sets}
    table = spark.createDataFrame(corpus, "doc_id long, text string")
    assert {tuple(r) for r in jaccard_join.similar_groups(table).collect()} == want
    assert 20 < sum(k != c for k, _, c in want)
    # The same with regions cut into many blocks.
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 400)
    assert {tuple(r) for r in jaccard_join.similar_groups(table).collect()} == want


def test_similar_groups_of_odd_rows(spark, odd):
    found = {r.doc_id: r for r in jaccard_join.similar_groups(odd.unionByName(odd)).collect()}
    assert found[8].component_id == 7 and found[1].n_shingles == 0
    assert found[None].component_id is None
    assert jaccard_join.similar_groups(odd.where("false")).count() == 0


def test_components_of_chain_star_and_ring(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100, i) for i in range(101, 150)]
    ring = [(200, 201), (201, 202), (202, 200), (5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect())
    assert found == ({i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 150)}
                     | {200: 200, 201: 200, 202: 200})


def test_quality_counts(spark, odd):
    text = "a b c d\na b c d\n\nx # $$ a b c\n é é\n é é\n  "
    rows = odd.unionByName(spark.createDataFrame([(20, text, None, 0.0)], odd.schema))
    judged = quality_rules.judge_documents(rows, odd.select("doc_id").where("false"))
    assert judged.columns[:3] == ["doc_id", "text", "source"]
    found = {r.doc_id: r for r in judged.collect()}
    r = found[20]
    words = text.split()
    triples = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) for k in range(3)
               if triples[tuple(words[i:i + 3])] > 1}
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
        len(words), sum(map(len, words)), 3, 2, len(covered))
    assert r.base_failed and not r.kept and found[7].base_failed
    assert found[10].kept and found[1].n_words == 0
    assert quality_rules.judge_documents(odd.where("false"), odd.select("doc_id")).count() == 0


def test_quality_tells_junk_from_held_out_good_texts(spark, small_dir):
    root = small_dir.replace("sf0.001", "sf0.1")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    judged = quality_rules.judge_documents(documents, labels.where("quality = 1 and doc_id % 2 = 0"))
    held = judged.where("not base_failed").join(labels, "doc_id").where("quality = 0 or doc_id % 2 = 1")
    share = {r.quality: r.kept for r in held.selectExpr("quality", "double(kept) kept")
             .groupBy("quality").mean("kept").toDF("quality", "kept").collect()}
    assert share[1] > 0.99 and share[0] < 0.05
