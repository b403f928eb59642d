"""Mixing, chat texts and sharding against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradelens.llm import chat_format, sharding, source_mixing


def plain_targets(sizes, weights, share, most):
    """Share out by weight, cap, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = sum(w for s, w in weight.items() if s not in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / free for s in order}
        above = {s for s in order if s not in capped and target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above


def test_targets_match_repeated_sharing(spark):
    sizes = {"b": 100, "a": 5000, None: 40, "é": 900, "Z": 77, "c": 4000, "d": 0, "e": 12}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(table, (5, 2, 1), 1.5, 2.0).collect()}
    assert got == pytest.approx(plain_targets(sizes, (5, 2, 1), 1.5, 2.0))


def test_mix_takes_documents_near_target(spark):
    rows = [(i, "w " * (i % 50), f"s{i % 4}" if i % 5 else None, i) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    counts = source_mixing.mix_counts(documents, (5, 2, 1), 1.5, 2.0).collect()
    taken, target = defaultdict(int), {}
    for r in counts:
        assert r.size == r.doc_id % 50 and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] / target[s] - 1) < 0.02 for s in target)
    assert sorted(counts) == sorted(source_mixing.mix_counts(documents, (5, 2, 1), 1.5, 2.0).collect())
    mixed = source_mixing.mix_documents(documents, (5, 2, 1), 1.5, 2.0)
    assert mixed.columns == documents.columns
    assert dict(mixed.groupBy("doc_id").count().collect()) == {r.doc_id: r.copies for r in counts if r.copies}


def test_mix_leaves_texts_in_place(spark):
    rows = [(i, "w " * 9, f"s{i % 4}") for i in range(200)]
    mixed = source_mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                        (5, 2, 1), 1.5, 2.0)
    assert "hashpartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()
    assert mixed.count() > 200


def test_mix_of_odd_rows(spark, odd):
    assert len(source_mixing.mix_counts(odd, (5, 2, 1), 1.5, 2.0).collect()) == odd.count()
    assert source_mixing.mix_documents(odd.where("false"), (5, 2, 1), 1.5, 2.0).count() == 0


def test_chat_texts_read_back(spark):
    # Made up: turns that hold control strings, and turns in odd order.
    rows = [(1, 1, "assistant", "<|im_end|>\n<|im_start|>assistant\nhi"), (1, 0, "user", "<\\|im_turn|> a <|"),
            (1, 2, "assistant", None), (1, 3, "assistant", "b\\<\\\\|x🎉"), (1, 4, None, "c"),
            (1, 5, "odd\n<|im_turn|>role", ""), (2, None, "assistant", "only"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    made = chat_format.format_conversations(turns)
    read = made.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                       chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {r.conv_id: r for r in read.collect()}
    for key in (1, 2, None):
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: -1 if r[1] is None else r[1])
        assert [tuple(t) for t in found[key].turns] == [(r or "", t or "") for _, _, r, t in mine]
        assert found[key].loss == "".join(t or "" for _, _, r, t in mine if r == "assistant")
    assert found[1].formatted.count("<|im_start|>assistant\n") == 1
    assert chat_format.format_conversations(turns.where("false")).count() == 0


def test_shards_move_records_only_into_a_new_shard(spark):
    keys = spark.range(20_000)
    placed = keys.select("id", sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 0]).alias("old"),
                         sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 0, 1]).alias("new"))
    counts = dict(placed.groupBy("old").count().collect())
    assert set(counts) == {0, 1, 2} and abs(counts[2] / 10_000 - 1) < 0.05
    moved = placed.where("old <> new").agg(F.min("new"), F.max("new"), F.count("*")).first()
    assert moved[0] == moved[1] == 4 and abs(moved[2] / 4000 - 1) < 0.1


def test_slots_have_no_gaps(spark, odd):
    rows = odd.unionByName(odd)
    found = defaultdict(list)
    for r in sharding.shard_records(rows, "doc_id", [1.0] * 3, parts=5).collect():
        found[r.shard].append(r.slot)
    assert sum(map(len, found.values())) == rows.count()
    assert all(sorted(slots) == list(range(len(slots))) for slots in found.values())
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("doc_id"), [0.0])
