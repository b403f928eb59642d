"""Byte-level encoding against the tiktoken library."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from tradelens.llm import byte_bpe


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_file):
    with open(rank_file, encoding="ascii") as file:
        return byte_bpe.Ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks.ids, special_tokens={})


def test_random_texts_match_the_library(ranks, library):
    rng = random.Random(5)
    # Made up: characters of many scripts, among them ones that only newer versions of Unicode have.
    kinds = [(32, 127), (0x20, 0x600), (0x3000, 0xD7FF), (0x10000, 0x20000), (9, 33), (0x323B0, 0x323C0)]
    texts = ["".join(chr(rng.randrange(*rng.choice(kinds))) for _ in range(rng.randrange(300)))
             for _ in range(1000)]
    texts += ["I'll don't WE'RE 's", "a \n\n  b   ", "<|endoftext|>", "x" * 50_000, " " * 3000 + "x",
              "".join(rng.choice("aehinorst") for _ in range(20_000))]
    assert byte_bpe.Encoder(ranks).encode(texts).to_pylist() == library.encode_ordinary_batch(texts)


def test_rows_of_a_matrix_match_single_pieces(ranks):
    rng = random.Random(6)
    pieces = ["".join(rng.choice("aeinst ") for _ in range(rng.randrange(1, 33))).encode() for _ in range(3000)]
    assert ranks.merge_rows(pieces, 32) == [ranks.merge_long(p) for p in pieces]


def test_odd_documents_come_back(spark, odd, rank_file, library):
    documents = odd.withColumnRenamed("score", "tokens")
    encoded = byte_bpe.encode_texts(documents, rank_file)
    assert encoded.columns == ["doc_id", "text", "source", "tokens"]
    rows = byte_bpe.decode_tokens(encoded, rank_file).collect()
    assert len(rows) == odd.count()
    for row in rows:
        assert row.tokens == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert byte_bpe.encode_texts(documents.where("false"), rank_file).count() == 0
