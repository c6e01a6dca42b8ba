"""Retrieval packing: every token once, no padding, and neighbours on the same matter. Texts are made up for the test."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sendwave.llm import retrieval_packing
from sendwave.llm.queries import tokenizer_json


@pytest.fixture(scope="module")
def topics():
    """Texts on eight topics, each with words of its own."""
    rng = random.Random(11)
    words = [["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(60)] for _ in range(9)]
    return [(i, " ".join(rng.choices(words[i % 8] + words[8], k=rng.randint(20, 120)))) for i in range(400)]


def _packed(spark, rows, **kw):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return retrieval_packing.pack(docs, tokenizer_json(), **kw).collect()


def test_every_token_lies_in_one_place(spark, topics):
    odd = [None, "", " \n", "One", "<|endoftext|> é 日本", "word " * 9000, *["the same text"] * 300]
    rows = topics + [(1000 + i, t) for i, t in enumerate(odd)]
    tokenizer = Tokenizer.from_str(tokenizer_json())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in _packed(spark, rows, shard_tokens=20_000):
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            part = np.array(ids[r.start : r.start + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part)) and r.length > 0
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0


def test_neighbours_share_their_topic(spark, topics):
    sequences = defaultdict(set)
    for r in _packed(spark, topics):
        sequences[r.sequence_id].add(r.doc_id)
    pairs = [(a % 8 == b % 8) for held in sequences.values() for a in held for b in held if a < b]
    assert sum(pairs) > 0.6 * len(pairs)


def test_scores_are_bm25():
    rng = np.random.default_rng(2)
    ids = [rng.integers(0, 30, rng.integers(1, 40)) for _ in range(25)]
    index = retrieval_packing.Index(ids, np.ones(30, dtype=bool))
    mean = np.mean([len(i) for i in ids])
    for seed in range(25):
        for doc in range(25):
            want = 0.0
            for word in set(ids[seed].tolist()):
                held, often = sum(word in i for i in ids), int((ids[doc] == word).sum())
                rarity = max(0.0, np.log((25 - held + 0.5) / (held + 0.5)))
                want += rarity * often * 2.2 / (often + 1.2 * (0.25 + 0.75 * len(ids[doc]) / mean))
            assert np.isclose(index.scores(seed)[doc], want)


def test_no_rows_give_no_rows(spark):
    assert _packed(spark, []) == []
