"""Conversation repair, token alignment, vector search and bit arrays against plain versions. All turns,
texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import plain
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridership.llm import alignment, bpe, conversations, pieces, suffix_tree, vector_search

TURNS = "conv_id long, turn long, role string, text string, audit int"


def test_repairs_are_the_cheapest(spark):
    """Made-up turns: all roles and faults, repeated and null ones among them."""
    rng = random.Random(5)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "cut off", " \n", "", None, "What? \t"]
    rows = [(c, t, rng.choices(roles, [6, 6, 2, 1, 1])[0], rng.choice(texts) if rng.random() < 0.5 else f"Turn {t}.", 1) for c in range(60) for t in range(c % 5)]
    rows += [(61, None, "user", "Hi.", 1), (61, None, "user", "Hi.", 1), (61, 7, "assistant", "Bye.", 1), (61, 4, "user", "Hm.", 1), (None, 1, "user", "x.", 1)]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*range(62), None]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, ids).collect()}
    assert len(got) == 62
    for conv_id in range(62):
        own = [(t, r or " ", " " if x is None else x) for c, t, r, x, _ in rows if c == conv_id]
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        *counts, edits, repaired = plain.repair([row[1:] for row in own])
        numbers = {t for t, *_ in own if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert got[conv_id] == (gaps, *counts, edits, digest), own


def test_a_long_conversation_is_repaired_batch_by_batch(spark):
    rows = [(1, t, "assistant" if t % 2 else "user", f"Turn {t}." if t != 25_000 else "", 0) for t in range(50_000)]
    turns = spark.createDataFrame(rows, TURNS)
    row = conversations.repair_report(turns, turns).first()
    assert (row.cost, row.audit) == (4, "K" * 24_999 + "DD" + "K" * 24_999)
    none = turns.filter("false")
    assert conversations.repair_report(none, none).count() == 0


def test_alignment_matches_overlaps(spark):
    folder = os.environ["TOKENIZER_DIR"]
    byte_file, piece_file = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    tokenizer, model, table = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file), bpe.vocabulary(byte_file)
    tokenizer.encode_special_tokens = True

    def b_tokens(text):
        return [(i, alignment.piece_bytes(model.id_to_piece(i))) for i in model.encode(text)]

    def a_tokens(text):
        return [(i, table.bytes_of[i]) for i in tokenizer.encode(text, add_special_tokens=False).ids]

    texts = [*plain.ODD_TEXTS, "Tokenizers disagree about antidisestablishmentarianism.", "they agree here", "they agree here", "a ▁ b", "<s> </s> <|endoftext|>", "  two  blanks "]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    want = {i: (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[0] else "") for i, row in enumerate(plain.alignment(texts, a_tokens, b_tokens))}
    for most in (alignment.BROADCAST_PAIRS, 3):  # with few broadcast pairs nearly all are joined by a shuffle
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(alignment, "BROADCAST_PAIRS", most)
            assert {r.doc_id: tuple(r)[1:] for r in alignment.alignment_report(docs, byte_file, piece_file).collect()} == want
    assert alignment.alignment_report(docs.filter("false"), byte_file, piece_file).count() == 0


def test_long_patterned_words_keep_their_own_ids():
    """Words of two letters in a pattern whose polynomial hashes are equal at any odd base."""
    words = ["ab", "ba"]
    while len(words[0]) < 4096:
        words = [words[0] + words[1], words[1] + words[0]]
    byte_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, table = Tokenizer.from_file(byte_file), bpe.vocabulary(byte_file)
    want = [plain.packed(e.ids) for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert table.encode(words) == want
    assert [table.decode(ids) for ids in want] == words


def test_frequent_pieces_outlast_rare_ones(monkeypatch):
    monkeypatch.setattr(pieces, "SLOT_BITS", 12)
    seen = []

    def encode(new: list[str]) -> list[bytes]:
        seen.extend(new)
        return [bpe.packed([ord(c) for c in piece]) for piece in new]

    encoder = pieces.PieceEncoder(encode)
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = [f" the {' '.join(map(str, range(i, i + 10)))} the".translate(letters) for i in range(10_000, 30_000, 10)]
    for text in texts:
        assert encoder([text, ""]) == [bpe.packed([ord(c) for c in text]), b""]
    assert len(set(seen)) > 1 << 12 and seen.count(" the") < len(texts) // 20


def test_vector_search_finds_the_best(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).round(2).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 400)]  # many copies: ties
    rows += [(400, None), (401, [1.0, None, 0.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, []), (405, [0.5]), (406, [1e300] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(4)
    queries = [7, 12, 40, 310, 400, 401, 404, 405]
    got = vector_search.top_products(vectors, vectors.filter(vectors.vec_id.isin(queries)), 12)
    want = plain.best_products([r for r in rows if r[0] != 406], queries, 12)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    few = vectors.filter("vec_id < 3")
    assert vector_search.top_products(few, few).count() == 6
    assert vector_search.top_products(few.filter("false"), few).count() == 0


def test_a_sieve_knows_every_repeated_key(spark):
    """Keys in several batches and parts, counted one by one."""
    rng = np.random.default_rng(4)
    keys = rng.integers(-(2**63), 2**63 - 1, size=3000)
    uses = rng.integers(1, 7, size=3000)
    rows = spark.createDataFrame([(int(key),) for key in np.repeat(keys, uses)], "key long").repartition(5)
    sieve = suffix_tree.Sieve(rows, lambda batch: batch.column(0).to_numpy().view(np.uint64), 3000, 4)
    found = sieve(keys.view(np.uint64))
    assert found[uses >= 4].all() and found[uses < 4].mean() < 0.1
    none = suffix_tree.sieve_of(rows.limit(0))
    assert not none(keys.view(np.uint64)).any()
