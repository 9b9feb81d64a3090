"""Tree encoding against the tokenizer library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from tesela.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(vocabulary):
    with open(vocabulary, "rb") as f:
        return bpe.load_ranks(f.read())


def odd_texts(count=300):
    rnd = random.Random(11)
    parts = ["the", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\xa0", " ", "'s", "'", "é", "é", "日本語", "🙂", "123", "!?", "_", "don't", "aaaa", "\x00", "<|endoftext|>"]
    return ["".join(rnd.choices(parts, k=rnd.randrange(200))) for _ in range(count)] + ["", "x" * 3000, " " * 3000, "ab " * 2000]


@pytest.mark.parametrize("leaf", [1, 7, 64])
def test_tree_gives_the_tokens_of_the_whole_text(ranks, leaf):
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.TreeCodec(ranks, leaf=leaf)
    for text in odd_texts():
        ids = codec.encode(text)
        assert ids == whole.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_tables_round_trip_and_digests_agree(table, vocabulary):
    texts = dict(enumerate([None, *odd_texts(40)]))
    docs = table([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, ids int")
    tokens = bpe.encode_texts(docs, vocabulary)
    ids = {r.doc_id: r.ids for r in tokens.collect()}
    assert {r.doc_id: bytes(r.content).decode() for r in bpe.decode_texts(tokens, vocabulary).collect()} == {i: t or "" for i, t in texts.items()}
    for r in bpe.token_digests(docs, vocabulary).collect():
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_empty_table_gives_no_rows(table, vocabulary):
    assert bpe.token_digests(table([], "doc_id long, text string"), vocabulary).collect() == []
