"""Packing against exhaustive search, and pieces against the tokenizer library."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tesela.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest_bins(items, capacity):
    """By trying every bin for every item."""
    items, best = sorted(items, reverse=True), len(items)

    def go(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for b in {x: k for k, x in enumerate(bins) if x + items[i] <= capacity}.values():
            go(i + 1, bins[:b] + [bins[b] + items[i]] + bins[b + 1 :])
        go(i + 1, bins + [items[i]])

    go(0, [])
    return best


def test_small_cases_need_no_more_sequences_than_exhaustive_search():
    rnd = random.Random(4)
    for _ in range(150):
        items = [rnd.randint(1, 20) for _ in range(rnd.randint(1, 10))]
        found = packing.pack_lengths(Counter(items), 20)
        used = Counter()
        for times, filling in found:
            assert sum(filling) <= 20
            used.update({x: times * filling.count(x) for x in set(filling)})
        assert used == Counter(items)
        assert sum(t for t, _ in found) == fewest_bins(items, 20), items


def test_many_documents_waste_little():
    rnd = random.Random(5)
    counts = Counter(min(4096, int(rnd.lognormvariate(6, 1.2)) + 1) for _ in range(20_000))
    found = packing.pack_lengths(counts)
    assert sum(t for t, _ in found) <= -(-sum(k * n for k, n in counts.items()) // 4096) + 1


@pytest.mark.parametrize("ranked", [3, packing.RANKED])
def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(table, tokenizer_file, monkeypatch, ranked):
    monkeypatch.setattr(packing, "RANKED", ranked)
    rnd = random.Random(6)
    parts = ["The ", "don't", " ", "\n", "\t", "É", "é ", "\x1c", "\xa0", "42", "?! ", "ß", "<|endoftext|>", "word "]
    texts = [None, "", " ", "word " * 300] + ["".join(rnd.choices(parts, k=rnd.randrange(120))) for _ in range(80)]
    docs = table([(i, t, 5) for i, t in enumerate(texts + texts[-3:])], "doc_id long, text string, length int")
    got = packing.pack_documents(docs, tokenizer_file, capacity=64).collect()

    whole = Tokenizer.from_file(tokenizer_file)
    whole.encode_special_tokens = True
    want = {}
    for i, text in enumerate(texts + texts[-3:]):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), 64):
            part = ids[k : k + 64]
            want[i, k // 64] = (k, len(part), np.array(part, "<u4").tobytes())
    assert {(r.doc_id, r.piece): (r.start, r.length, bytes(r.ids)) for r in got} == want and len(got) == len(want)

    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(length for _, length, _ in want.values()) // 64) + 1


def test_words_have_the_ids_of_the_tokenizer(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    whole = Tokenizer.from_file(tokenizer_file)
    whole.encode_special_tokens = True
    rnd = random.Random(7)
    signs = [chr(c) for c in range(33, 384)] + list("aeiouéñçßÀ" * 30) + ["e\u0301", "\u0301", "İ", "ǅ", "日"]
    for _ in range(20_000):
        word = "".join(rnd.choices(signs, k=rnd.randrange(1, 9)))
        assert words.encode(word) == np.array(whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), ascii(word)


def test_digests_are_those_of_the_packed_ids(spark, data_root, tokenizer_file):
    data_dir = os.path.join(data_root, "odd")
    packed = packing.pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file).collect()
    assert all(len(r.ids) == 4 * r.length for r in packed)
    want = Counter((r.doc_id, r.piece, r.length, zlib.crc32(r.ids)) for r in packed)
    assert Counter((r.doc_id, r.piece, r.length, r.ids_crc32) for r in packing.packed_documents(spark, data_dir).collect()) == want


def test_empty_table_gives_no_rows(table, tokenizer_file):
    assert packing.pack_documents(table([], "doc_id long, text string"), tokenizer_file).collect() == []
