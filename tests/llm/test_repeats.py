"""Cut passages against a brute-force comparison of all 50-byte strings."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest

from tesela.llm import repeats


def plain(texts):
    """Result rows from the smallest document of every 50-byte string."""
    contents = {i: (t or "").encode() for i, t in texts}
    first = {}
    for i in sorted(contents):
        for p in range(len(contents[i]) - 49):
            first.setdefault(contents[i][p : p + 50], i)
    out = {}
    for i, text in contents.items():
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < i:
                gone[p : p + 50] = b"\x01" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out[i] = (len(text), sum(gone), sum(k for k, _ in groupby(gone)), hashlib.sha256(kept).hexdigest())
    return out


def odd_texts():
    rnd = random.Random(12)
    letters = "abcdefgh é\n"
    passage = ["".join(rnd.choices(letters, k=n)) for n in (49, 50, 51, 120, 700)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 400, "ab" * 300, "\x00" * 200, "\x00" * 120 + "ab" * 40]
    for _ in range(120):
        parts = [rnd.choice(passage) if rnd.random() < 0.5 else "".join(rnd.choices(letters, k=rnd.randrange(90))) for _ in range(rnd.randrange(6))]
        texts.append("".join(parts))
    texts += texts[20:40]
    ids = rnd.sample(range(-1000, 1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("run_bytes, merge_bytes", [(500, 3000), (4_000_000, 4_000_000)])
def test_cut_bytes_equal_brute_force(table, monkeypatch, run_bytes, merge_bytes):
    monkeypatch.setattr(repeats, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(repeats, "MERGE_BYTES", merge_bytes)
    monkeypatch.setattr(repeats, "COMPARED", 100)
    monkeypatch.setattr(repeats, "ANCHORED_BYTES", run_bytes // 3)
    texts = odd_texts()
    got = repeats.repeat_digests(table([(*r, 1) for r in texts], "doc_id long, text string, start int")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(texts) and len(got) == len(texts)


def test_sample_documents_equal_brute_force(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in repeats.repeat_digests(docs).collect()}
    assert got == plain([(r.doc_id, r.text) for r in docs.collect()])


def test_one_long_run_of_equal_characters(table):
    texts = [(1, "x" * 60_000), (2, "a" * 60 + "x" * 60)]
    got = repeats.repeat_digests(table(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(texts)


def test_indentation_does_not_gather_most_suffixes(table):
    rnd = random.Random(8)
    lines = ["".join(rnd.choices("abcdefghij_(.", k=rnd.randrange(6, 30))) for _ in range(20_000)]
    texts = ["\n".join(" " * 4 * rnd.randrange(2, 6) + rnd.choice(lines) for _ in range(40)).encode() for _ in range(300)]
    frequent = repeats.frequent_strings(table([(t.decode(),) for t in texts], "text string"))
    largest = []
    for known in (np.zeros(repeats.SLOTS, bool), frequent):
        found = repeats.anchored_suffixes(texts, np.arange(len(texts)), known)
        _, counts = np.unique(found.keys[:, : repeats.GRAM], axis=0, return_counts=True)
        largest.append(counts.max() / counts.sum())
    assert largest[1] < 0.02 < largest[0]


def test_loser_tree_merges_runs_and_finds_common_prefixes():
    rnd = random.Random(5)
    for count in (1, 2, 3, 7, 16):
        keys = [np.array(sorted(bytes(rnd.choices(b"ab", k=repeats.KEY)) for _ in range(rnd.randrange(40))), f"S{repeats.KEY}") for _ in range(count)]
        runs = [k.view(np.uint8).reshape(-1, repeats.KEY) for k in keys]
        order, shared = repeats.merge([([*map(bytes, r)], repeats.common_prefixes(r).tolist()) for r in runs])
        sources = [iter(map(bytes, r)) for r in runs]
        merged = [next(sources[i]) for i in order]
        assert merged == sorted(b for r in runs for b in map(bytes, r))
        assert shared == [0] * bool(merged) + [len(os.path.commonprefix(p)) for p in zip(merged, merged[1:])]


def test_cutting_keeps_columns_and_whole_characters(table):
    passage = "é" * 40  # 80 bytes
    rows = [(1, passage, "a"), (2, f"start {passage}é end", "b"), (3, None, "c"), (None, passage, "d")]
    got = repeats.cut_repeats(table(rows, "doc_id long, text string, repeats string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, passage, "a"), (2, "start  end", "b"), (3, None, "c"), (None, passage, "d")], key=str)


def test_texts_under_one_id_are_left_alone(table):
    passage, other = "the same passage in several documents " * 3, "text that occurs nowhere else at all " * 4
    rows = [(1, passage), (2, passage + "!"), (2, passage + "!"), (3, passage + other), (3, other + passage)]
    got = [(r.doc_id, r.n_removed) for r in repeats.repeat_digests(table(rows, "doc_id long, text string")).collect()]
    assert sorted(got) == [(1, 0), (2, len(passage)), (2, len(passage)), (3, 0), (3, 0)]


def test_empty_table_gives_no_rows(table):
    assert repeats.repeat_digests(table([], "doc_id long, text string")).collect() == []
