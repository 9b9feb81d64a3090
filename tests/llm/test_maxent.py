"""Exact counts and base scores, proper probabilities and held-out gain."""

from __future__ import annotations

import math
import os
import pickle
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tesela.llm import maxent


def words(text):
    out = "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text or "")
    return [w for w in out.split(" ") if w] + [None]


@pytest.mark.parametrize("frequent", [1 << 18, 40])
def test_counts_and_base_scores_are_exact_and_all_rows_return(table, monkeypatch, frequent):
    monkeypatch.setattr(maxent, "FREQUENT_WORDS", frequent)
    rnd = random.Random(frequent)
    vocabulary = [f"word{i}" for i in range(300)] + ["É", "É", "Of", "of", "\x1c", "x" * 200]
    texts = [None, "", " \n", "of"] + [" \t".join(rnd.choices(vocabulary, k=rnd.randrange(1, 90))) for _ in range(150)]
    rows = [(i, t, 1.0) for i, t in enumerate(texts)] + [(20, texts[20], 1.0), (20, texts[21], 1.0), (None, "of", 1.0)]
    docs = table(rows, "doc_id long, text string, score double")
    got = maxent.score(docs, F.coalesce(F.col("doc_id") % 3 == 0, F.lit(True))).collect()
    training = Counter(w for i, t, _ in rows if i is not None and i % 3 for w in words(t))
    total = training.total()

    def expected(i, text):
        base = sum(math.log10((training[w] + 1) / (total + len(training) + 1)) for w in words(text))
        return (i, i is None or i % 3 == 0, len(words(text)), sum(training[w] > 0 for w in words(text)), total, round(base, 6))

    found = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got]
    assert Counter(found) == Counter(expected(i, t) for i, t, _ in rows)
    assert all(r.score < 0 for r in got)


def test_probabilities_of_the_next_word_add_up_to_one(table):
    rnd = random.Random(3)
    known = [f"{a}{b}" for a in "abcdef" for b in ("ing", "ly", "ed", "s")]
    docs = [(i, " ".join(rnd.choices(known, k=30))) for i in range(60)]
    probes = [(1000, "aing"), *((2000 + i, f"aing {w}") for i, w in enumerate(known))]
    scored = maxent.score(table(docs + probes, "doc_id long, text string"), F.col("doc_id") >= 1000).collect()
    score = {r.doc_id: r.score for r in scored}
    # log10 P(aing w end) summed over w, against P(aing): words known in training hold nearly all the rest.
    after = sum(10 ** score[2000 + i] for i in range(len(known)))
    assert 0 < after < 1 and 0 < 10 ** score[1000] < 1
    contexts = np.arange(maxent.CLASSES**2, dtype=np.uint64)
    weights = np.random.default_rng(1).standard_normal((maxent.WEIGHT_ROWS, maxent.CLASSES)).astype(np.float32)
    assert np.allclose(np.exp(maxent.log_softmax(weights[maxent.feature_rows(contexts)].sum(axis=0))).sum(axis=1), 1, atol=1e-4)


def test_words_of_a_class_share_one_after_any_words(table):
    rnd = random.Random(8)
    known = [f"{rnd.randrange(10**6)}{e}" for e in ("ing", "ted") for _ in range(80)]
    follower = dict(zip(known, rnd.sample(known, len(known))))
    texts = []
    for _ in range(300):
        text = [rnd.choice(known)]
        while len(text) < 20:
            text.append(follower[text[-1]] if rnd.random() < 0.6 else rnd.choice(known))
        texts.append(" ".join(text))
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    counts = maxent.count_words(docs).cache()
    lexicon = maxent.build_lexicon(counts)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    counted = maxent.count_pairs(docs, shared).cache()
    reader = maxent.Reader(lexicon)
    seen = Counter(pair for t in texts for keys in maxent.pair_keys(*reader.read([t])[1:4])[1] for pair in keys.tolist())
    contexts = Counter()
    for pair, count in seen.items():
        contexts[pair | maxent.ANY_WORD] += count
    assert {r.pair: r["count"] for r in counted.collect()} == {k: c for k, c in [*seen.items(), *contexts.items()] if c > 1}
    pairs = maxent.train_pairs(counted, lexicon)
    assert len(pairs.keys) > 100

    def gains(first, second, words):
        texts = [f"{first} {second} {w}" for w in words]
        _, starts, number, classes, _ = reader.read(texts)
        chosen, keys = maxent.pair_keys(starts, number, classes)
        last = np.searchsorted(chosen, starts + 2)
        return number[starts + 2], classes[starts + 2], 10 ** maxent.pair_gain(pairs, keys)[last]

    for first, second in zip(known[:40], known[40:80]):
        for ending in ("ing", "ted"):
            words = [w for i, w in enumerate(known) if w.endswith(ending) and reader.read([w])[3][0] > maxent.SINGLE_WORDS]
            number, classes, gain = gains(first, second, [*dict.fromkeys(words), "unseen" + ending])
            share = (lexicon.counts[number[:-1]] - lexicon.discount) / (lexicon.class_total[classes[0]] + 1)
            assert math.isclose(share @ gain[:-1] + (1 - share.sum()) * gain[-1], 1, rel_tol=1e-4)
    usual = [w for w in known if reader.read([follower[w]])[3][0] > maxent.SINGLE_WORDS]
    assert np.mean([gains(known[0], w, [follower[w]])[2][0] for w in usual]) > 5


def test_held_out_texts_score_far_above_word_frequencies(spark, data_root):
    got = maxent.language_model_scores(spark, os.path.join(data_root, "sf0.1"))
    rows = got.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens"), F.count("*")).first()
    print("log10 per token:", rows[0] / rows[2], "by frequency:", rows[1] / rows[2])
    assert rows[0] / rows[2] > rows[1] / rows[2] + 0.7
    ids = {r.doc_id for r in got.where("held_out").collect()}
    assert ids and all(zlib.crc32(str(i).encode()) % 7 == 2 for i in ids)


def test_empty_table_and_no_training_texts(table):
    assert maxent.score(table([], "doc_id long, text string"), F.lit(False)).collect() == []
    got = maxent.score(table([(1, "a b"), (2, None)], "doc_id long, text string"), F.lit(True)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}
    assert all(math.isfinite(r.score) for r in got)


def test_pairs_are_added_up_over_blocks_and_travel_as_arrays(table, monkeypatch):
    monkeypatch.setattr(maxent, "BLOCK_TOKENS", 400)
    monkeypatch.setattr(maxent, "PAIRS_AT_ONCE", 500)
    monkeypatch.setattr(maxent, "BATCH_CHARS", 1000)
    rnd = random.Random(5)
    texts = [" ".join(f"{rnd.randrange(90)}ing" for _ in range(rnd.randrange(40))) for _ in range(200)]
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    lexicon = maxent.build_lexicon(maxent.count_words(docs).cache())
    counted = maxent.count_pairs(docs, docs.sparkSession.sparkContext.broadcast(lexicon))
    reader, seen = maxent.Reader(lexicon), Counter()
    for keys in maxent.pair_keys(*reader.read(texts)[1:4])[1]:
        seen.update(keys.tolist())
        seen.update((keys | maxent.ANY_WORD).tolist())
    rows = counted.collect()
    assert len(rows) == len({r.pair for r in rows}) > 100
    assert {r.pair: r["count"] for r in rows} == {k: c for k, c in seen.items() if c > 1}
    assert "hashpartitioning(pair" not in counted._jdf.queryExecution().toString()


def test_weights_of_pairs_are_found_without_searching_all_of_them(monkeypatch):
    rnd = np.random.default_rng(6)
    keys = np.unique(rnd.integers(0, 1 << 47, 20_000))
    weights = rnd.standard_normal(len(keys)).astype(np.float32)
    pairs, searched, search = maxent.Pairs.index(keys, weights), [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda among, sought, *how: searched.append(len(sought)) or search(among, sought, *how))
    asked = rnd.permutation(np.concatenate([keys, keys + 1, keys | maxent.ANY_WORD]))
    known = dict(zip(keys.tolist(), weights.tolist()))
    assert pairs.of(asked).tolist() == [known.get(k, 0.0) for k in asked.tolist()]
    assert sum(searched) < len(asked) / 3
    for few in (0, 1, 2):
        assert maxent.Pairs.index(keys[:few], weights[:few]).of(keys[:3]).tolist() == [*weights[:few].tolist(), *[0.0] * (3 - few)]


def test_weights_of_pairs_are_reached_in_tasks_and_sent_without_slots(spark):
    words, partners, own = 200, 1000, 60
    lexicon = maxent.Lexicon([], np.full(words, 1000), [], 1_000_000, words, 0.5, np.full(maxent.CLASSES, 1e6), np.full(maxent.CLASSES, words))
    context = ((F.lit(1 << maxent.WORD_BITS) + F.col("partner")) * maxent.CLASSES + own) * (1 << maxent.WORD_BITS)
    seen = spark.range(words * partners).select((F.col("id") % partners).alias("partner"), F.floor(F.col("id") / partners).alias("word"))
    pairs = seen.select((context + F.col("word")).alias("pair"), (2 + F.col("word") % 5).alias("count"))
    contexts = spark.range(partners).withColumnRenamed("id", "partner").select(context + maxent.ANY_WORD, F.lit(words * 4).cast("long"))
    counts = pairs.union(contexts).cache()
    assert counts.count() == (words + 1) * partners
    tracemalloc.start()
    try:
        trained = maxent.train_pairs(counts, lexicon)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(trained.keys) == (words + 1) * partners and (np.diff(trained.keys) > 0).all()
    assert peak < 60 * len(trained.keys)
    assert len(pickle.dumps(trained)) < 13 * len(trained.keys)
    share, size = 999.5 / 1_000_001, words * 4 + 1
    wanted = np.array([(2 + w % 5 - 0.9 + share) / size for w in range(words)])
    others = math.log((1 - wanted.sum()) / (1 - words * share))
    assert np.allclose(trained.weights.reshape(partners, -1), [*np.log(wanted / share) - others, others], atol=1e-5)
