"""Sketch estimates against exact shingle sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tesela.llm import sketches


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_the_contained_share(table):
    rnd = random.Random(8)
    rows = []
    for size in (400, 2000, 8000):
        for share in (0.0, 0.3, 0.8, 1.0):
            long = [f"w{rnd.randrange(9000)}" for _ in range(size * 5)]
            short = long[: int(size * share)] + [f"v{rnd.randrange(9000)}" for _ in range(size - int(size * share))]
            rows.append((" ".join(short), "\n ".join(long)))
    df = table(rows, "a string, b string").select("a", "b", sketches.likeness(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))).alias("found"))
    for r in df.collect():
        a, b = shingles(r.a), shingles(r.b)
        assert abs(r.found - len(a & b) / len(a)) < 0.2


def test_merging_gives_the_sketch_of_all_shingles(table):
    rnd = random.Random(9)
    texts = [None, "", "one", "One  two", "one two three four five six"] + [" ".join(f"w{rnd.randrange(50)}" for _ in range(n)) for n in (9, 40, 300)]
    rows = table([(i, t) for i, t in enumerate(texts)], "id int, text string").select("id", "text", sketches.sketch(F.col("text")).alias("s"))
    pairs = rows.alias("x").join(rows.alias("y"), F.col("x.id") <= F.col("y.id")).select(
        F.col("x.text").alias("a"), F.col("y.text").alias("b"), F.col("x.s").alias("sa"), F.col("y.s").alias("sb"), sketches.merged(F.col("x.s"), F.col("y.s")).alias("m")
    )
    for r in pairs.collect():
        low = sorted({h for h in r.sa + r.sb if h < 2**32})
        assert r.m == (low or [min(r.sa + r.sb)])
        assert r.sa == sorted(set(r.sa)) and r.sa
        if shingles(r.a) == shingles(r.b):
            assert r.sa == r.sb


def test_a_sketch_keeps_the_stated_fraction(table):
    text = " ".join(str(i) for i in range(40_000))
    size = table([(text,)], "text string").select(F.size(sketches.sketch(F.col("text")))).first()[0]
    assert abs(size / 40_000 - 1 / 2) < 0.01


def test_short_texts_meet_their_edited_copies(table):
    rnd = random.Random(10)
    texts = [[f"w{rnd.randrange(9000)}" for _ in range(12)] for _ in range(400)]
    rows = table([(" ".join(t), " ".join([*t[:-1], "edited"])) for t in texts], "a string, b string")
    near = rows.where(sketches.likeness(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))) > 0)
    assert near.count() > 0.95 * len(texts)
