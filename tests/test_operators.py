"""Operators checked against brute force, exact round trips or invariants."""

from __future__ import annotations

import glob
import itertools
import math
import os

import numpy as np
from pyspark.sql import functions as F

from tesela.operators.graph import pagerank
from tesela.operators.incremental import merge_index_batch, merge_wordcount_batch, read_index, read_wordcounts
from tesela.operators.mapreduce import custom_map, custom_reduce, each_once, map_reduce, sum_values
from tesela.operators.similarity import similar_pairs
from tesela.plans.text_jobs import build_inverted_index, count_words, file_shingles
from tesela.sources.tables import read_table


def test_reduce_sees_every_value_of_a_hot_key(spark):
    pairs = spark.range(0, 200_000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"),
        F.col("id").alias("value"),
    )

    def count_and_sum(key, values):
        n = s = 0
        for v in values:
            n += 1
            s += v
        yield key, n, s

    out = custom_reduce(pairs, count_and_sum, "key string, n bigint, s bigint", partitions=4)
    hot = out.where(F.col("key") == "hot").first()
    expected = pairs.where(F.col("key") == "hot").agg(F.count("*"), F.sum("value")).first()
    assert (hot.n, hot.s) == (expected[0], expected[1])
    assert out.count() == pairs.select("key").distinct().count()


def test_sorted_values_let_a_reducer_drop_repeats_of_a_hot_key(spark):
    ids = F.col("id")
    pairs = spark.range(0, 200_000).repartition(5).select(
        F.when(ids % 10 < 7, F.lit("hot")).otherwise((ids % 100).cast("string")).alias("key"), (ids * 7919 % 1000).alias("value")
    )
    for combiner in (None, each_once):
        out = custom_reduce(pairs, each_once, pairs.schema, combiner=combiner, sort_values=True)
        want = pairs.distinct()
        assert out.count() == want.count() and out.exceptAll(want).count() == 0


def test_map_reduce_matches_builtin_count(spark, sf001):
    lines = read_table(spark, sf001, "corpus_lines")

    def mapper(line):
        for w in (line or "").split():
            yield w, 1

    got = map_reduce(lines, mapper, ["line"], sum_values, "key string, total bigint", value_type="bigint")
    want = lines.select(F.explode(F.split(F.col("line"), r"[ \t\n\x0B\f\r]+")).alias("key")).where(F.col("key") != "")
    want = want.groupBy("key").agg(F.count("*").alias("total"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_map_emits_nothing_for_empty_lines(spark):
    df = spark.createDataFrame([("",), (None,)], "line string")
    assert custom_map(df, lambda line: [], ["line"]).count() == 0


def test_incremental_merges_equal_one_shot_and_ignore_replays(spark, sf001, scratch):
    lines = read_table(spark, sf001, "corpus_lines")
    paths = [r.path for r in lines.select("path").distinct().orderBy("path").collect()]
    counts, index = scratch + "/wc", scratch + "/ix"
    for i in (0, 1, 0):
        batch = lines.where(F.col("path").isin(paths[i::2]))
        merge_wordcount_batch(batch, f"b{i}", counts)
        merge_index_batch(batch, f"b{i}", index)
    want = count_words(lines)
    got = read_wordcounts(spark, counts)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert dict(read_index(spark, index).collect()) == dict(build_inverted_index(lines).collect())


def brute_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    pos = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[pos[u], pos[v]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    # A small made-up graph with a self-loop, repeated edges and dangling nodes.
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 3, 1), (1, 4, 1), (4, 5, 2), (2, 6, 1), (1, 2, 1)]
    df = spark.createDataFrame(edges, "src int, dst int, w long")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for k in want:
        assert math.isclose(got[k], want[k], abs_tol=1e-9)


def test_near_duplicates_match_brute_force(spark):
    # Made-up files: two exact copies, a near copy, and unrelated text.
    base = [f"la casa del pueblo tiene una puerta numero {w}" for w in "uno dos tres cuatro cinco seis siete ocho".split()]
    near = base[:7] + ["la casa del pueblo tiene una ventana grande"]
    other = [f"otro texto distinto sobre el mar y el cielo {w}" for w in "uno dos tres cuatro".split()]
    files = {"/x/a.txt": base, "/y/a.txt": base, "/x/near.txt": near, "/x/other.txt": other, "/x/empty.txt": ["", "¡!"]}
    rows = [(p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    shingles = file_shingles(lines)
    sets = {}
    for r in shingles.collect():
        sets.setdefault(r.doc, set()).add(r.sh)
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.5:
            want[(a, b)] = j
    got = {(r.doc_a, r.doc_b): r.similarity for r in similar_pairs(shingles, threshold=0.5).collect()}
    assert got.keys() == want.keys()
    for k, j in want.items():
        assert math.isclose(got[k], j)
    assert "/x/empty.txt" not in sets


def test_shingles_cross_line_breaks(spark):
    lines = spark.createDataFrame(
        [("/f", 1, "uno dos"), ("/f", 2, ""), ("/f", 3, "tres"), ("/f", 4, "cuatro cinco")], "path string, line_no int, line string"
    )
    n = file_shingles(lines).count()
    assert n == 3


def test_shingles_do_not_depend_on_block_size(spark, sf001):
    lines = read_table(spark, sf001, "corpus_lines")
    small = file_shingles(lines, block=7)
    large = file_shingles(lines, block=1_000_000)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
