"""Held-out accuracy of importance resampling, and its exact cut."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tesela.llm import quality
from tesela.llm.tables import kth_largest


def test_held_out_labels_are_told_apart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    shown, hidden = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    decided = quality.Resampler(docs, shown).decisions()
    rows = decided.join(hidden, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("double")).alias("kept"))
    kept = {r.quality: r.kept for r in rows.collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1


@pytest.mark.parametrize("k", [1, 2, 500, 1999, 2005])
def test_kth_largest_is_exact(table, k):
    rnd = random.Random(k)
    values = [rnd.choice([rnd.random(), rnd.gauss(0, 1e6), 3.0]) for _ in range(2000)] + [3.0] * 5
    assert kth_largest(table([(v,) for v in values], "v double"), "v", k) == sorted(values, reverse=True)[k - 1]


def test_odd_rows_and_extra_columns_survive(table):
    texts = [None, "", "ab", "plain words here", "plain words here", "x" * 50_000]
    docs = table([(i, t, 1.5, "r") for i, t in enumerate(texts)] + [(None, "no id", 0.0, None)], "doc_id long, text string, weight double, row string")
    labels = table([(0, 1, 0), (3, 1, None), (4, None, 0), (5, 0, 0)], "doc_id long, quality int, toxic int")
    long_enough = docs.where("octet_length(text) >= 4")
    everything = quality.Resampler(docs, labels, share=1.0)
    assert sorted(map(str, everything.kept(docs).collect())) == sorted(map(str, long_enough.collect()))
    assert {r.doc_id for r in everything.decisions().where("NOT kept AND weight IS NULL").collect()} == {0, 1, 2}
    half = quality.Resampler(docs, labels, share=0.5)
    chosen = {r.doc_id for r in half.decisions().where("kept").collect()}
    assert {r.doc_id for r in half.kept(docs).collect()} == chosen and len(chosen) == 2
    assert quality.Resampler(docs, labels.where("quality = 7")).decisions().where("kept").count() == 4


def test_empty_table_gives_no_rows(table):
    docs, labels = table([], "doc_id long, text string"), table([], "doc_id long, quality int, toxic int")
    assert quality.Resampler(docs, labels).decisions().collect() == []
