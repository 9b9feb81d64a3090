"""Inputs laid out or ordered in ways that once lost rows or changed results."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from tesela.operators.mapreduce import custom_map, custom_reduce
from tesela.plans import text_jobs, trip_jobs, trip_pipeline
from tesela.sources.tables import store_table
from tesela.streaming import text_streams, trip_streams


@pytest.fixture()
def part_files(spark, sf001, scratch):
    """The sample tables as folders of part files, trips under other column names."""
    spark.read.parquet(f"{sf001}/corpus_lines.parquet").limit(3000).repartition(3).write.parquet(f"{scratch}/corpus_lines.parquet")
    trips = spark.read.parquet(f"{sf001}/trip_records.parquet").limit(3000)
    trips.toDF(*[f"c{i}" for i in range(len(trips.columns))]).repartition(3).write.parquet(f"{scratch}/trip_records.parquet")
    return scratch


def test_streams_read_folders_and_bind_trips_by_position(spark, part_files):
    words = text_streams.streaming_wordcount(spark, part_files)
    assert sorted(words.collect()) == sorted(text_jobs.wordcount_spanish(spark, part_files).collect())
    cleaned = trip_streams.trips_stream_clean_append(spark, part_files)
    assert cleaned.count() == trip_jobs.trips_clean(spark, part_files).count() > 0


@pytest.mark.parametrize("fmt", ["parquet", "tsv", "table"])
def test_overwriting_leaves_no_old_partitions(spark, sf001, scratch, fmt):
    trips = trip_jobs.trips_clean(spark, sf001)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for rows in (trips, trips.where("month = '01'")):
            if fmt == "table":
                stored = store_table(rows, "overwritten_trips", f"{scratch}/t", ["year", "month"])
            else:
                trip_pipeline.write_clean_trips(rows, f"{scratch}/t", fmt)
                stored = trip_pipeline.read_clean_trips(spark, f"{scratch}/t", fmt)
            assert {r.month for r in stored.select("month").distinct().collect()} == {r.month for r in rows.select("month").distinct().collect()}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_a_doc_without_words_counts_in_tfidf(spark):
    lines = spark.createDataFrame([("/a.txt", 1, "uno"), ("/b.txt", 1, "dos"), ("/c.txt", 1, "12 34")], "path string, line_no int, line string")
    scores = {r.word: r.score for r in text_jobs.tfidf_top_terms_job(lines).collect()}
    assert scores == {"uno": pytest.approx(math.log(3)), "dos": pytest.approx(math.log(3))}


def test_partial_counts_add_up_in_any_order(spark):
    top = 2**63 - 1
    for counts in ([top, 1, -5], [top, -5, 1]):
        shards = spark.createDataFrame([("s", i, f"k\t{n}") for i, n in enumerate(counts)], "shard string, line_no int, record string")
        assert text_jobs.merge_partial_counts_job(shards.coalesce(1)).collect() == [("k", top - 4)]


def test_map_and_reduce_keep_null_keys_together_and_integers_exact(spark):
    big = 2**53 + 1
    rows = spark.createDataFrame([(None, big), (1, None), (None, 3), (1, big)], "k long, v long")
    pairs = custom_map(rows, lambda k, v: [(k, v)], ["k", "v"], "bigint", "bigint")
    got = custom_reduce(pairs, lambda k, values: [(k, sorted(map(str, values)))], "key long, found array<string>").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, [str(big), "None"]), (None, ["3", str(big)])], key=str)
