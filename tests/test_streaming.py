"""Streams: a restart after a stop neither loses nor double-counts rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tesela.operators.incremental import read_index, read_wordcounts
from tesela.plans.text_jobs import build_inverted_index, count_words
from tesela.plans.trip_jobs import clean_trips
from tesela.plans.trip_pipeline import read_clean_trips
from tesela.sources.tables import read_table
from tesela.sources.trips import bind_positional
from tesela.streaming.text_streams import inverted_index_stream, word_count_stream
from tesela.streaming.trip_streams import clean_append_stream


def split_files(df, folder, parts):
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_word_count_stream_survives_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "corpus_lines")
    staging = os.path.join(scratch, "staging")
    files = split_files(lines, staging, 4)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, name in enumerate(files):
        os.link(os.path.join(staging, name), os.path.join(source, name))
        # Each run stops after the files present; the next run resumes from the checkpoint.
        word_count_stream(spark, source, table, ckpt).awaitTermination()
        if i == 1:
            index_root = os.path.join(scratch, "index")
            inverted_index_stream(spark, source, index_root, os.path.join(scratch, "ickpt")).awaitTermination()
    got = read_wordcounts(spark, table)
    want = count_words(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    partial = lines.where(F.input_file_name().isNotNull())
    assert partial.count() == lines.count()
    idx = read_index(spark, index_root)
    assert idx.count() > 0


def test_clean_append_stream_survives_restart(spark, sf001, scratch):
    raw = bind_positional(read_table(spark, sf001, "trip_records"))
    staging = os.path.join(scratch, "staging")
    files = split_files(raw, staging, 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for name in files:
        os.link(os.path.join(staging, name), os.path.join(source, name))
        clean_append_stream(spark, source, table, ckpt).awaitTermination()
    clean_append_stream(spark, source, table, ckpt).awaitTermination()
    got = read_clean_trips(spark, table)
    want = clean_trips(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_index_stream_equals_batch(spark, sf001, scratch):
    lines = read_table(spark, sf001, "corpus_lines")
    source = os.path.join(scratch, "src")
    split_files(lines, source, 3)
    root = os.path.join(scratch, "ix")
    inverted_index_stream(spark, source, root, os.path.join(scratch, "ck"), files_per_batch=1).awaitTermination()
    got = {r.word: r.docs for r in read_index(spark, root).collect()}
    want = {r.word: r.docs for r in build_inverted_index(lines).collect()}
    assert got == want


def test_window_streams_survive_restart(spark, sf001, scratch):
    from tesela.plans.trip_jobs import clean_trips
    from tesela.streaming.trip_streams import hourly_windows_stream, read_hourly_windows, read_sliding_zones, sliding_zone_stream

    raw = bind_positional(read_table(spark, sf001, "trip_records"))
    staging = os.path.join(scratch, "staging")
    files = split_files(raw, staging, 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    hourly, sliding = os.path.join(scratch, "hourly"), os.path.join(scratch, "sliding")
    for name in files:
        os.link(os.path.join(staging, name), os.path.join(source, name))
        hourly_windows_stream(spark, source, hourly, os.path.join(scratch, "hck")).awaitTermination()
        sliding_zone_stream(spark, source, sliding, os.path.join(scratch, "sck")).awaitTermination()
    cleaned = clean_trips(raw, extra=["pulocationid"]).where(F.col("pickup_ts").isNotNull())
    got = read_hourly_windows(spark, hourly)
    assert got.agg(F.sum("trips")).first()[0] == cleaned.count()
    assert got.count() == cleaned.select(F.date_trunc("hour", "pickup_ts")).distinct().count()
    slid = read_sliding_zones(spark, sliding)
    assert slid.agg(F.sum("trips")).first()[0] == 4 * cleaned.count()
