"""Refreshes read only what changed and equal a full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tesela.plans import trip_jobs
from tesela.plans.refresh_jobs import read_corpus_words, refresh_corpus, refresh_trip_reports
from tesela.plans.text_jobs import build_inverted_index, count_words
from tesela.sources.tables import read_table
from tesela.sources.trips import RAW_NAMES

LINES = "path string, line_no int, line string"


def rebuilt(lines):
    once = lines.dropDuplicates(["path", "line_no"])
    return {r.word: (r.total, r.docs) for r in count_words(once).join(build_inverted_index(once), "word").collect()}


def test_unchanged_versions_are_not_counted(spark, scratch):
    versions = spark.createDataFrame([("/a", 1), ("/b", 1)], "path string, version bigint")
    refresh_corpus(spark.createDataFrame([("/a", 1, "uno"), ("/b", 1, "dos")], LINES), scratch + "/w", "1", versions)
    # The text of /a differs, but its version says that it need not be read.
    later = versions.withColumn("version", F.when(F.col("path") == "/b", 2).otherwise(1).cast("long"))
    refresh_corpus(spark.createDataFrame([("/a", 1, "otro"), ("/b", 1, "tres")], LINES), scratch + "/w", "2", later)
    assert {r.word for r in read_corpus_words(spark, scratch + "/w").collect()} == {"uno", "tres"}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reports_after_a_delivery_equal_fresh_ones(spark, sf001, scratch):
    raw = read_table(spark, sf001, "trip_records")
    seconds = F.try_to_number(F.substring("tpep_pickup_datetime", 1, 10), F.lit("9999999999"))
    january = F.coalesce((seconds >= 1767225600) & (seconds < 1769904000), F.lit(False))
    refresh_trip_reports(raw.where(~january | (F.col("vendorid") == 1)), scratch + "/r")
    for _ in range(2):
        found = refresh_trip_reports(raw.where(january), scratch + "/r")
    trips = trip_jobs.clean_trips(raw)
    assert rows(found["trips_summary"]) == rows(trip_jobs.summary_report(trips))
    assert rows(found["trips_by_hour"]) == rows(trip_jobs.by_hour_report(trips))
    assert rows(found["trips_payment_share"]) == rows(trip_jobs.payment_share_report(trips))
    assert rows(found["trips_most_expensive"]) == rows(trip_jobs.most_expensive_report(trips))
    means = dict(trip_jobs.year_hourly_avg_report(trips).collect())
    assert dict(found["trips_year_hourly_avg"].collect()) == pytest.approx(means)
    # A month delivered anew without a single valid trip no longer counts.
    refused = raw.where(january).withColumn("total_amount", F.lit(-1.0)).select(*RAW_NAMES)
    left = refresh_trip_reports(refused, scratch + "/r")["trips_summary"].first().trips
    assert left == trip_jobs.clean_trips(raw.where(~january)).count()
