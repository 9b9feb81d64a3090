"""Relations that must hold between the jobs' results."""

from __future__ import annotations

from pyspark.sql import functions as F

from tesela.plans import text_jobs as tx
from tesela.plans import trip_jobs as tj


def test_word_count_and_index_share_their_words(spark, sf001):
    counts = tx.wordcount_spanish(spark, sf001).select("word")
    index = tx.inverted_index_spanish(spark, sf001).select("word")
    assert counts.exceptAll(index).count() == 0 and index.exceptAll(counts).count() == 0


def test_document_frequency_is_posting_length(spark, sf001):
    df = tx.document_frequency(spark, sf001)
    index = tx.inverted_index_spanish(spark, sf001).select("word", F.size("docs").cast("bigint").alias("docs"))
    assert df.exceptAll(index).count() == 0 and index.exceptAll(df).count() == 0


def test_doc_and_collection_counts_add_up_to_word_counts(spark, sf001):
    total = tx.wordcount_spanish(spark, sf001).agg(F.sum("total")).first()[0]
    assert tx.doc_word_counts(spark, sf001).agg(F.sum("count")).first()[0] == total
    assert tx.wordcount_by_collection(spark, sf001).agg(F.sum("total")).first()[0] == total
    stats = tx.corpus_file_stats(spark, sf001).agg(F.sum("words")).first()[0]
    assert stats <= total


def test_trip_reports_add_up_to_the_summary(spark, sf001):
    trips = tj.trips_summary(spark, sf001).first().trips
    assert tj.trips_by_hour(spark, sf001).agg(F.sum("trips")).first()[0] == trips
    assert tj.trips_monthly_summary(spark, sf001).agg(F.sum("trips")).first()[0] == trips
    assert tj.trips_vendor_summary(spark, sf001).agg(F.sum("trips")).first()[0] == trips
    share = tj.trips_payment_share(spark, sf001).agg(F.sum("trips"), F.sum("pct")).first()
    assert share[0] == trips and abs(share[1] - 100.0) < 0.05


def test_quarantine_and_clean_account_for_every_raw_row(spark, sf001):
    from tesela.sources.tables import read_table

    raw = read_table(spark, sf001, "trip_records").count()
    kept = tj.trips_clean(spark, sf001).count()
    assert kept + tj.trips_quarantine(spark, sf001).count() == raw
    report = {r.rule: r.rows for r in tj.trips_quality_report(spark, sf001).collect()}
    assert report["kept"] == kept
    assert report["repeated_row"] == raw - tj.trips_dedup(spark, sf001).count()


def test_year_report_matches_hourly_report_on_one_year(spark, sf001):
    year = {r.pickup_hour: r.avg_amount for r in tj.trips_year_hourly_avg(spark, sf001, "2026").collect()}
    trips = tj.cleaned_trips(spark, sf001).where(F.col("year") == "2026")
    hourly = {r.pickup_hour: r.m for r in trips.groupBy("pickup_hour").agg(F.avg("total_amount").alias("m")).collect()}
    assert year.keys() == hourly.keys()
    for h, m in hourly.items():
        assert abs(year[h] - m) < 1e-9
