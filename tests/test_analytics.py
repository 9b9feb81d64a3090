"""Queries whose results are approximate or learned, checked by their bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from tesela.plans import text_jobs
from tesela.plans.text_jobs import count_words
from tesela.plans.trip_jobs import cleaned_trips
from tesela.sources.tables import read_table


def test_approx_distinct_words_within_three_percent(spark, sf001):
    lines = read_table(spark, sf001, "corpus_lines")
    exact = count_words(lines)
    row = text_jobs.approx_distinct_words(spark, sf001).first()
    assert row.tokens == exact.agg(F.sum("total")).first()[0]
    vocab = exact.count()
    assert abs(row.words - vocab) <= 0.03 * vocab


def test_approx_top_words_meets_its_bounds(spark, sf001):
    exact = {r.word: r.total for r in count_words(read_table(spark, sf001, "corpus_lines")).collect()}
    n = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    got = {r.word: r.total for r in text_jobs.approx_top_words(spark, sf001).collect()}
    assert len(got) <= 100
    for word, total in exact.items():
        if total > c100 + n / 1000:
            assert word in got
    for word, total in got.items():
        assert abs(total - exact[word]) <= n / 1000


def test_approx_percentiles_land_near_their_ranks(spark, sf001):
    import bisect
    import math

    from tesela.plans.trip_jobs import approx_percentiles_by_hour_report

    trips = cleaned_trips(spark, sf001)
    totals = {}
    for r in trips.select("pickup_hour", "total_amount").collect():
        totals.setdefault(r.pickup_hour, []).append(r.total_amount)
    for row in approx_percentiles_by_hour_report(trips).collect():
        values = sorted(totals[row.pickup_hour])
        n = len(values)
        assert row.trips == n
        for p, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            low = bisect.bisect_left(values, got) + 1
            high = bisect.bisect_right(values, got)
            assert low <= high, "reported value is not one of the hour's totals"
            assert low - 0.01 * n <= target <= high + 0.01 * n
