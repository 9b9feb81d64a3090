"""Trip cleaning and the five reports on a small hand-made raw trip table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tesela.plans import trip_jobs as tj
from tesela.sources.trips import RAW_SCHEMA


def epoch(ts: str, unit: str = "s") -> str:
    t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return {"s": str(micros // 1_000_000), "ms": str(micros // 1000), "us": str(micros)}[unit]


def raw_row(pickup, passengers, distance, payment, total, dropoff="2026-01-09 00:00:00"):
    return (1, pickup, None if dropoff is None else epoch(dropoff), passengers, distance, 1, "N", 161, 70,
            payment, 10.0, 0.0, 0.5, 0.0, 0.0, 1.0, total, 2.5)


# Eleven raw trips: six kept, five dropped by the cleaning rules.
ROWS = [
    raw_row(epoch("2026-01-05 18:10:00"), 1, 2.5, 1, 20.00),
    raw_row(epoch("2026-01-05 18:59:59.999999", "us"), 2, 4.0, 1, 30.50),
    raw_row(epoch("2026-01-06 00:00:00", "ms"), None, 1.25, 0, 12.25, dropoff=None),
    raw_row(epoch("2026-02-01 07:30:00"), 3, 18.0, 2, 95.00),
    raw_row(epoch("2025-12-31 23:50:00"), 1, 5.0, 1, 30.50),
    raw_row(epoch("2026-01-07 18:00:00"), 1, 3.0, None, 15.00),
    raw_row(None, 1, 1.0, 1, 10.00),
    raw_row(epoch("2026-01-08 09:00:00"), 1, 0.0, 1, 500.00),
    raw_row(epoch("2026-01-08 10:00:00"), 1, 2.0, 4, -5.00),
    raw_row(epoch("2026-01-08 11:00:00"), 1, None, 1, 10.00),
    raw_row(epoch("2026-01-08 12:00:00"), 1, 2.0, 3, 0.00),
]


@pytest.fixture()
def trips(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    return tj.clean_trips(raw)


def test_clean_keeps_six_and_partitions(trips):
    keys = sorted((r.year, r.month) for r in trips.collect())
    assert keys == [("2025", "12"), ("2026", "01"), ("2026", "01"), ("2026", "01"), ("2026", "01"), ("2026", "02")]
    second = trips.where(F.col("trip_distance") == 4.0).first()
    assert second.pickup_ts == dt.datetime(2026, 1, 5, 18, 59, 59) and second.pickup_hour == 18
    assert trips.where(F.col("dropoff_ts").isNull()).count() == 1


def test_summary_rounds_half_up(trips):
    assert tuple(tj.summary_report(trips).first()) == (6, 5.63, 33.88, 203.25)


def test_by_hour(trips):
    got = [tuple(r) for r in tj.by_hour_report(trips).collect()]
    assert got == [(18, 3, 21.83), (0, 1, 12.25), (7, 1, 95.0), (23, 1, 30.5)]


def test_payment_share(trips):
    got = [tuple(r) for r in tj.payment_share_report(trips).collect()]
    assert got == [(1, 3, 50.0), (0, 1, 16.67), (2, 1, 16.67), (None, 1, 16.67)]


def test_most_expensive_order(trips):
    got = [r.total_usd for r in tj.most_expensive_report(trips).collect()]
    assert got == [95.0, 30.5, 30.5, 20.0, 15.0, 12.25]
    ties = tj.most_expensive_report(trips).collect()[1:3]
    assert ties[0].pickup_ts < ties[1].pickup_ts


def test_year_hourly_avg(trips):
    got = sorted(tuple(r) for r in tj.year_hourly_avg_report(trips, "2026").collect())
    assert got[0] == (0, 12.25) and got[1] == (7, 95.0)
    assert got[2][0] == 18 and abs(got[2][1] - 21.833333333333332) < 1e-12


def test_empty_summary(spark):
    empty = tj.clean_trips(spark.createDataFrame([], RAW_SCHEMA))
    assert tuple(tj.summary_report(empty).first()) == (0, None, None, None)


def test_ten_digit_rule_quirks(spark):
    from tesela.functions.trips import epoch_seconds_prefix, parse_trip_time

    df = spark.createDataFrame(
        [("1769301790000000",), ("1769301790123",), ("2026-01-14 08:15:00",), ("946684800000000",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(epoch_seconds_prefix("t")).collect()]
    assert got[:2] == [dt.datetime(2026, 1, 25, 0, 43, 10)] * 2
    assert got[2] is None and got[4] is None
    assert got[3] == dt.datetime(2269, 12, 29, 0, 0, 0)
    exact = [r[0] for r in df.select(parse_trip_time("t")).collect()]
    assert exact[0] == dt.datetime(2026, 1, 25, 0, 43, 10)
    assert exact[1] == dt.datetime(2026, 1, 25, 0, 43, 10, 123000)
    assert exact[2] == dt.datetime(2026, 1, 14, 8, 15)
    assert exact[3] is None  # fifteen digits is no known unit


def test_results_do_not_depend_on_session_time_zone(spark, trips):
    before = sorted(tuple(r) for r in trips.collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        after = sorted(tuple(r) for r in trips.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_quality_report_fails_when_nothing_kept(spark):
    raw = spark.createDataFrame([ROWS[6], ROWS[7]], RAW_SCHEMA)
    with pytest.raises(Exception, match="kept no trip rows"):
        tj.quality_report(raw).collect()


def test_quarantine_and_clean_partition_the_raw_rows(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    reasons = sorted(r.reason for r in tj.quarantine_rows(raw).collect())
    assert reasons == ["missing_pickup", "nonpositive_distance", "nonpositive_distance", "nonpositive_total", "nonpositive_total"]
    assert tj.clean_trips(raw).count() + len(reasons) == len(ROWS)
