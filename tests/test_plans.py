"""Physical plans: pushdown, pruning, top-k and no Python in built-in jobs."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from tesela.plans import text_jobs, trip_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df, mode="formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_trip_filters_are_pushed_and_columns_pruned(spark, sf001):
    text = plan(trip_jobs.trips_summary(spark, sf001))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    for f in ["IsNotNull(tpep_pickup_datetime)", "GreaterThan(trip_distance,0.0)", "GreaterThan(total_amount,0.0)"]:
        assert f in pushed
    read = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read == "struct<tpep_pickup_datetime:string,trip_distance:double,total_amount:double>"


def test_most_expensive_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(trip_jobs.trips_most_expensive(spark, sf001))


def test_builtin_jobs_run_without_python(spark, sf001):
    jobs = [
        text_jobs.wordcount_spanish,
        text_jobs.inverted_index_spanish,
        text_jobs.wordcount_letters,
        text_jobs.inverted_index_letters,
        trip_jobs.trips_clean,
        trip_jobs.trips_by_hour,
        trip_jobs.trips_payment_share,
    ]
    for job in jobs:
        text = plan(job(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_word_count_aggregates_before_the_shuffle(spark, sf001):
    text = plan(text_jobs.wordcount_spanish(spark, sf001))
    assert text.count("HashAggregate") >= 2 and "partial_count" in text


def test_year_report_reads_only_matching_partitions(spark, scratch, sf001):
    from tesela.plans.trip_pipeline import read_clean_trips, write_clean_trips

    write_clean_trips(trip_jobs.trips_clean(spark, sf001), scratch + "/t")
    report = trip_jobs.year_hourly_avg_report(read_clean_trips(spark, scratch + "/t"), "2026")
    assert "PartitionFilters: [isnotnull(year" in plan(report) and "(year#" in plan(report)
