"""Stored results brought up to date after part of their input has changed.

Both jobs store what each unit of input (a file, a month) adds to the result, in
parts that can be added up. A refresh works out which units changed, writes a
part for those alone and never reads the others' rows again. Running it again
after a stop replaces that part, so nothing counts twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.text import UNKNOWN_DOC, base_name
from tesela.functions.trips import epoch_seconds_prefix, exact_sum, month_key, year_key
from tesela.plans.text_jobs import word_occurrences
from tesela.operators.relational import share_of_total, top_n_per_group
from tesela.plans.trip_jobs import clean_trips, dearest_first, most_expensive_report
from tesela.session import cut_lineage
from tesela.sources.batches import put_batch, read_batches, replace_batches
from tesela.sources.tables import store_table

# ---------------------------------------------------------------------------
# Word counts and the index of a corpus whose files come, change and go

# Rows with a word say how often a file holds it; the one without says which
# version of the file that is. Counts of replaced and removed files come again
# below zero, so that all parts together describe the files as they are now.
FILE_WORDS = "path string, version bigint, word string, count bigint"


def file_versions(lines: DataFrame) -> DataFrame:
    """``path, version``: a hash of each file's numbered lines; a line loaded twice counts once."""
    hashed = lines.select("path", F.xxhash64("line_no", "line").alias("hash")).distinct()
    return hashed.groupBy("path").agg(F.bit_xor("hash").alias("version"))


def refresh_corpus(lines: DataFrame, location: str, refresh: str, versions: DataFrame | None = None) -> None:
    """Bring the words stored at ``location`` in line with the corpus ``lines``.

    Only files that are new or whose version differs from the stored one are
    counted; what replaced and removed files added is taken back from their
    stored counts. ``refresh`` names this run: after a stop, run it again under
    the same name. ``versions(path, version)`` can give each file's version, for
    example its modification time; by default the lines are hashed.
    """
    spark = lines.sparkSession
    stored = read_batches(spark, location, FILE_WORDS).where(F.col("batch") != refresh)
    had = stored.where("word IS NULL").groupBy("path", "version").agg(F.sum("count").alias("count")).where("count > 0")
    now = (versions or file_versions(lines)).select("path", "version", F.lit(-1).cast("long").alias("count"))
    # Files of either side that the other does not have in the same version: 1 stored, -1 current.
    changed = cut_lineage(had.unionAll(now).groupBy("path", "version").agg(F.sum("count").alias("side")).where("side != 0"))
    gone, fresh = changed.where("side = 1"), changed.where("side = -1")

    taken_back = stored.join(gone.select("path"), "path", "left_semi").groupBy("path", "version", "word").agg((-F.sum("count")).alias("count"))
    files = fresh.select("path", "version", F.lit(None).cast("string").alias("word"), F.lit(1).cast("long").alias("count"))
    counted = lines.join(fresh.select("path"), "path", "left_semi").dropDuplicates(["path", "line_no"])
    words = word_occurrences(counted, "spanish", keep=["path"]).groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))
    words = words.select("path", F.lit(None).cast("long").alias("version"), "word", "count")
    put_batch(taken_back.where("count != 0").unionAll(files).unionAll(words), refresh, location)


def read_corpus_words(spark: SparkSession, location: str) -> DataFrame:
    """``word, total, docs`` of the corpus as last refreshed.

    A document is a file's base name; it is listed while any file of that name
    holds the word.
    """
    words = read_batches(spark, location, FILE_WORDS).where("word IS NOT NULL")
    by_doc = words.groupBy("word", base_name("path", UNKNOWN_DOC).alias("doc")).agg(F.sum("count").alias("count")).where("count > 0")
    return by_doc.groupBy("word").agg(F.sum("count").alias("total"), F.array_sort(F.collect_list("doc")).alias("docs"))


# ---------------------------------------------------------------------------
# The trip reports, from sums kept per month

TRIP_SUMS = "year string, pickup_hour int, payment_type int, trips bigint, distance decimal(38,8), amount decimal(38,8)"
REPORT_COLUMNS = [
    "pickup_hour", "payment_type", "trips", "avg_distance", "avg_amount", "revenue", "pct",
    "pickup_ts", "dropoff_ts", "passenger_count", "distance_miles", "total_usd",
]
DEAREST = "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count int, trip_distance double, total_amount double"


def month_of(pickup: Column) -> Column:
    """``2026-03`` and the like; ``none`` without a readable pickup time."""
    return F.coalesce(F.concat(year_key(pickup), F.lit("-"), month_key(pickup)), F.lit("none"))


def load_trip_sums(raw: DataFrame, location: str, k: int = 10) -> None:
    """Store what a delivery of raw trips adds to the reports, replacing the months it holds.

    Only the delivery is read. Trips without a readable pickup time count as a
    month of their own. ``k`` dearest trips are kept per month.
    """
    delivered = cut_lineage(raw.select(month_of(epoch_seconds_prefix("tpep_pickup_datetime")).alias("batch")).distinct())
    trips = clean_trips(raw).withColumn("batch", month_of(F.col("pickup_ts")))
    sums = trips.groupBy("batch", "year", "pickup_hour", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("trip_distance").alias("distance"), exact_sum("total_amount").alias("amount")
    )
    replace_batches(sums, delivered, f"{location}/sums")
    dearest = top_n_per_group(trips, ["batch"], dearest_first(), k)
    columns = ["pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "total_amount", "batch"]
    replace_batches(dearest.select(*columns), delivered, f"{location}/dearest")


def reports_from_sums(spark: SparkSession, location: str, year: str = "2026", k: int = 10) -> dict[str, DataFrame]:
    """The five trip reports over all months stored at ``location``."""
    sums = read_batches(spark, location + "/sums", TRIP_SUMS)
    trips = F.sum("trips")

    def mean(total: str) -> Column:
        return F.sum(total).cast("decimal(30,8)") / trips

    def rounded(value: Column) -> Column:
        return F.round(value, 2).cast("double")

    return {
        "trips_summary": sums.agg(
            F.coalesce(trips, F.lit(0)).alias("trips"),
            rounded(mean("distance")).alias("avg_distance"),
            rounded(mean("amount")).alias("avg_amount"),
            rounded(F.sum("amount")).alias("revenue"),
        ),
        "trips_by_hour": sums.groupBy("pickup_hour").agg(trips.alias("trips"), rounded(mean("amount")).alias("avg_amount")),
        "trips_payment_share": share_of_total(sums.groupBy("payment_type").agg(trips.alias("trips"))),
        "trips_most_expensive": most_expensive_report(read_batches(spark, location + "/dearest", DEAREST), k),
        "trips_year_hourly_avg": sums.where(F.col("year") == year).groupBy("pickup_hour").agg(mean("amount").cast("double").alias("avg_amount")),
    }


def refresh_trip_reports(raw: DataFrame, location: str, year: str = "2026", k: int = 10) -> dict[str, DataFrame]:
    """Load a delivery of raw trips and store the five reports as tables below ``location``.

    The delivery replaces the months it holds; the other months count by their
    stored sums. Loading it again after a stop changes nothing.
    """
    load_trip_sums(raw, location, k)
    reports = reports_from_sums(raw.sparkSession, location, year, k)
    return {name: store_table(report.coalesce(1), name, f"{location}/tables/{name}") for name, report in reports.items()}


def stacked(reports: dict[str, DataFrame]) -> DataFrame:
    """The five reports below each other, named by ``report``; columns that one lacks are NULL."""
    named = [rows.select(F.lit(name).alias("report"), "*") for name, rows in reports.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select("report", *REPORT_COLUMNS)
