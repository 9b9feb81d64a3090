"""Trip records cleaned and aggregated as they stream in.

Raw trip files arrive in a folder and are read under the declared raw
schema. Cleaning appends to a partitioned table through Spark's file sink,
whose commit log makes each micro-batch land exactly once. For the windowed
counts each micro-batch stores its own trips per window, and readers add these
parts up, so a trip is never discarded as late, however old, and no window
needs to be kept in memory for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.trips import exact_sum
from tesela.plans.trip_jobs import CLEANED_TRIPS_CTE, ROUND2_SQL, EXACT_SUM_SQL, clean_trips
from tesela.plans.trip_pipeline import read_clean_trips
from tesela.session import work_dir
from tesela.sources.batches import put_batch, read_batches
from tesela.sources.trips import PARTITION_COLUMNS, bind_positional
from tesela.streaming.text_streams import store_parts, table_files

WINDOW = ["window.start AS window_start", "window.end AS window_end"]
HOURLY_PARTS = "window_start timestamp_ntz, window_end timestamp_ntz, trips bigint, revenue decimal(38,8)"
SLIDING_PARTS = "window_start timestamp_ntz, window_end timestamp_ntz, pulocationid int, trips bigint"


def read_trip_stream(spark: SparkSession, source: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream raw trip Parquet files under the declared raw schema, bound by position.

    The files present at the start show the stored column names; later files
    must use the same ones.
    """
    stored = spark.read.option("pathGlobFilter", glob) if glob else spark.read
    reader = spark.readStream.schema(stored.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return bind_positional(reader.parquet(source))


def clean_append_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Clean streamed trips and append them to a year/month partitioned table."""
    cleaned = clean_trips(read_trip_stream(spark, source, glob, files_per_batch))
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table)


def hourly_windows_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Trips and revenue per tumbling pickup hour, over streamed trips."""
    cleaned = clean_trips(read_trip_stream(spark, source, glob, files_per_batch))

    def merge(trips: DataFrame, batch: str, location: str) -> None:
        windows = trips.where("pickup_ts IS NOT NULL").groupBy(F.window("pickup_ts", "1 hour"))
        sums = windows.agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue"))
        put_batch(sums.selectExpr(*WINDOW, "trips", "revenue"), batch, location)

    return store_parts(cleaned, merge, table_root, checkpoint, available_now)


def read_hourly_windows(spark: SparkSession, location: str) -> DataFrame:
    """Trips and revenue per pickup hour over all streamed trips."""
    parts = read_batches(spark, location, HOURLY_PARTS).groupBy("window_start", "window_end")
    return parts.agg(F.sum("trips").alias("trips"), F.round(F.sum("revenue"), 2).cast("double").alias("revenue"))


def sliding_zone_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Pickups per zone in one-hour windows sliding every fifteen minutes."""
    cleaned = clean_trips(read_trip_stream(spark, source, glob, files_per_batch), extra=["pulocationid"])

    def merge(trips: DataFrame, batch: str, location: str) -> None:
        windows = trips.where("pickup_ts IS NOT NULL").groupBy(F.window("pickup_ts", "1 hour", "15 minutes"), "pulocationid")
        put_batch(windows.agg(F.count(F.lit(1)).alias("trips")).selectExpr(*WINDOW, "pulocationid", "trips"), batch, location)

    return store_parts(cleaned, merge, table_root, checkpoint, available_now)


def read_sliding_zones(spark: SparkSession, location: str) -> DataFrame:
    """Pickups per zone and sliding window over all streamed trips."""
    parts = read_batches(spark, location, SLIDING_PARTS).groupBy("window_start", "window_end", "pulocationid")
    return parts.agg(F.sum("trips").alias("trips"))


def trips_stream_clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``trip_records`` files of ``data_dir`` into a cleaned table."""
    root = work_dir(spark, "stream-clean")
    query = clean_append_stream(spark, table_files(data_dir, "trip_records"), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return read_clean_trips(spark, f"{root}/table")


def trips_stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``trip_records`` files of ``data_dir`` into hourly windows."""
    root = work_dir(spark, "stream-hourly")
    query = hourly_windows_stream(spark, table_files(data_dir, "trip_records"), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return read_hourly_windows(spark, f"{root}/table")


def trips_stream_sliding_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``trip_records`` files of ``data_dir`` into sliding zone windows."""
    root = work_dir(spark, "stream-sliding")
    query = sliding_zone_stream(spark, table_files(data_dir, "trip_records"), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return read_sliding_zones(spark, f"{root}/table")


# ---------------------------------------------------------------------------
# DuckDB SQL for the expected final results of the windowed streams.

TRIPS_STREAM_HOURLY_WINDOWS_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT date_trunc('hour', pickup_ts) AS window_start,
       date_trunc('hour', pickup_ts) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS trips,
       {ROUND2_SQL.format(x=EXACT_SUM_SQL.format(x='total_amount'))} AS revenue
FROM t WHERE pickup_ts IS NOT NULL GROUP BY 1, 2
"""

TRIPS_STREAM_SLIDING_ZONE_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, q AS (
  SELECT date_trunc('hour', pickup_ts) + to_minutes(CAST(floor(minute(pickup_ts) / 15) * 15 AS BIGINT)) AS q15,
         pulocationid
  FROM t WHERE pickup_ts IS NOT NULL
), w AS (SELECT q15 - to_minutes(k) AS window_start, pulocationid FROM q, unnest([0, 15, 30, 45]) AS u(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pulocationid, CAST(count(*) AS BIGINT) AS trips
FROM w GROUP BY 1, 2, 3
"""
