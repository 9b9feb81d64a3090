"""Table and file operations over the trip and corpus data, read back.

Each job stores a result with one of the library's writers or table helpers
in a fresh folder under the shared checkpoint folder, then returns what a
reader sees there, so the stored form can be checked against the query that
produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.plans.text_jobs import (
    DOC_NAME_SQL,
    SPANISH_WORDS_SQL,
    WORDCOUNT_SPANISH_SQL,
    corpus_lines,
    inverted_index_spanish_job,
    wordcount_spanish_job,
)
from tesela.plans.trip_jobs import (
    EXACT_AVG_SQL,
    CLEANED_TRIPS_CTE,
    ROUND2_SQL,
    TRIPS_BY_HOUR_SQL,
    TRIPS_CLEAN_SQL,
    by_hour_report,
    cleaned_trips,
)
from tesela.plans.trip_pipeline import declare_raw_trips, read_clean_trips, write_clean_trips
from tesela.session import work_dir
from tesela.sources.sinks import export_tables, write_postings, write_sorted_shards, write_tsv
from tesela.sources.tables import create_external_table, insert_overwrite, store_table, table_path
from tesela.sources.trips import read_trips_positional


def _table_name(prefix: str, folder: str) -> str:
    return f"{prefix}_{folder.rsplit('-', 1)[-1]}"


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips read under the declared 18-column schema."""
    return read_trips_positional(spark, table_path(data_dir, "trip_records"))


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip files declared as an external table, read through the catalog."""
    name = _table_name("raw_trips", work_dir(spark, "external"))
    return declare_raw_trips(spark, name, table_path(data_dir, "trip_records"))


def managed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report stored as a table that is dropped and rebuilt each run."""
    folder = work_dir(spark, "managed")
    name = _table_name("trips_by_hour", folder)
    report = by_hour_report(cleaned_trips(spark, data_dir))
    store_table(report, name, folder)
    return store_table(report, name, folder)


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips stored as a new partitioned table from a query."""
    folder = work_dir(spark, "ctas")
    name = _table_name("trips_clean", folder)
    trips = cleaned_trips(spark, data_dir)
    return store_table(trips, name, folder, partition_by=["year", "month"]).select(*trips.columns)


def insert_overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """An existing table's rows replaced twice by a query result."""
    folder = work_dir(spark, "overwrite")
    name = _table_name("word_counts", folder)
    counts = wordcount_spanish_job(corpus_lines(spark, data_dir))
    create_external_table(spark, name, folder, "word string, total bigint")
    insert_overwrite(counts, name)
    insert_overwrite(counts, name)
    return spark.table(name)


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips written to year=/month= folders and read back."""
    folder = work_dir(spark, "partitioned")
    write_clean_trips(cleaned_trips(spark, data_dir), folder)
    return read_clean_trips(spark, folder)


def write_tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish word counts written as tab-separated text, read back as lines."""
    folder = work_dir(spark, "tsv")
    write_tsv(wordcount_spanish_job(corpus_lines(spark, data_dir)), folder)
    return _read_lines(spark, folder)


def write_posting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Spanish index written as posting lines, read back as lines."""
    folder = work_dir(spark, "postings")
    write_postings(inverted_index_spanish_job(corpus_lines(spark, data_dir)), folder)
    return _read_lines(spark, folder)


def sharded_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as three key-disjoint sorted files, read back with
    each line's file name, so disjointness and order can be checked."""
    folder = work_dir(spark, "shards")
    write_sorted_shards(wordcount_spanish_job(corpus_lines(spark, data_dir)), "word", folder, 3)
    raw = spark.read.option("lineSep", "\n").text(folder)
    parts = F.split("value", "\t")
    return raw.select(
        F.col("_metadata.file_name").alias("file"),
        F.get(parts, 0).alias("word"),
        F.get(parts, 1).cast("bigint").alias("total"),
    )


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report exported as tab-separated text, read back as lines."""
    folder = work_dir(spark, "export")
    export_tables({"trips_by_hour": by_hour_report(cleaned_trips(spark, data_dir))}, folder)
    return _read_lines(spark, f"{folder}/trips_by_hour")


# ---------------------------------------------------------------------------
# DuckDB SQL for what each job reads back.

SCAN_PARQUET_SQL = "SELECT * FROM trip_records"
EXTERNAL_TABLE_SQL = SCAN_PARQUET_SQL
MANAGED_TABLE_SQL = TRIPS_BY_HOUR_SQL
CREATE_TABLE_AS_SQL = TRIPS_CLEAN_SQL
WRITE_PARTITIONED_SQL = TRIPS_CLEAN_SQL
INSERT_OVERWRITE_TABLE_SQL = WORDCOUNT_SPANISH_SQL

WRITE_TSV_LINES_SQL = f"""
SELECT w || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest({SPANISH_WORDS_SQL.format(x='line')}) AS w FROM corpus_lines)
GROUP BY w
"""

# A document name as Python shows it inside a list: single quotes, or double
# quotes when the name holds a single quote and no double quote.
_QUOTED = (
    "CASE WHEN contains(d, chr(39)) AND NOT contains(d, chr(34)) "
    "THEN chr(34) || replace(d, chr(92), chr(92) || chr(92)) || chr(34) "
    "ELSE chr(39) || replace(replace(d, chr(92), chr(92) || chr(92)), chr(39), chr(92) || chr(39)) || chr(39) END"
)

WRITE_POSTING_LINES_SQL = f"""
SELECT w || ': [' || array_to_string(list_transform(list_sort(list(DISTINCT doc)), lambda d: {_QUOTED}), ', ') || ']'
       AS line
FROM (SELECT {DOC_NAME_SQL} AS doc, unnest({SPANISH_WORDS_SQL.format(x='line')}) AS w FROM corpus_lines)
GROUP BY w
"""

EXPORT_RESULTS_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, g AS (
  SELECT pickup_hour, count(*) AS trips, {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='total_amount'))} AS avg_amount
  FROM t GROUP BY pickup_hour
)
SELECT coalesce(CAST(pickup_hour AS VARCHAR), chr(92) || 'N') || chr(9) || CAST(trips AS VARCHAR) || chr(9)
       || CAST(avg_amount AS VARCHAR) AS line
FROM g
"""
