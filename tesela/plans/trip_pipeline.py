"""The whole trip run and the stored-table jobs around it.

``run_trip_reports`` is the end-to-end job: clean the raw trips once, store
them partitioned by year and month, build the five classic reports from the
stored table (so each report reads only the partitions and columns it needs)
and store each report as its own table, all dropped and rebuilt on every run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesela.plans.trip_jobs import (
    CLEANED_TRIPS_CTE,
    by_hour_report,
    clean_trips,
    most_expensive_report,
    payment_share_report,
    quarantine_rows,
    summary_report,
    year_hourly_avg_report,
)
from tesela.session import work_dir
from tesela.sources.sinks import export_tables, tsv_record, write_tsv
from tesela.sources.tables import create_external_table, quote_name, store_table, table_path
from tesela.sources.trips import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    PARTITION_COLUMNS,
    RAW_COLUMNS,
    bind_positional,
    read_partitioned_tsv,
    read_by_layout,
    read_trips_positional,
)

# Parts that the rows of one month are dealt into when a batch is loaded.
BATCH_PARTS = 8


def by_partition(trips: DataFrame) -> DataFrame:
    """Group rows by year and month before a partitioned write.

    The rebalance hint lets adaptive execution gather each month's rows into
    few tasks and split a month that is much larger than the others by size,
    so every folder gets a handful of well-sized files instead of one small
    file per input task.
    """
    return trips.hint("rebalance", *PARTITION_COLUMNS)


def write_clean_trips(trips: DataFrame, location: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Store cleaned trips partitioned by year and month (zero-padded month).

    ``fmt`` is ``parquet`` or ``tsv`` (tab-separated text, NULL as ``\\N``).
    ``mode='overwrite'`` replaces all earlier contents.
    """
    if fmt not in ("tsv", "parquet"):
        raise ValueError(f"unknown format {fmt!r}")
    grouped = by_partition(trips)
    if fmt == "tsv":
        write_tsv(grouped, location, partition_by=PARTITION_COLUMNS, mode=mode)
    else:
        writer = grouped.write.mode(mode).option("partitionOverwriteMode", "static")
        writer.partitionBy(*PARTITION_COLUMNS).parquet(location)


def read_clean_trips(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored cleaned trip table with its declared schema."""
    if fmt == "tsv":
        return read_partitioned_tsv(spark, location)
    schema = T.StructType.fromDDL(CLEAN_SCHEMA)
    return spark.read.schema(schema).parquet(location).select(*[n for n, _ in CLEAN_COLUMNS])


def load_trip_batch(raw_batch: DataFrame, location: str, fmt: str = "parquet") -> None:
    """Clean a raw batch and replace exactly the partitions its rows touch.

    Other partitions are left as they are, so batches load in any order and
    reloading a batch after a stop leaves the table unchanged. A batch often
    holds a single month, so each month is dealt into parts that several tasks
    write; the parts of a small batch are put together again.
    """
    part = F.pmod(F.xxhash64("pickup_ts", "dropoff_ts", "total_amount"), F.lit(BATCH_PARTS))
    cleaned = clean_trips(raw_batch).withColumn("part", part).hint("rebalance", *PARTITION_COLUMNS, "part").drop("part")
    if fmt == "tsv":
        data_cols = [n for n, _ in CLEAN_COLUMNS if n not in PARTITION_COLUMNS]
        out = cleaned.select(tsv_record(cleaned, data_cols).alias("value"), *PARTITION_COLUMNS)
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*PARTITION_COLUMNS).text(location)
    else:
        writer = cleaned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*PARTITION_COLUMNS).parquet(location)


def declare_raw_trips(spark: SparkSession, name: str, *locations: str) -> DataFrame:
    """Declare raw trip files as one catalog view with the 18 declared columns.

    Parquet tables bind columns by name, so the view binds them by position
    instead; SQL then works whatever the producers named or typed them, also
    for files of several layouts in one location. Dropping the view keeps them.
    """
    parts = []
    for location in locations:
        layouts = read_by_layout(spark, location)
        for files in layouts:
            bind_positional(files)  # fails if columns are missing
            quoted = ["`" + column.replace("`", "``") + "`" for column in files.columns]
            columns = ", ".join(f"CAST({column} AS {kind}) AS {declared}" for column, (declared, kind) in zip(quoted, RAW_COLUMNS))
            paths = [location] if len(layouts) == 1 else map(unquote, files.inputFiles())
            parts += [f"SELECT {columns} FROM parquet.`{path}`" for path in paths]
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS {' UNION ALL '.join(parts)}")
    return spark.table(name)


def declare_clean_tsv_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Declare a tab-separated cleaned trip table over existing folders."""
    data_schema = ", ".join(f"{n} {t}" for n, t in CLEAN_COLUMNS)
    return create_external_table(
        spark,
        name,
        location,
        data_schema,
        fmt="csv",
        partition_by=PARTITION_COLUMNS,
        options={"sep": "\t", "nullValue": "\\N", "quote": "", "escape": ""},
    )


def clean_with_quarantine(raw: DataFrame, clean_location: str, quarantine_location: str) -> None:
    """Write kept rows to the cleaned table and rejected rows, with their
    reason, to the quarantine table; both are replaced on every run."""
    write_clean_trips(clean_trips(raw), clean_location)
    quarantine_rows(raw).write.mode("overwrite").parquet(quarantine_location)


def run_trip_reports(
    spark: SparkSession,
    raw_path: str,
    output: str,
    year: str = "2026",
    k: int = 10,
    export_to: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Clean once, store partitioned, build and store the five reports.

    Tables are named ``trips_clean`` and the report names, stored under
    ``output`` and registered in the session catalog; all six are dropped and
    rebuilt on every run, so a re-run after a stop leaves identical tables.
    When ``export_to`` is given, all six are also written there as
    tab-separated text. Returns ``table_name, rows`` for each stored table.
    """
    clean_location = f"{output.rstrip('/')}/trips_clean"
    raw = read_trips_positional(spark, raw_path)
    write_clean_trips(clean_trips(raw), clean_location, fmt)
    if fmt == "tsv":
        stored = declare_clean_tsv_table(spark, "trips_clean", clean_location)
    else:
        stored = create_external_table(
            spark, "trips_clean", clean_location, CLEAN_SCHEMA, "parquet", partition_by=PARTITION_COLUMNS
        )
    reports = {
        "trips_summary": summary_report(stored),
        "trips_by_hour": by_hour_report(stored),
        "trips_payment_share": payment_share_report(stored),
        "trips_most_expensive": most_expensive_report(stored, k),
        "trips_year_hourly_avg": year_hourly_avg_report(stored, year),
    }
    # The reports are independent jobs over the stored table; submitting them
    # from several threads lets Spark run them side by side.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        futures = {
            name: pool.submit(store_table, report.coalesce(1), name, f"{output.rstrip('/')}/{name}")
            for name, report in reports.items()
        }
        tables = {"trips_clean": stored, **{name: f.result() for name, f in futures.items()}}
        if export_to:
            exports = [pool.submit(export_tables, {name: df}, export_to) for name, df in tables.items()]
            for f in exports:
                f.result()
    counts = None
    for name, df in tables.items():
        one = df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def trips_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trip run over ``trip_records``, stored in a fresh work folder."""
    output = work_dir(spark, "trip-reports")
    return run_trip_reports(
        spark, table_path(data_dir, "trip_records"), output, year="2026", k=10, export_to=f"{output}/export"
    )


# DuckDB SQL for the expected result: row counts of the six tables the whole run stores.

TRIPS_REPORTS_RUN_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT 'trips_clean' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM t
UNION ALL SELECT 'trips_summary', CAST(1 AS BIGINT)
UNION ALL SELECT 'trips_by_hour', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT pickup_hour FROM t)
UNION ALL SELECT 'trips_payment_share', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT payment_type FROM t)
UNION ALL SELECT 'trips_most_expensive', CAST(least(count(*), 10) AS BIGINT) FROM t
UNION ALL SELECT 'trips_year_hourly_avg', CAST(count(*) AS BIGINT)
          FROM (SELECT DISTINCT pickup_hour FROM t WHERE year = '2026')
"""
