"""Trip-record sources: the declared raw schema, positional binding, TSV tables.

Raw trip files are Parquet written by many producers whose column names and
cases drift, so columns are bound by position, never by name, and each one is
cast to its declared type after reading (forcing a schema onto Parquet would
fail on type mismatches and silently give NULLs on name mismatches).
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Task code defined in this package is shipped with each task by value, so
# executors run it without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

# The declared raw trip schema, in file order: (name, type).
RAW_COLUMNS = [
    ("vendorid", "int"),
    ("tpep_pickup_datetime", "string"),
    ("tpep_dropoff_datetime", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("ratecodeid", "int"),
    ("store_and_fwd_flag", "string"),
    ("pulocationid", "int"),
    ("dolocationid", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]
RAW_NAMES = [name for name, _ in RAW_COLUMNS]
RAW_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in RAW_COLUMNS)

# The cleaned trip table, partitioned by the last two columns.
CLEAN_COLUMNS = [
    ("vendor_id", "int"),
    ("pickup_ts", "timestamp_ntz"),
    ("dropoff_ts", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("payment_type", "int"),
    ("total_amount", "double"),
    ("pickup_hour", "int"),
    ("year", "string"),
    ("month", "string"),
]
CLEAN_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in CLEAN_COLUMNS)
CLEAN_DATA_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in CLEAN_COLUMNS[:-2])
PARTITION_COLUMNS = ["year", "month"]

TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "nullValue": "\\N",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def bind_positional(df: DataFrame) -> DataFrame:
    """Bind the first 18 columns of ``df`` to the declared raw schema by position.

    Stored names do not matter; fewer than 18 columns is an error.
    """
    if len(df.columns) < len(RAW_COLUMNS):
        raise ValueError(
            f"raw trip data has {len(df.columns)} columns; the declared schema needs {len(RAW_COLUMNS)}"
        )
    stored = df.columns[: len(RAW_COLUMNS)]
    return df.select(
        *[F.col(f"`{src}`").cast(kind).alias(name) for src, (name, kind) in zip(stored, RAW_COLUMNS)]
    )


def file_layouts(spark: SparkSession, files: list[str]) -> list[list[str]]:
    """Group Parquet files, named by their encoded URIs, by their own column names and types.

    Tasks read the files' footers. In a store that only Spark's readers can
    open, Spark reads them one by one instead.
    """
    def layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uri in batch["file"].to_pylist():
                store, path = FileSystem.from_uri(uri)
                found.append(str(pq.read_schema(path, filesystem=store).remove_metadata()))
            yield pa.RecordBatch.from_arrays([batch["file"], pa.array(found, pa.string())], ["file", "layout"])

    try:
        FileSystem.from_uri(files[0])
    except (pa.ArrowException, NotImplementedError, OSError):
        found = [(f, spark.read.parquet(unquote(f)).schema.json()) for f in files]
    else:
        listed = spark.createDataFrame([(f,) for f in files], "file string")
        found = listed.mapInArrow(layouts, "file string, layout string").collect()  # one row per file, as listed above
    groups = defaultdict(list)
    for file, layout in sorted(found):
        groups[layout].append(file)
    return list(groups.values())


def read_by_layout(spark: SparkSession, path: str) -> list[DataFrame]:
    """Parquet files below ``path``, one table per layout, with the columns as stored.

    Read as one table, columns would be matched by the names in one of the
    files, and rows of files with other names would lose their values.
    """
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    groups = file_layouts(spark, files) if len(files) > 1 else [files]
    return [whole] if len(groups) == 1 else [spark.read.parquet(*map(unquote, group)) for group in groups]


def read_trips_positional(spark: SparkSession, path: str) -> DataFrame:
    """Read raw trip Parquet under the declared schema, binding each file's columns by position."""
    return reduce(DataFrame.unionAll, map(bind_positional, read_by_layout(spark, path)))


def read_partitioned_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored tab-separated cleaned trip table.

    The schema is declared, so ``year`` and ``month`` stay strings taken from
    the folder names (``'01'``, never 1); ``\\N`` reads back as NULL. Fields are
    read as text and cast to their declared types, which restores doubles and
    timestamps exactly as they were written.
    """
    text_schema = T.StructType([T.StructField(name, T.StringType(), True) for name, _ in CLEAN_COLUMNS])
    reader = spark.read.schema(text_schema)
    for key, value in TSV_OPTIONS.items():
        reader = reader.option(key, value)
    raw = reader.csv(path)
    return raw.select(*[F.col(name).cast(kind).alias(name) for name, kind in CLEAN_COLUMNS])
