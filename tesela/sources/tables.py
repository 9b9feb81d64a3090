"""Reading input tables and storing result tables.

Inputs are Parquet files named ``<table>.parquet`` inside a data folder.
Results are stored as external tables over a caller-named location, so
dropping a table keeps its files and a re-run replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of ``<name>.parquet`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def quote_name(name: str) -> str:
    """A table name, possibly with its database, quoted for SQL."""
    return ".".join(f"`{part}`" for part in name.split("."))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table's catalog entry if present; its files are kept."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")


def store_table(
    df: DataFrame,
    name: str,
    location: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Drop and rebuild table ``name`` over ``location`` from ``df``.

    The rows replace whatever the location held before, so a re-run after a
    stop leaves the same table. Returns the stored table as a DataFrame.
    """
    spark = df.sparkSession
    drop_table(spark, name)
    writer = df.write.mode("overwrite").format(fmt).option("path", location).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


def create_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Declare a schema over existing files; dropping the table keeps them."""
    drop_table(spark, name)
    opts = ""
    if options:
        pairs = ", ".join(f"'{k}' '{_escape(v)}'" for k, v in options.items())
        opts = f" OPTIONS ({pairs})"
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({schema}) USING {fmt}{opts}{parts} "
        f"LOCATION '{_escape(location)}'"
    )
    if partition_by:
        spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")
    return spark.table(name)


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Replace all rows of an existing table with ``df`` (by column position).

    The session's partition overwrite mode is static while the job runs, so
    partitions that ``df`` does not touch are emptied too.
    """
    conf, key = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(key)
    conf.set(key, "static")
    try:
        df.write.insertInto(name, overwrite=True)
    finally:
        conf.set(key, before)


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
