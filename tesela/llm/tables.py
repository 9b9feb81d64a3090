"""Reading the document table, storing intermediate results and finding exact ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.session import work_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it from there.

    Later steps then start from files every executor can reach, so neither a
    second use nor a lost executor repeats the work before this point.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value, by counting rows in ever narrower ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    inside = values.where(F.col(column).isNotNull())
    while low < high:
        step = (high - low) / 1000
        if low + step == low:
            break
        ranges = inside.groupBy(F.least(F.floor((F.col(column) - low) / step), F.lit(999)).alias("range"))
        found = ranges.agg(F.count("*"), F.min(column), F.max(column)).orderBy(F.desc("range")).collect()
        for _, count, least, most in found:
            if k <= count:
                low, high = least, most
                break
            k -= count
        inside = inside.where(F.col(column).between(low, high))
    return low
