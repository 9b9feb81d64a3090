"""Word counts and the inverted index kept current over a stream of lines.

Corpus lines arrive as new Parquet files in a folder. Each query keeps its
progress in a checkpoint folder, so a restart after a stop resumes where the
last committed micro-batch ended. Every micro-batch writes its own part of the
result, and readers add the parts up: a replayed micro-batch replaces its part,
so no row is lost or counted twice, and neither memory nor the work per
micro-batch grows with what came before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tesela.operators.incremental import merge_index_batch, merge_wordcount_batch, read_index, read_wordcounts
from tesela.session import work_dir

LINES_SCHEMA = "path string, line_no int, line string"


def read_line_stream(spark: SparkSession, source: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream corpus-line Parquet files as they appear in ``source``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def store_parts(stream: DataFrame, merge: Callable[[DataFrame, str, str], None], location: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``merge(rows, batch, location)``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, number: merge(rows, f"{number:012d}", location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def word_count_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming Spanish word count; returns the running query."""
    lines = read_line_stream(spark, source, glob, files_per_batch)
    return store_parts(lines, merge_wordcount_batch, table_root, checkpoint, available_now)


def inverted_index_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming Spanish inverted index; returns the running query."""
    lines = read_line_stream(spark, source, glob, files_per_batch)
    return store_parts(lines, merge_index_batch, table_root, checkpoint, available_now)


def table_files(data_dir: str, table: str) -> str:
    """Pattern for a stored table, be it one file or a folder of part files.

    A stream accepts a plain path only if it is a folder; a pattern can be both.
    """
    return f"{data_dir}/{table}.parque[t]"


def streaming_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``corpus_lines`` files of ``data_dir`` and return the final counts."""
    root = work_dir(spark, "stream-wordcount")
    query = word_count_stream(spark, table_files(data_dir, "corpus_lines"), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return read_wordcounts(spark, f"{root}/table")


def streaming_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``corpus_lines`` files of ``data_dir`` and return the final index."""
    root = work_dir(spark, "stream-index")
    query = inverted_index_stream(
        spark, table_files(data_dir, "corpus_lines"), f"{root}/table", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return read_index(spark, f"{root}/table")
