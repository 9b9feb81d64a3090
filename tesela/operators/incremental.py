"""Results kept current batch by batch.

A stored result is a folder with one partition per batch, which holds that
batch's part of the result, its word counts or its postings. Merging a batch
writes its own part only, and readers add the parts up.

The parts of many small batches can be replaced by one: write the added-up
result to a new folder as its first batch and go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.plans.text_jobs import count_words, postings
from tesela.sources.batches import put_batch, read_batches

COUNTS = "word string, total bigint"
POSTINGS = "word string, doc string"


def merge_wordcount_batch(lines: DataFrame, batch: str, location: str) -> None:
    """Count a batch of corpus lines into the word counts stored at ``location``."""
    put_batch(count_words(lines, "spanish"), batch, location)


def read_wordcounts(spark: SparkSession, location: str) -> DataFrame:
    """``word, total`` over all merged batches."""
    return read_batches(spark, location, COUNTS).groupBy("word").agg(F.sum("total").alias("total"))


def merge_index_batch(lines: DataFrame, batch: str, location: str) -> None:
    """Index a batch of corpus lines into the inverted index stored at ``location``."""
    put_batch(postings(lines, "spanish"), batch, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """``word, docs`` over all merged batches, each document once."""
    pairs = read_batches(spark, location, POSTINGS).select("word", "doc").distinct()
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list("doc")).alias("docs"))
