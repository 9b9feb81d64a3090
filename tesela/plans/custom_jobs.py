"""Word count and inverted index written as user map and reduce steps.

These show the map/reduce operator doing the classic jobs with Python steps a
user would write; the built-in jobs in ``text_jobs`` compute the same results
with Spark expressions alone and are the faster path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.text import UNKNOWN_DOC, base_name
from tesela.operators.mapreduce import (
    custom_reduce,
    custom_map,
    each_once,
    listed_once,
    sum_values,
)
from tesela.plans.text_jobs import corpus_lines

# Runs of Unicode letters, digits and underscores, and the Spanish words among them.
_WORD_RUN = re.compile(r"\w+")
_SPANISH = re.compile(r"[a-zñ]+")
_FOLD = str.maketrans("áéíóúü", "aeiouu")


def spanish_words(line: str | None) -> list[str]:
    """Python form of the Spanish tokenizer, for user map steps."""
    if not line:
        return []
    text = line.lower().translate(_FOLD)
    return [w for w in _WORD_RUN.findall(text) if _SPANISH.fullmatch(w)]


def word_one_map(line: str, doc: str) -> Iterable[tuple[str, int]]:
    """Map step: ``(word, 1)`` for every Spanish word of the line."""
    for w in spanish_words(line):
        yield w, 1


def word_doc_map(line: str, doc: str) -> Iterable[tuple[str, str]]:
    """Map step: ``(word, doc)`` for every Spanish word of the line."""
    for w in spanish_words(line):
        yield w, doc


def _with_doc(lines: DataFrame) -> DataFrame:
    return lines.select("line", base_name("path", UNKNOWN_DOC).alias("doc"))


def map_reduce_wordcount(lines: DataFrame, mapper=word_one_map, reducer=sum_values) -> DataFrame:
    """Word count with user steps; the summing reducer doubles as combiner."""
    mapped = custom_map(_with_doc(lines), mapper, ["line", "doc"], "string", "bigint")
    counted = custom_reduce(mapped, reducer, "key string, total bigint", combiner=sum_values)
    return counted.select(F.col("key").alias("word"), "total")


def map_reduce_postings(lines: DataFrame, mapper=word_doc_map, reducer=listed_once) -> DataFrame:
    """Inverted index with user steps; each map task drops its repeated pairs, and documents arrive in order."""
    mapped = custom_map(_with_doc(lines), mapper, ["line", "doc"], "string", "string")
    index = custom_reduce(mapped, reducer, "key string, docs array<string>", combiner=each_once, sort_values=True)
    return index.select(F.col("key").alias("word"), "docs")


def custom_map_reduce_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish word count computed by user map and reduce steps."""
    return map_reduce_wordcount(corpus_lines(spark, data_dir))


def custom_reduce_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish inverted index computed by user map and reduce steps."""
    return map_reduce_postings(corpus_lines(spark, data_dir))
