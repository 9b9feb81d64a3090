"""Training-data pipeline: from raw documents to packed token sequences.

Each stage takes the session, the documents its predecessor kept and the folder
with the other input tables, and returns documents again; the last one returns
packed token pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm import packing, quality, repeats, simhash
from tesela.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that importance resampling towards texts labelled good does not draw."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.Resampler(docs, labels).kept(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    If ids repeat or are missing, rows are told apart by a number of their own,
    so that one row of each group stays all the same.
    """
    key, rows = "doc_id", docs
    count, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if ids < count:
        key = "row_number_of_document"
        rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
    dropped = stored(groups.where("doc_id > component_id").select(F.col("doc_id").alias(key)), "near-duplicates")
    return rows.join(dropped, key, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages from a document that also occur in one with a smaller id."""
    return repeats.cut_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into as few fixed-length sequences as possible."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table, storing what each one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
