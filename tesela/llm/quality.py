"""Quality classifier by importance resampling.

Two generative models of hashed byte n-grams are counted: one over texts that
people labelled good (the target), one over all texts (the raw data). The log
ratio of a text's likelihoods under the two is its importance weight. Adding
Gumbel noise to the weights and keeping the largest draws a sample without
replacement in which texts are as likely as their weights say, so the kept part
is distributed like the target. The noise is a hash of the row, so a task that
runs again decides the same.

An n-gram model alone does not see a text that repeats itself, so each text also
says how often its longer n-grams are new and how often they recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.tables import kth_largest, read_documents, stored

# Buckets for hashed four-byte n-grams.
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
# Labelled texts that the target model is counted on, at most.
TARGET_TEXTS = 20_000
SEED = 17


def features(text: str | None) -> np.ndarray:
    """Bucket of each n-gram, and one entry per 12-byte n-gram: ``BUCKETS`` if new, ``BUCKETS + 1`` if seen before."""
    octets = np.frombuffer((text or "").encode(), np.uint8)
    if len(octets) < 4:
        return np.empty(0, np.uint32)
    wide = octets.astype(np.uint32)
    grams = (wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24) * np.uint32(0x9E3779B1)
    buckets = grams >> np.uint32(32 - BUCKET_BITS)
    if len(grams) <= 8:
        return buckets
    longer = np.sort(grams[:-8] ^ grams[4:-4] * np.uint32(5) ^ grams[8:] * np.uint32(25))
    new = 1 + int((longer[1:] != longer[:-1]).sum())
    return np.concatenate([buckets, np.repeat(np.array([BUCKETS, BUCKETS + 1], np.uint32), [new, len(longer) - new])])


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Smoothed log probabilities of the n-gram buckets and of new and recurring n-grams."""
    grams, repeats = counts[:BUCKETS] + 0.5, counts[BUCKETS:] + 0.5
    return np.log(np.concatenate([grams / grams.sum(), repeats / repeats.sum()]))


def fit_ratio(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log ratio of target to raw model per feature.

    The raw model counts every row of ``docs(doc_id, text)``; the target model
    those whose ``doc_id`` is in ``good``, a table of at most ``TARGET_TEXTS`` ids.
    """
    marked = docs.select("doc_id", "text").join(F.broadcast(good.select("doc_id", F.lit(True).alias("target"))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS + 2), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"]):
                found = np.bincount(features(text.as_py()), minlength=BUCKETS + 2)
                sums[0] += found
                if target.as_py():
                    sums[1] += found
        some = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[0][some]), pa.array(sums[1][some])], ["feature", "raw", "target"])

    counted = marked.select(F.col("text").cast("string"), "target").mapInArrow(count, "feature long, raw long, target long")
    sums = np.zeros((2, BUCKETS + 2))
    for row in counted.groupBy("feature").agg(F.sum("raw"), F.sum("target")).collect():  # one row per feature
        sums[:, row[0]] = row[1:]
    return log_shares(sums[1]) - log_shares(sums[0])


def weight(text: Column, ratio: np.ndarray) -> Column:
    """Log importance weight of a text; NULL if it is NULL or has fewer than four bytes, too few to judge."""

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratio[features(t)].sum()) for t in texts], dtype="float64")

    return F.when(F.octet_length(text) >= 4, weigh(text))


def gumbel(key: Column) -> Column:
    """Standard Gumbel noise that depends on ``key`` alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(SEED)), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


class Resampler:
    """Importance weights for a table of documents and the draw from them.

    ``labels`` holds ``doc_id, quality, toxic``; rows with quality 1 that are not
    toxic are the target. ``share`` is the part of the documents to keep, by
    default the share of good ones among the labelled. Without any good labelled
    text every document is kept. Texts too short to judge have no weight, do not
    count in the share and are never kept.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, share: float | None = None):
        quality = labels.select("doc_id", "quality", "toxic").where("quality IS NOT NULL")
        good = quality.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
        sample = stored(good.orderBy(F.xxhash64("doc_id")).limit(TARGET_TEXTS), "target-texts")
        self.ratio = fit_ratio(docs, sample)
        scored = self.scored(docs)
        self.draws = stored(scored.select("doc_id", "weight", "draw"), "importance")
        rows = self.draws.where("draw IS NOT NULL").count()
        if share is None:
            share = quality.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
        kept = rows if share is None or sample.isEmpty() else round(share * rows)
        self.least = kth_largest(self.draws, "draw", kept) if kept else float("inf")

    def scored(self, docs: DataFrame) -> DataFrame:
        """``docs`` with its importance ``weight`` and noisy ``draw``."""
        noisy = F.col("weight") + gumbel(F.col("doc_id"))
        return docs.withColumn("weight", weight(F.col("text").cast("string"), self.ratio)).withColumn("draw", noisy)

    def decisions(self) -> DataFrame:
        """``doc_id, weight, draw, kept`` of every document; rows that tie with the last one kept are kept."""
        return self.draws.withColumn("kept", F.coalesce(F.col("draw") >= self.least, F.lit(False)))

    def kept(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that are kept, with all their columns."""
        row = F.struct("*").alias("row")
        scored = self.scored(docs.select("doc_id", "text", row))
        return scored.where(F.col("draw") >= self.least).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document, and whether resampling keeps it."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return Resampler(read_documents(spark, data_dir), labels).decisions()
