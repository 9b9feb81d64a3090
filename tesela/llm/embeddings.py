"""Near-duplicate vectors by random-hyperplane hashing.

Each vector gets one bucket per hash table: the signs of its products with a
few random directions. Similar vectors agree in all signs of at least one table
with probability ``RECALL`` or more; the number of signs grows with the
logarithm of the row count so that buckets stay small, and the number of tables
follows from it. Vectors that share a bucket are compared by exact cosine.

A crowded bucket is split into blocks and every two blocks are compared in a
task of their own. A pair that meets in several tables counts in the first one
only, so no list of pairs is needed: a task returns, for each vector, how many
partners it found and one partner that keeps them connected.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.components import connected_components
from tesela.llm.tables import stored

SIMILARITY = 0.9
# Least probability that a pair at exactly the similarity threshold is found.
RECALL = 0.98
# Rows that a bucket holds on average, and rows compared with each other at a time.
BUCKET_ROWS = 200
BLOCK_ROWS = 2000
SEED = 7


def table_sizes(rows: int, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """Signs per table and number of tables for ``rows`` vectors."""
    agree = 1 - math.acos(similarity) / math.pi
    signs = min(62, max(4, round(math.log2(max(1, rows) / BUCKET_ROWS))))
    return signs, math.ceil(math.log(1 - recall) / math.log1p(-(agree**signs)))


def signatures(vectors: np.ndarray, signs: int, tables: int) -> np.ndarray:
    """Bucket of every vector in each table."""
    width = vectors.shape[1]
    directions = np.random.default_rng([SEED, width]).standard_normal((tables * signs, width))
    bits = (vectors @ directions.T >= 0).reshape(len(vectors), tables, signs)
    return bits @ (1 << np.arange(signs, dtype=np.int64))


def compare(left: pd.DataFrame, right: pd.DataFrame, table: int, similarity: float, same: bool) -> pd.DataFrame:
    """``rep, links, partner`` of the rows that have partners first met in ``table``."""

    def unpack(frame):
        vectors = np.stack([np.frombuffer(v, np.float64) for v in frame["vector"]])
        return vectors, np.stack([np.frombuffer(k, np.int64) for k in frame["buckets"]])

    (a, a_buckets), (b, b_buckets) = unpack(left), unpack(right)
    near = a @ b.T >= similarity * np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)
    if same:
        near = np.triu(near, 1)
    i, j = np.nonzero(near)
    first = (a_buckets[i, :table] != b_buckets[j, :table]).all(axis=1) if table else np.ones(len(i), bool)
    i, j = i[first], j[first]
    ids = np.concatenate([left["rep"].to_numpy(), right["rep"].to_numpy()])
    copies = np.concatenate([left["copies"].to_numpy(), right["copies"].to_numpy()])
    j = j if same else j + len(left)
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = np.arange(len(ids))
    while True:  # the smallest row reachable, by passing it on over all links
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            break
    found = np.flatnonzero(links)
    return pd.DataFrame({"rep": ids[found], "links": links[found].astype(np.int64), "partner": ids[root[found]]})


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``similarity``, ``component_id`` is the smallest ``vec_id`` reachable over
    links and ``kept`` marks the row that has it. Vectors that are NULL, empty
    or zero or that hold NULL or non-finite components have no links; neither
    do vectors of different lengths. Exact copies are linked without being
    compared.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    digest = F.when(usable, F.struct(F.xxhash64("embedding"), F.hash("embedding"), F.size("embedding")))
    rows = rows.withColumn("digest", digest)
    distinct = stored(
        rows.where("digest IS NOT NULL AND vec_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "distinct-vectors",
    )
    signs, tables = table_sizes(distinct.count(), similarity, recall)

    def hashed(frames):
        for frame in frames:
            for width, part in frame.groupby(frame["embedding"].map(len)):
                values = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                values /= np.abs(values).max(axis=1)[:, None]  # keeps very large and very small vectors in range
                buckets = signatures(values, signs, tables)
                for at in range(0, len(part), 1000):
                    some = part.iloc[at : at + 1000]
                    many = some[["rep", "copies"]].loc[some.index.repeat(tables)]
                    own = slice(at, at + 1000)
                    yield many.assign(
                        width=width,
                        number=np.tile(np.arange(tables), len(some)),
                        bucket=buckets[own].ravel(),
                        vector=np.repeat(np.array([v.tobytes() for v in values[own]], object), tables),
                        buckets=np.repeat(np.array([k.tobytes() for k in buckets[own]], object), tables),
                    )

    schema = "rep long, copies long, width int, number int, bucket long, vector binary, buckets binary"
    bucket = ["width", "number", "bucket"]
    sent = distinct.select("rep", "copies", "embedding").mapInPandas(hashed, schema)
    sizes = distinct.select("rep", "copies", "embedding").mapInPandas(hashed, schema).groupBy(bucket).count()
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    crowded = sizes.select(*bucket, blocks.alias("blocks")).where("blocks > 1")
    dealt = (
        sent.join(crowded, bucket, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )

    def meet(key, frame):
        _, number, _, low, high = key
        if low == high:
            return compare(frame, frame, number, similarity, True)
        own = frame["block"] == low
        if own.all() or not own.any():
            return pd.DataFrame({"rep": [], "links": [], "partner": []}).astype("int64")
        return compare(frame[own], frame[~own], number, similarity, False)

    found = stored(
        dealt.groupBy(*bucket, "low", "high").applyInPandas(meet, "rep long, links long, partner long"), "vector-links"
    )
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("partner").alias("b")))
    classes = (
        distinct.select("digest", "rep", "copies")
        .join(links, "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    return rows.select("vec_id", "digest").join(classes, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every row of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
