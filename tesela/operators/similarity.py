"""Near-duplicate documents by MinHash and locality-sensitive hashing.

A document is a set of hashed word shingles. Documents with identical sets
are first collapsed to one representative (found by an order-free
fingerprint computed with partial aggregation), so a large group of copies
does not flood the hash buckets. Each representative gets a MinHash
signature; signatures are cut into bands and documents sharing a band
bucket become candidates. Candidates are then verified with their exact
Jaccard similarity, so every reported similarity is exact and no pair under
the reporting threshold is ever returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesela.session import cut_lineage

# MinHash signature length, split into BANDS bands of ROWS values each. A pair
# with Jaccard similarity 0.8 shares a band with probability about 0.9998.
BANDS = 16
ROWS = 4


def _set_fingerprints(shingles: DataFrame) -> DataFrame:
    """``doc, fp``: an order-free fingerprint of each document's shingle set."""
    h1 = F.col("sh").cast("decimal(20,0)")
    h2 = F.xxhash64(F.col("sh"), F.lit("again")).cast("decimal(20,0)")
    return shingles.groupBy("doc").agg(
        F.concat_ws(":", F.sum(h1), F.sum(h2), F.count(F.lit(1))).alias("fp"),
        F.count(F.lit(1)).alias("size"),
    )


def similar_pairs(shingles: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of documents whose shingle sets have Jaccard >= ``threshold``.

    ``shingles`` holds distinct ``doc, sh`` rows (``sh`` a 64-bit hash).
    Returns ``doc_a, doc_b, similarity`` with ``doc_a < doc_b``.
    """
    prints = cut_lineage(_set_fingerprints(shingles))
    reps = prints.groupBy("fp").agg(F.min("doc").alias("rep"), F.first("size").alias("size"))
    members = prints.join(reps.select("fp", "rep"), "fp").select("doc", "rep")
    rep_shingles = shingles.join(reps.select(F.col("rep").alias("doc")), "doc", "left_semi")

    # One-permutation MinHash: each shingle hash falls in one of BANDS * ROWS
    # bins and the signature is the minimum hash per bin, so every shingle is
    # hashed once instead of once per signature value.
    n_bins = BANDS * ROWS
    mins = rep_shingles.groupBy("doc", F.pmod(F.col("sh"), F.lit(n_bins)).alias("k")).agg(F.min("sh").alias("mh"))
    banded = mins.groupBy("doc", (F.col("k") / ROWS).cast("int").alias("band")).agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("k", "mh")))).alias("bucket")
    )
    a = banded.select(F.col("doc").alias("doc_a"), "band", "bucket")
    b = banded.select(F.col("doc").alias("doc_b"), "band", "bucket")
    candidates = a.join(b, ["band", "bucket"]).where(F.col("doc_a") < F.col("doc_b")).select("doc_a", "doc_b").distinct()

    sa = rep_shingles.select(F.col("doc").alias("doc_a"), "sh")
    sb = rep_shingles.select(F.col("doc").alias("doc_b"), "sh")
    common = candidates.join(sa, "doc_a").join(sb, ["doc_b", "sh"]).groupBy("doc_a", "doc_b").agg(
        F.count(F.lit(1)).alias("inter")
    )
    sizes_a = reps.select(F.col("rep").alias("doc_a"), F.col("size").alias("size_a"))
    sizes_b = reps.select(F.col("rep").alias("doc_b"), F.col("size").alias("size_b"))
    scored = common.join(sizes_a, "doc_a").join(sizes_b, "doc_b").select(
        "doc_a", "doc_b", (F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))).alias("similarity")
    )
    near = scored.where(F.col("similarity") >= threshold)

    # Expand representatives back to every document they stand for.
    ma = members.select(F.col("rep").alias("doc_a"), F.col("doc").alias("x"))
    mb = members.select(F.col("rep").alias("doc_b"), F.col("doc").alias("y"))
    across = near.join(ma, "doc_a").join(mb, "doc_b").select("x", "y", "similarity")
    within_a = members.select("rep", F.col("doc").alias("x"))
    within_b = members.select("rep", F.col("doc").alias("y"))
    within = within_a.join(within_b, "rep").where(F.col("x") < F.col("y")).select("x", "y", F.lit(1.0).alias("similarity"))
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias("doc_a"), F.greatest("x", "y").alias("doc_b"), "similarity"
    )
