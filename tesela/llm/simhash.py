"""Near-duplicate documents by SimHash and ball hashing.

A document's fingerprint takes each of its 64 bits by majority vote over the
hashes of its word shingles, so texts that share most shingles differ in few
bits. Two fingerprints at most ``max_bits`` apart have a common variant that
lies within half that distance of each. Every fingerprint therefore emits all
variants in a ball of half the radius, and those that meet in a variant are
linked.

The ball of a fingerprint has thousands of variants. They are not written out
before the exchange: a variant's task is given by the parities of a few groups
of bits, flipping a bit changes one parity, and so a fingerprint is sent once
to each task that owns some of its variants and is unfolded there. The number
of tasks grows with the number of fingerprints, which bounds what one of them
unfolds. Equal fingerprints are collapsed before, and members of a crowded
variant are linked in a chain rather than in all pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.components import connected_components
from tesela.llm.tables import read_documents, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Variants that one task unfolds at a time, on average.
VARIANTS_PER_TASK = 2_000_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; zero when it has no words.

    Words are separated by ASCII white space and only A-Z is lower-cased. A
    text with fewer than ``words`` words counts as one shingle.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    spans = zip(starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(tokens) - width + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` of every row of ``docs``; ``bits`` is the fingerprint as a signed 64-bit integer."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long"
    )


def ball(radius: int) -> np.ndarray:
    """All 64-bit masks with at most ``radius`` bits set."""
    return np.array(
        [sum(1 << b for b in bits) for n in range(radius + 1) for bits in itertools.combinations(range(64), n)],
        np.uint64,
    )


def owner(bits: np.ndarray, parities: int) -> np.ndarray:
    """Task of each variant: bit ``i`` is the parity of every ``parities``-th bit from ``i`` on."""
    task = np.zeros(len(bits), np.int64)
    for i in range(parities):
        group = np.uint64(sum(1 << b for b in range(i, 64, parities)))
        task |= (np.bitwise_count(bits & group).astype(np.int64) & 1) << i
    return task


def links_in_variants(prints: np.ndarray, task: int, parities: int, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``prints`` that meet in a variant which ``task`` owns."""
    mask_task = owner(masks, parities)
    distance = owner(prints, parities) ^ task
    variants, rows = [], []
    for step in np.unique(distance):
        own, flips = np.flatnonzero(distance == step), masks[mask_task == step]
        variants.append((prints[own, None] ^ flips).ravel())
        rows.append(np.repeat(own, len(flips)))
    variants, rows = np.concatenate(variants), np.concatenate(rows)
    order = np.argsort(variants, kind="stable")
    variants, rows = variants[order], rows[order]
    met = np.flatnonzero(variants[1:] == variants[:-1])
    pairs = np.unique(np.minimum(rows[met], rows[met + 1]) * len(prints) + np.maximum(rows[met], rows[met + 1]))
    return pairs // len(prints), pairs % len(prints)


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between the ``rep`` of fingerprints at most ``max_bits`` apart.

    ``prints`` holds ``bits, rep`` with distinct ``bits``. Not every close pair
    is listed, but every two are connected through links. ``max_bits`` must be
    even: then all that meet in a variant are close enough.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = ball(max_bits // 2)
    parities = min(32, max(1, math.ceil(math.log2(max(1, prints.count()) * len(masks) / VARIANTS_PER_TASK))))
    steps = np.unique(owner(masks, parities))

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tasks = owner(frame["bits"].to_numpy().view(np.uint64), parities)
            for at in range(0, len(frame), 10_000):
                part = frame.iloc[at : at + 10_000]
                sent = part.loc[part.index.repeat(len(steps))]
                yield sent.assign(task=(tasks[at : at + 10_000, None] ^ steps).ravel())

    def meet(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        bits, reps = frame["bits"].to_numpy().view(np.uint64), frame["rep"].to_numpy()
        a, b = links_in_variants(bits, int(key[0]), parities, masks)
        close = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
        return pd.DataFrame({"a": reps[a[close]], "b": reps[b[close]]})

    sent = prints.select("bits", "rep").mapInPandas(send, "bits long, rep long, task long")
    return sent.groupBy("task").applyInPandas(meet, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``max_bits`` apart, the row's own included. A NULL
    text counts as empty, and empty texts are linked with each other. Rows with
    a NULL ``doc_id`` take the component of their fingerprint.
    """
    found = stored(fingerprints(docs, words), "simhash")
    reps = stored(found.groupBy("bits").agg(F.min("doc_id").cast("long").alias("rep")), "simhash-distinct")
    groups = connected_components(similar_fingerprints(reps.where("rep IS NOT NULL"), max_bits))
    component = reps.join(groups, reps["rep"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "rep").alias("component_id")
    )
    return found.join(component, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, data_dir))
