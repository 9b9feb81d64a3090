"""URL filter: host and path rules, and a character model for all other URLs.

Two variable-order Markov models are counted, one over the URLs that the rules
allow and one over those that they block. A byte's probability after the five
bytes before it is smoothed by that after four, and so on down to none, so
contexts that were rarely seen lean on shorter ones. The difference of a URL's
log-likelihoods, divided by its length, is its score. The score from which URLs
pass is set on hosts that the models have not seen.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (verdict, host and path prefix); a rule also holds for the host's subdomains.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

# Bytes of the longest string counted: a byte and the five before it.
LONGEST = 6
# Counts of the strings of each length go to 2 ** BUCKET_BITS buckets.
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# How much the shorter context weighs, in occurrences of the longer one.
PRIOR = 2.0
# One host in HELD_OUT is left out of the models to find the least score that passes.
HELD_OUT = 4
# Scores are compared in steps of 1 / STEPS when that score is sought.
STEPS = 100
# Bytes whose strings are looked up at a time.
SLICE = 1 << 18

# The last start mark counts as a byte, as the context of the first one.
START, END = b"\x00" * (LONGEST + 1), b"\x01"


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host``, with A-Z lower-cased, and ``path``, up to any ``?`` or ``#``; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract("url", parts, 2), F.lit(""))})


def longest_rule(rules: list[tuple[str, str]], value: int) -> Column:
    """Element ``value`` of the longest of ``rules`` that fits ``host`` and ``path``, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule[1].partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def joined(hosts: list[str], paths: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All URLs' bytes in a row, each between start and end marks, and where each one starts."""
    texts = [START + h.encode() + p.encode() + END for h, p in zip(hosts, paths)]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts[:-1]])


def buckets(octets: np.ndarray) -> Iterator[np.ndarray]:
    """For each length from 1 on, the bucket of the string that ends at each byte from ``LONGEST - 1`` on."""
    wide = octets.astype(np.uint64)
    packed = np.zeros(len(octets) - LONGEST + 1, np.uint64)
    for n in range(LONGEST):
        packed = packed | wide[LONGEST - 1 - n : len(octets) - n] << np.uint64(8 * n)
        yield ((packed + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def slices(octets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The bytes from ``LONGEST`` on, some at a time, each time with the ``LONGEST`` ones before them."""
    for start in range(LONGEST, len(octets), SLICE):
        part = slice(start, min(start + SLICE, len(octets)))
        yield part, octets[start - LONGEST : part.stop]


def count_strings(labelled: DataFrame) -> np.ndarray:
    """Counts by model (blocked, allowed), string length and bucket over ``host, path, allowed``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, LONGEST, BUCKETS), np.int64)
        for batch in batches:
            allowed = batch["allowed"].to_numpy(zero_copy_only=False)
            for side in (0, 1):
                some = batch.filter(pa.array(allowed == side))
                octets, _ = joined(some["host"].to_pylist(), some["path"].to_pylist())
                counts = (octets != 0) | (np.append(octets[1:], 0) != 0)
                for part, context in slices(octets):
                    for n, found in enumerate(buckets(context)):
                        sums[side, n] += np.bincount(found[1:][counts[part]], minlength=BUCKETS)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums.ravel()[seen])], ["place", "count"])

    counted = labelled.select("host", "path", "allowed").mapInArrow(count, "place long, count long")
    table = counted.groupBy("place").agg(F.sum("count").alias("count")).toArrow()  # one row per bucket at most
    sums = np.zeros(2 * LONGEST * BUCKETS)
    sums[table["place"].to_numpy()] = table["count"].to_numpy()
    return sums.reshape(2, LONGEST, BUCKETS)


def log_ratios(octets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log ratio of each byte's probability among allowed to that among blocked URLs; 0 for start marks."""
    ratios = np.zeros(len(octets))
    for part, context in slices(octets):
        found = list(buckets(context))
        odds = []
        for strings in counts:
            share = (strings[0][found[0][1:]] + PRIOR / 256) / (strings[0].sum() + PRIOR)
            for n in range(1, LONGEST):
                seen = strings[n][found[n][1:]]
                share = (seen + PRIOR * share) / (np.maximum(strings[n - 1][found[n - 1][:-1]], seen) + PRIOR)
            odds.append(np.log(share))
        ratios[part] = odds[1] - odds[0]
    return np.where(octets == 0, 0.0, ratios)


def score(counts: np.ndarray) -> Column:
    """Mean log ratio of a URL's bytes, its end counted as one; above 0 if it looks more like an allowed one."""

    @F.pandas_udf("double")
    def scored(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        if hosts.empty:
            return pd.Series([], dtype="float64")
        octets, starts = joined(hosts.tolist(), paths.tolist())
        sizes = np.diff(np.append(starts, len(octets))) - len(START)
        return pd.Series(np.add.reduceat(log_ratios(octets, counts), starts) / sizes)

    return scored("host", "path")


def least_passing(scored: DataFrame) -> float:
    """The score from which URLs pass that is right for the most ``allowed`` ones of each kind; 0 if one kind is missing."""
    step = F.greatest(F.least(F.round(F.col("score") * STEPS), F.lit(10.0 * STEPS)), F.lit(-10.0 * STEPS)).cast("int")
    found = scored.groupBy(step.alias("step")).agg(F.sum(F.col("allowed")), F.sum(1 - F.col("allowed"))).orderBy("step").collect()
    steps, allowed, blocked = np.array(found, dtype=float).reshape(-1, 3).T
    if not allowed.sum() or not blocked.sum():
        return 0.0
    # Share of allowed URLs lost and of blocked ones kept out, if only what lies above the first k steps passes.
    lost, out = (np.concatenate([[0.0], np.cumsum(x) / x.sum()]) for x in (allowed, blocked))
    edges = np.concatenate([[steps[0] - 1], (steps[:-1] + steps[1:]) / 2, [steps[-1] + 1]]) / STEPS
    right = out - lost
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float(edges[best[np.argmin(np.abs(edges[best]))]])


def judge(urls: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``host, path, rule, verdict`` and ``score`` to a table with a ``url`` column.

    ``rule`` is the longest rule that fits; its verdict holds. Without one, the
    URL passes if its ``score`` reaches the calibrated least one. A missing
    URL, or one without ``://``, has an empty host and path and is scored as
    an empty text. If the rules allow or block no URL of the table, the bar is
    a score of 0. Columns of ``urls`` that have one of these names are replaced.
    """
    row = F.struct("*").alias("row")
    parts = with_parts(urls.select(F.col("url").cast("string").alias("url"), row))
    ruled = parts.withColumns({"rule": longest_rule(rules, 1), "verdict": longest_rule(rules, 0)})
    labelled = ruled.where("rule IS NOT NULL").select("host", "path", (F.col("verdict") == "allow").cast("int").alias("allowed"))
    unseen = F.crc32("host") % HELD_OUT == 0
    held_back = count_strings(labelled.where(~unseen))
    least = least_passing(labelled.where(unseen).withColumn("score", score(held_back)))
    scored = ruled.withColumn("score", score(count_strings(labelled)))
    verdict = F.coalesce("verdict", F.when(F.col("score") >= least, "allow").otherwise("block"))
    added = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": verdict, "score": F.col("score")}
    kept = [F.col("row")[name].alias(name) for name in urls.columns if name not in added]
    return scored.select(*kept, *[column.alias(name) for name, column in added.items()])


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by which rule, and its score."""
    judged = judge(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
