"""Divergences and typical terms against a plain version, also when cut into many cells."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tesela.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, least_docs: int) -> set[tuple]:
    """All result rows by loops over every pair of sources and every term."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.translate(LOWER) for w in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    found = set()
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= least_docs]
        sources = [s for g, s in counts if g == lang]
        together = sum((counts[lang, s] for s in sources), Counter())

        def shares(seen):
            total = sum(seen[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (seen[t] + 2) // (total + 2 * len(kept)) for t in kept}

        by_source, whole = {s: shares(counts[lang, s]) for s in sources}, shares(together)

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s, p in by_source.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in by_source.items() if o != s]
            typical = [(-apart(p[t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(typical)[: divergence.TOP_TERMS])):
                found |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_a_plain_audit(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "source", "text").collect()
    found = [tuple(r) for r in divergence.source_divergences(spark, data_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, 10)


def test_cells_add_up(table, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    monkeypatch.setattr(divergence, "PIECE", 10)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 20)
    rnd = random.Random(2)
    words = ["Ana", "río", "x", "日本", "b2c", "Über", "zoo", "one", "two", "three"]
    rows = [(rnd.choice("ab"), f"s{rnd.randrange(7)}", " ".join(rnd.choices(words[: rnd.randrange(1, 11)], k=rnd.randrange(9)))) for _ in range(200)]
    rows += [("a", "silent", None), ("a", "silent", ""), ("lone", "only", "rare words"), (None, None, "1 2 3"), ("a", "s1", "word " * 50_000)]
    docs = table([(*r, 1, "t") for r in rows], "lang string, source string, text string, count int, term string")
    audit = divergence.Audit(docs, least_docs=5)
    found = {(r.lang, r.source, "pair", r.other, r.value) for r in audit.divergences().collect()}
    found |= {(r.lang, r.source, "term", r.term, r.value) for r in audit.typical_terms().collect()}
    assert found == {r[:5] for r in plain_audit(rows, 5)}


def test_shares_are_exact_for_huge_counts(spark):
    count, total, vocabulary = 7 * 10**15 + 1, 9 * 10**17 + 7, 10**9 + 7
    row = spark.range(1).select(divergence.share(F.lit(count), F.lit(total), F.lit(vocabulary))).first()
    assert row[0] == 1 + 1_000_000_000 * (count + 2) // (total + 2 * vocabulary)


def test_no_documents(table):
    audit = divergence.Audit(table([], "lang string, source string, text string"))
    assert audit.divergences().collect() == [] and audit.typical_terms().collect() == []
