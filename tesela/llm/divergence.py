"""How far the sources of a language differ in their words, and by which ones.

Each source gives every common term of its language a smoothed share, a whole
number of billionths. The triangular divergence of two sources adds up how far
their shares lie apart, over all terms. All arithmetic is on whole numbers, so
the results do not depend on how the work was divided.

Comparing all sources over all terms fills a cube: sources, sources again, and
terms. It is cut into cells of a block of sources, another block of sources and
a block of terms. Each cell gets its two slices of the table of shares and
computes its part of the divergences; the parts are added up along the terms.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesela.llm.tables import read_documents, stored

# A term counts if it is in so many documents of its language.
LEAST_DOCS = 10
# Terms reported per source.
TOP_TERMS = 10
# About so many sources and terms span a cell of the cube.
BLOCK_SOURCES = 64
BLOCK_TERMS = 4096

# Terms are runs of ASCII letters and of all signs beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b) in string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))
# Bytes of a text that are split into terms at a time, and counts held before they are passed on.
PIECE = 1 << 20
HELD_COUNTS = 200_000


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece."""
    octets = text.encode().translate(TERM_BYTES)
    start = 0
    while start < len(octets):
        end = octets.find(b" ", start + PIECE)
        end = len(octets) if end < 0 else end
        yield octets[start:end].split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``: occurrences of each term and documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                words = pa.array(list(found), pa.binary()).cast(pa.string())
                held = holders[lang, source]
                columns = [pa.array([value] * len(found), pa.string()) for value in (lang, source)]
                numbers = [pa.array(list(found.values()), pa.int64()), pa.array([held[w] for w in found], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, words, *numbers], ["lang", "source", "term", "count", "docs"])
            counts.clear()
            holders.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                distinct = set()
                for words in terms(text.as_py()):
                    counts[lang, source].update(words)
                    distinct.update(words)
                holders[lang, source].update(distinct)
            if sum(map(len, counts.values())) > HELD_COUNTS:
                yield from rows()
        yield from rows()

    counted = docs.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, vocabulary: Column) -> Column:
    """Smoothed share of a term in billionths, from 1 on; 1 if there are no terms."""
    part = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    over = F.nullif(total + 2 * vocabulary, F.lit(0)).cast("decimal(20,0)")
    return 1 + F.coalesce(F.call_function("div", part, over), F.lit(0))


def compare(table: pa.Table) -> pa.Table:
    """One cell's part of the divergences between the sources of its two blocks.

    Rows without a term list the sources, with the share of a term they lack.
    """
    listed = table.filter(table["term"].is_null())
    found = table.filter(table["term"].is_valid())
    names = listed["source"].to_pylist()
    places = {name: i for i, name in enumerate(names)}
    lacking = listed["share"].to_numpy()
    words = found["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(lacking[:, None], len(words.dictionary), axis=1)
    shares[[places[s] for s in found["source"].to_pylist()], words.indices.to_numpy()] = found["share"].to_numpy()

    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    blocks = listed["block"].to_numpy()
    rows = defaultdict(list)
    for a in np.flatnonzero(blocks == low):
        others = np.flatnonzero(blocks == high)
        others = others[others > a] if low == high else others
        for column, p, q in (("value", shares[a], shares[others]), ("rest", lacking[a, None], lacking[others, None])):
            rows[column].extend(((p - q) ** 2 // (p + q)).sum(axis=1).tolist())
        rows["source"].extend([names[a]] * len(others))
        rows["other"].extend(names[b] for b in others)
    pairs = len(rows["source"])
    same = [pa.array([value] * pairs, kind) for value, kind in (
        (table["lang"][0].as_py(), pa.string()), (len(words.dictionary), pa.int64()), (listed["vocabulary"][0].as_py(), pa.int64())
    )]
    texts, numbers = ([pa.array(rows[c], kind) for c in names] for names, kind in ((("source", "other"), pa.string()), (("value", "rest"), pa.int64())))
    return pa.Table.from_arrays([*same, *texts, *numbers], ["lang", "terms", "vocabulary", "source", "other", "value", "rest"])


class Audit:
    """Shares of the common terms in every source of ``docs(lang, source, text)``.

    NULL counts as empty text in all three columns; other columns play no part.
    ``sources`` has one row per language and source, even without terms,
    ``shares`` one per common term that occurs in a source.
    """

    def __init__(self, docs: DataFrame, least_docs: int = LEAST_DOCS):
        texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
        term = Window.partitionBy("lang", "term")
        counted = count_terms(texts).withColumns({"holders": F.sum("docs").over(term), "lang_count": F.sum("count").over(term)})
        kept = stored(counted.where(F.col("holders") >= least_docs).drop("docs", "holders"), "common-terms")

        zero = F.lit(0).cast("long")
        totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
        per_term = kept.select("lang", "term", "lang_count").distinct()
        langs = per_term.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_count").alias("lang_total"))
        listed = texts.select("lang", "source").distinct()
        sizes = listed.groupBy("lang").agg(F.count("*").alias("sources")).join(langs, "lang", "left")
        known = listed.join(totals, ["lang", "source"], "left").join(sizes, "lang").na.fill(0)
        blocks = F.ceil(F.col("sources") / BLOCK_SOURCES)
        self.sources = stored(
            known.withColumns({
                "lacking": share(zero, F.col("total"), F.col("vocabulary")),
                "blocks": blocks,
                "block": F.pmod(F.xxhash64("source"), blocks),
                "slices": F.greatest(F.ceil(F.col("vocabulary") / BLOCK_TERMS), F.lit(1)),
            }),
            "sources",
        )
        self.shares = kept.join(self.sources, ["lang", "source"]).withColumns({
            "share": share(F.col("count"), F.col("total"), F.col("vocabulary")),
            "lang_share": share(F.col("lang_count"), F.col("lang_total"), F.col("vocabulary")),
        })

    def divergences(self) -> DataFrame:
        """``lang, source, other, value``: divergence of each source from each other one of its language."""
        row = ["lang", "source", "block", "blocks", "vocabulary"]
        found = self.shares.select(*row, F.pmod(F.xxhash64("term"), "slices").alias("slice"), "term", "share")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
        listed = self.sources.select(*row, every.alias("slice"), F.lit(None).cast("string").alias("term"), F.col("lacking").alias("share"))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
        cells = found.unionAll(listed).select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        parts = cells.groupBy("lang", "low", "high", "slice").applyInArrow(
            compare, "lang string, terms long, vocabulary long, source string, other string, value long, rest long"
        )
        # Terms that neither slice of a cell holds add the same amount each.
        unseen = F.first("rest") * (F.first("vocabulary") - F.sum("terms"))
        pairs = parts.groupBy("lang", "source", "other").agg((F.sum("value") + unseen).alias("value"))
        both = F.array(F.struct("source", "other"), F.struct(F.col("other").alias("source"), F.col("source").alias("other")))
        return pairs.select("lang", F.explode(both).alias("pair"), "value").select("lang", "pair.*", "value")

    def typical_terms(self, most: int = TOP_TERMS) -> DataFrame:
        """``lang, source, term, value, rank``: terms that add most to a source's divergence from its whole language, of those it uses more."""
        p, q = F.col("share"), F.col("lang_share")
        value = F.call_function("div", (p - q) * (p - q), p + q)
        found = self.shares.where(p > q).select("lang", "source", "term", value.alias("value"))
        return found.withColumn("rank", F.row_number().over(by_value("term"))).where(F.col("rank") <= most)


def by_value(item: str) -> Window:
    """Rows of a source, largest value first, then by item."""
    return Window.partitionBy("lang", "source").orderBy(F.desc("value"), item)


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of every two sources of a language (part ``pair``), and each source's most typical terms (part ``term``)."""
    audit = Audit(read_documents(spark, data_dir))
    pairs = audit.divergences().withColumn("rank", F.row_number().over(by_value("other")))
    columns = ["value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), *columns).unionAll(
        audit.typical_terms().select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), *columns)
    )
