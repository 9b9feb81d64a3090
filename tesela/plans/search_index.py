"""A stored index of a corpus, which later searches reuse.

``postings`` says where each word stands, in rows that each cover a bounded
stretch of a file, so even the commonest word of a huge file makes no huge row.
It is partitioned by the words' hash and sorted by word: a search reads the
partitions of its own words, and in them little else. ``texts`` holds the files'
words in order, partitioned by the paths' hash, to show what stands around a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.text import UNKNOWN_DOC, base_name, tokenize
from tesela.plans.search_jobs import placed_words
from tesela.plans.text_jobs import SPANISH_WORDS_SQL
from tesela.session import work_dir
from tesela.sources.tables import read_table

# Partitions of each table, and words of a file that one row covers.
BUCKETS = 32
STRETCH = 4096
# Words shown before and after a phrase.
AROUND = 5

POSTINGS = "word string, path string, stretch bigint, positions array<int>, occurrences bigint, bucket int"
TEXTS = "path string, stretch bigint, words array<struct<position: int, word: string, line_no: int, copies: bigint>>, bucket int"

QUERY = "Canción niño"
PHRASES = ["de la", "En el que", "La niña"]


def bucket(name: str) -> Column:
    """Partition of a word or path."""
    return F.pmod(F.xxhash64(name), F.lit(BUCKETS)).cast("int")


def stretch(position: Column) -> Column:
    """Number of the stretch that a position lies in."""
    return F.floor((position - 1) / STRETCH)


def store_search_index(lines: DataFrame, location: str) -> None:
    """Index the corpus ``lines(path, line_no, line)`` into the folder ``location``, replacing an earlier index."""
    words = placed_words(lines).withColumn("stretch", stretch(F.col("position")))
    row = F.struct("position", "word", "line_no", "copies")
    store_by_bucket(words.groupBy("path", "stretch").agg(F.sort_array(F.collect_list(row)).alias("words")), f"{location}/texts", "path", "stretch")
    # A stored row holds a whole stretch, so its words are grouped before anything is exchanged.
    texts = lines.sparkSession.read.schema(TEXTS).parquet(f"{location}/texts").select("path", "stretch", F.inline("words"))
    places = texts.groupBy("word", "path", "stretch").agg(
        F.sort_array(F.collect_list("position")).alias("positions"), F.sum("copies").alias("occurrences")
    )
    store_by_bucket(places, f"{location}/postings", "word", "path", "stretch")


def store_by_bucket(table: DataFrame, location: str, key: str, *order: str) -> None:
    """Write a table in partitions by the hash of ``key``, sorted; large partitions are shared out among several tasks."""
    dealt = table.withColumn("bucket", bucket(key)).hint("rebalance", "bucket").sortWithinPartitions("bucket", key, *order)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(location)


def words_of(spark: SparkSession, texts: list[str]) -> list[list[str]]:
    """The Spanish words of each of some short texts."""
    return list(spark.range(1).select(*[tokenize(F.lit(text), "spanish").alias(f"t{i}") for i, text in enumerate(texts)]).first()) if texts else []


def read_postings(spark: SparkSession, location: str, words: list[str]) -> DataFrame:
    """Postings of some words; only their partitions are read."""
    asked = spark.createDataFrame([(word,) for word in words], "word string")
    buckets = [row[0] for row in asked.select(bucket("word")).distinct().collect()]
    return spark.read.schema(POSTINGS).parquet(f"{location}/postings").where(F.col("bucket").isin(buckets) & F.col("word").isin(words))


def find_documents(spark: SparkSession, location: str, query: str) -> DataFrame:
    """``doc, matches``: documents that hold every word of ``query``, and how often they hold any of them.

    A document is a file's base name. Lines that were loaded several times
    count as often. A query without words finds nothing.
    """
    words = sorted(set(words_of(spark, [query])[0]))
    doc = base_name("path", UNKNOWN_DOC).alias("doc")
    per_word = read_postings(spark, location, words).groupBy(doc, "word").agg(F.sum("occurrences").alias("occurrences"))
    found = per_word.groupBy("doc").agg(F.sum("occurrences").alias("matches"), F.count(F.lit(1)).alias("words"))
    return found.where(F.col("words") == len(words)).select("doc", "matches")


def find_phrases(spark: SparkSession, location: str, phrases: list[str]) -> DataFrame:
    """``phrase, path, position, line_no, context``: every place where a phrase's words follow each other.

    ``position`` is the number of the first word in its file and ``line_no`` its
    line; ``context`` also shows up to five words on either side. Case and
    accents do not matter. A phrase without words is found nowhere.
    """
    asked = dict(zip(phrases, words_of(spark, phrases)))
    parts = [(phrase, offset, word, len(words)) for phrase, words in asked.items() for offset, word in enumerate(words)]
    parts = spark.createDataFrame(parts, "phrase string, offset int, word string, length int")
    postings = read_postings(spark, location, sorted({word for words in asked.values() for word in words}))
    starts = postings.join(F.broadcast(parts), "word").select("phrase", "length", "path", "offset", F.explode("positions").alias("position"))
    hits = starts.groupBy("phrase", "length", "path", (F.col("position") - F.col("offset")).alias("start")).agg(F.count(F.lit(1)).alias("words"))
    hits = hits.where(F.col("words") == F.col("length")).drop("words")

    low, high = F.greatest(F.col("start") - AROUND, F.lit(1)), F.col("start") + F.col("length") - 1 + AROUND
    needed = hits.select("*", low.alias("low"), high.alias("high"), bucket("path").alias("bucket"), F.explode(F.sequence(stretch(low), stretch(high))).alias("stretch"))
    texts = spark.read.schema(TEXTS).parquet(f"{location}/texts").withColumnRenamed("path", "file")
    shown = needed.join(texts, ["bucket", "stretch"]).where(F.col("path").eqNullSafe(F.col("file")))
    near = F.filter("words", lambda word: word["position"].between(F.col("low"), F.col("high")))
    pieces = shown.groupBy("phrase", "path", "start").agg(F.array_sort(F.flatten(F.collect_list(near))).alias("near"))
    first = F.filter("near", lambda word: word["position"] == F.col("start"))[0]
    return pieces.select("phrase", "path", F.col("start").alias("position"), first["line_no"].alias("line_no"), F.array_join("near.word", " ").alias("context"))


def indexed_corpus(spark: SparkSession, data_dir: str) -> str:
    """Index the corpus of ``data_dir`` into a fresh work folder."""
    location = work_dir(spark, "search-index")
    store_search_index(read_table(spark, data_dir, "corpus_lines"), location)
    return location


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold all words of an example query, from a stored index."""
    return find_documents(spark, indexed_corpus(spark, data_dir), QUERY)


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where some example phrases occur, from a stored index."""
    return find_phrases(spark, indexed_corpus(spark, data_dir), PHRASES)


# DuckDB SQL for the expected places of the example phrases.
PHRASE_SEARCH_SQL = f"""
WITH u AS (SELECT DISTINCT path, line_no, line FROM corpus_lines),
w AS (SELECT path, line_no, {SPANISH_WORDS_SQL.format(x='line')} AS words FROM u),
e AS (SELECT path, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM w),
n AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no, place) AS position FROM e),
f AS (SELECT path, list(word ORDER BY position) AS words, list(line_no ORDER BY position) AS numbers FROM n GROUP BY path),
q AS (SELECT phrase, {SPANISH_WORDS_SQL.format(x='phrase')} AS asked FROM (SELECT unnest({PHRASES!r}) AS phrase)),
h AS (SELECT *, unnest(range(1, len(words) - len(asked) + 2)) AS position FROM f, q)
SELECT phrase, path, CAST(position AS INTEGER) AS position, numbers[position] AS line_no,
       array_to_string(words[greatest(position - {AROUND}, 1):position + len(asked) - 1 + {AROUND}], ' ') AS context
FROM h WHERE words[position:position + len(asked) - 1] = asked
"""
