"""Word counts, inverted indexes and corpus statistics as Spark jobs.

Input is a table of corpus lines ``path, line_no, line`` (one row per line of
every file; whole files may have been loaded twice, so rows can repeat). A
document is a file's base name, so equal names in different folders are one
document.

Every job tokenizes with built-in expressions, explodes words and aggregates
with partial (map-side) aggregation before the shuffle, so a hot word costs one
partial row per map task rather than one row per occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesela.functions.text import UNKNOWN_DOC, base_name, is_blank, path_segment, plain_quoted, tokenize
from tesela.operators.relational import top_n_per_group
from tesela.operators.similarity import similar_pairs
from tesela.session import cut_lineage, spread, work_dir
from tesela.sources.sinks import tsv_record, write_postings, write_sorted_shards, write_tsv
from tesela.sources.tables import read_table, store_table
from tesela.sources.text import integer_value, parse_key_value

# Parts in which the documents of one word are joined with its document frequency.
JOIN_PARTS = 16

# ---------------------------------------------------------------------------
# Building blocks


def tokenize_lines(lines: DataFrame, tokenizer: str = "spanish") -> DataFrame:
    """``path, line_no, words`` for every line, repeats included, order kept."""
    return lines.select("path", "line_no", tokenize("line", tokenizer).alias("words"))


def word_occurrences(lines: DataFrame, tokenizer: str = "spanish", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence, with any ``keep`` columns alongside."""
    keep = keep or []
    return lines.select(*keep, F.explode(tokenize("line", tokenizer)).alias("word"))


def count_words(lines: DataFrame, tokenizer: str = "spanish") -> DataFrame:
    """``word, total``: occurrences of each word over all lines."""
    return word_occurrences(lines, tokenizer).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def most_frequent_first(counts: DataFrame) -> DataFrame:
    """Order word counts by total descending, ties by word in byte order."""
    return counts.orderBy(F.desc("total"), F.asc("word"))


def with_doc(lines: DataFrame) -> DataFrame:
    """Add ``doc``, the base name of ``path`` (``UNKNOWN_DOC`` without a path)."""
    return lines.withColumn("doc", base_name("path", UNKNOWN_DOC))


def postings(lines: DataFrame, tokenizer: str = "spanish") -> DataFrame:
    """Distinct ``word, doc`` pairs: the skew-safe form of an inverted index."""
    return word_occurrences(with_doc(lines), tokenizer, keep=["doc"]).distinct()


def build_inverted_index(lines: DataFrame, tokenizer: str = "spanish") -> DataFrame:
    """``word, docs``: the sorted distinct documents holding each word.

    Pairs are de-duplicated first (hashed on word and doc, so evenly spread),
    then gathered per word with partial aggregation. A word held by every
    document still yields a single row, as the result requires.
    """
    pairs = postings(lines, tokenizer)
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list("doc")).alias("docs"))


def doc_term_counts(lines: DataFrame) -> DataFrame:
    """``doc, word, count``: occurrences of each Spanish word within each doc."""
    occ = word_occurrences(with_doc(lines), "spanish", keep=["doc"])
    return occ.groupBy("doc", "word").agg(F.count(F.lit(1)).alias("count"))


def doc_frequencies(lines: DataFrame) -> DataFrame:
    """``word, docs``: number of distinct docs holding each Spanish word."""
    return postings(lines).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))


# ---------------------------------------------------------------------------
# Jobs over a lines DataFrame


def wordcount_spanish_job(lines: DataFrame) -> DataFrame:
    """Accent-folded Spanish word counts."""
    return count_words(lines, "spanish")


def wordcount_letters_job(lines: DataFrame) -> DataFrame:
    """Letter-run counts, most frequent first."""
    return most_frequent_first(count_words(lines, "letters"))


def wordcount_alnum_job(lines: DataFrame) -> DataFrame:
    """Letter-and-digit run counts, most frequent first."""
    return most_frequent_first(count_words(lines, "alnum"))


def inverted_index_spanish_job(lines: DataFrame) -> DataFrame:
    """Spanish word to its sorted distinct documents."""
    return build_inverted_index(lines, "spanish")


def inverted_index_letters_job(lines: DataFrame) -> DataFrame:
    """Lower-case letter run to its comma-joined documents, words ascending."""
    index = build_inverted_index(lines, "lower_letters")
    return index.select("word", F.array_join("docs", ", ").alias("docs")).orderBy("word")


def wordcount_by_collection_job(lines: DataFrame) -> DataFrame:
    """Spanish word counts per top-level collection (third path segment)."""
    occ = word_occurrences(
        lines.withColumn("collection", path_segment("path", 2)), "spanish", keep=["collection"]
    )
    return occ.groupBy("collection", "word").agg(F.count(F.lit(1)).alias("total"))


def word_bigrams_job(lines: DataFrame) -> DataFrame:
    """Counts of consecutive Spanish word pairs within each line."""
    words = tokenize("line", "spanish")
    n = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice(words, 1, n),
        F.slice(words, 2, n),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )
    exploded = lines.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
    return exploded.groupBy("first", "second").agg(F.count(F.lit(1)).alias("total"))


def tfidf_top_terms_job(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most distinctive words of each doc: tf * ln(N / df).

    ``N`` counts every doc, also one without words. The term counts feed two
    branches (scores and document frequencies), so they are written once to the
    shared checkpoint folder rather than tokenizing the corpus twice.
    """
    tf = cut_lineage(doc_term_counts(lines))
    # Every document holds the commonest words, so each word is joined in several parts.
    part = F.pmod(F.xxhash64("doc"), F.lit(JOIN_PARTS)).alias("part")
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))))
    n_docs = lines.select(F.count_distinct(base_name("path", UNKNOWN_DOC))).scalar()
    scored = tf.select("*", part).join(df, ["word", "part"]).select(
        "doc",
        "word",
        F.col("count").alias("tf"),
        (F.col("count") * F.ln(n_docs.cast("double") / F.col("df"))).alias("score"),
    )
    # Scores that are equal in exact arithmetic (2 ln 9 and 4 ln 3) can differ
    # in the last bit; ranking on the score rounded to 10 decimals lets such
    # ties fall to the word order.
    ranked = top_n_per_group(scored, ["doc"], [F.desc(F.round("score", 10)), F.asc("word")], k)
    return ranked.select("doc", "rank", "word", "tf", "score")


def top_words_per_doc_job(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of each doc, ties by word."""
    counts = doc_term_counts(lines)
    return top_n_per_group(counts, ["doc"], [F.desc("count"), F.asc("word")], k).select(
        "doc", "rank", "word", "count"
    )


def corpus_file_stats_job(lines: DataFrame) -> DataFrame:
    """Per-file line, blank-line, character and word statistics.

    A file loaded twice is counted once: each (path, line_no) counts once. Every
    line gives one row without a word, which carries its own figures, and one
    per word; both are added up per file and word in a single pass.
    """
    words = F.coalesce(tokenize("line", "spanish"), F.array().cast("array<string>"))
    entries = lines.dropDuplicates(["path", "line_no"]).select(
        "path",
        is_blank("line").alias("blank"),
        F.length("line").alias("size"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), words)).alias("word"),
    )
    per_word = entries.groupBy("path", "word").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("blank").alias("blank"),
        F.sum("size").alias("chars"),
        F.max("size").alias("longest"),
    )
    of_lines, of_words = F.col("word").isNull(), F.col("word").isNotNull()
    return per_word.groupBy("path").agg(
        F.sum(F.when(of_lines, F.col("n"))).alias("lines"),
        F.sum(F.when(of_lines, F.col("blank"))).alias("blank_lines"),
        F.sum(F.when(of_lines, F.col("chars"))).alias("chars"),
        F.max(F.when(of_lines, F.col("longest"))).alias("max_line_chars"),
        F.sum(F.when(of_words, F.col("n")).otherwise(0)).alias("words"),
        F.count_if(of_words).alias("distinct_words"),
    )


def duplicate_lines_job(lines: DataFrame) -> DataFrame:
    """Non-blank line texts found in two or more files."""
    texts = lines.where(~is_blank("line"))
    per_line = texts.groupBy("line").agg(
        F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("occurrences")
    )
    return per_line.where(F.col("files") >= 2)


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """``path, fingerprint``: an order-aware hash of each file's content.

    Rows equal in (path, line_no) are copies of one line, so each line is
    counted once. Each (line_no, line) is hashed with its line number, and the
    hashes are summed, so the fingerprint is computed with partial
    aggregation and no file is ever gathered into one row.
    """
    unique = lines.dropDuplicates(["path", "line_no"])
    h1 = F.xxhash64("line_no", "line").cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second"), "line", "line_no").cast("decimal(20,0)")
    return unique.groupBy("path").agg(
        F.sum(h1).alias("h1"), F.sum(h2).alias("h2"), F.count(F.lit(1)).alias("n")
    ).select("path", F.concat_ws(":", "h1", "h2", "n").alias("fingerprint"))


def duplicate_files_job(lines: DataFrame) -> DataFrame:
    """Paths whose whole content equals that of at least one other path."""
    prints = file_fingerprints(lines)
    groups = prints.groupBy("fingerprint").agg(
        F.min("path").alias("group_first"), F.count(F.lit(1)).alias("files")
    ).where(F.col("files") >= 2)
    return prints.join(groups, "fingerprint").select("path", "group_first", "files")


def boolean_search_job(lines: DataFrame, query: str = "Canción niño") -> DataFrame:
    """Docs holding every Spanish word of ``query``, with total term matches."""
    spark = lines.sparkSession
    terms = [
        r[0]
        for r in spark.range(1)
        .select(F.explode(F.array_distinct(tokenize(F.lit(query), "spanish"))).alias("t"))
        .collect()
    ]
    if not terms:
        return spark.createDataFrame([], "doc string, matches bigint")
    occ = word_occurrences(with_doc(lines), "spanish", keep=["doc"]).where(F.col("word").isin(terms))
    per_doc = occ.groupBy("doc").agg(
        F.count_distinct("word").alias("found"), F.count(F.lit(1)).alias("matches")
    )
    return per_doc.where(F.col("found") == len(terms)).select("doc", "matches")


def approx_distinct_words_job(lines: DataFrame) -> DataFrame:
    """Exact token count and a HyperLogLog estimate of the vocabulary size."""
    occ = word_occurrences(lines, "spanish")
    return occ.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", 0.01).cast("bigint").alias("words"),
    )


def approx_top_words_job(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent Spanish words (exact counts, top-k selection)."""
    return most_frequent_first(count_words(lines, "spanish")).limit(k)


# ---------------------------------------------------------------------------
# Key/value records and partial counts


def scan_key_value_job(shards: DataFrame) -> DataFrame:
    """Parsed ``shard, key, value`` records of count shards."""
    return parse_key_value(shards, record="record", keep=["shard"])


def merge_partial_counts_job(shards: DataFrame) -> DataFrame:
    """Sum well-formed partial counts per exact key across all shards."""
    parsed = parse_key_value(shards, record="record").select("key", integer_value("value").alias("n"))
    valid = parsed.where(F.col("n").isNotNull())
    return valid.groupBy("key").agg(F.sum(F.col("n").cast("decimal(38,0)")).cast("bigint").alias("total"))


# ---------------------------------------------------------------------------
# Entry points over a data folder holding ``corpus_lines.parquet``


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus lines of ``data_dir``, spread over the cluster for tokenizing.

    Tokenizing is the costly step, so a scan that arrives in fewer splits
    than there are cores is spread first; parsing count shards is cheap and
    reads them as they come.
    """
    return spread(read_table(spark, data_dir, "corpus_lines"))


def tokenize_spanish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accent-folded Spanish words of each corpus line."""
    return tokenize_lines(corpus_lines(spark, data_dir), "spanish")


def tokenize_alnum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case ASCII letter-and-digit runs of each corpus line."""
    return tokenize_lines(corpus_lines(spark, data_dir), "alnum")


def tokenize_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of ASCII letters and ñ of each corpus line, lower-cased."""
    return tokenize_lines(corpus_lines(spark, data_dir), "letters")


def tokenize_lower_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of a-z and ñ of each lower-cased corpus line."""
    return tokenize_lines(corpus_lines(spark, data_dir), "lower_letters")


def wordcount_spanish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accent-folded Spanish word counts over the whole corpus."""
    return wordcount_spanish_job(corpus_lines(spark, data_dir))


def wordcount_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-run counts, most frequent first."""
    return wordcount_letters_job(corpus_lines(spark, data_dir))


def wordcount_alnum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-and-digit run counts, most frequent first."""
    return wordcount_alnum_job(corpus_lines(spark, data_dir))


def inverted_index_spanish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish word to sorted distinct documents."""
    return inverted_index_spanish_job(corpus_lines(spark, data_dir))


def inverted_index_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case letter run to comma-joined documents, words ascending."""
    return inverted_index_letters_job(corpus_lines(spark, data_dir))


def doc_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency of each Spanish word in each document."""
    return doc_term_counts(corpus_lines(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of documents holding each Spanish word."""
    return doc_frequencies(corpus_lines(spark, data_dir))


def tfidf_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most distinctive words of each document by tf-idf."""
    return tfidf_top_terms_job(corpus_lines(spark, data_dir))


def top_words_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent words of each document."""
    return top_words_per_doc_job(corpus_lines(spark, data_dir))


def wordcount_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish word counts per top-level collection folder."""
    return wordcount_by_collection_job(corpus_lines(spark, data_dir))


def word_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive Spanish word pairs within lines."""
    return word_bigrams_job(corpus_lines(spark, data_dir))


def corpus_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file size statistics."""
    return corpus_file_stats_job(corpus_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines present in more than one file."""
    return duplicate_lines_job(corpus_lines(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of files with identical content."""
    return duplicate_files_job(corpus_lines(spark, data_dir))


def boolean_search(spark: SparkSession, data_dir: str, query: str = "Canción niño") -> DataFrame:
    """Documents holding every word of the query."""
    return boolean_search_job(corpus_lines(spark, data_dir), query)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count and estimated vocabulary size."""
    return approx_distinct_words_job(corpus_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent Spanish words."""
    return approx_top_words_job(corpus_lines(spark, data_dir))


def scan_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ``key<TAB>value`` records of the count shards."""
    return scan_key_value_job(read_table(spark, data_dir, "count_shards"))


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total per key of the partial counts left in earlier output shards."""
    return merge_partial_counts_job(read_table(spark, data_dir, "count_shards"))



# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, over views named after the
# input tables. The test-suite runs it to check the Spark jobs.

# DuckDB lower-cases İ to a plain i; Java (and so Spark) gives i plus a
# combining dot above, which then ends a word. The replace restores that.
_LOWER = "lower(replace({x}, 'İ', 'i' || chr(775)))"
SPANISH_WORDS_SQL = (
    "list_filter(regexp_extract_all(translate(" + _LOWER + ", 'áéíóúü', 'aeiouu'), '[\\p{{L}}\\p{{N}}_]+'), "
    "lambda w: regexp_full_match(w, '[a-zñ]+'))"
)
_ALNUM_WORDS = "regexp_extract_all(" + _LOWER + ", '[a-z0-9]+')"
_LETTER_WORDS = "list_transform(regexp_extract_all({x}, '[a-zñA-ZÑ]+'), lambda w: lower(w))"
_LOWER_LETTER_WORDS = "regexp_extract_all(" + _LOWER + ", '[a-zñ]+')"
DOC_NAME_SQL = "regexp_extract(path, '([^/]*)$', 1)"

TOKENIZE_SPANISH_SQL = f"SELECT path, line_no, {SPANISH_WORDS_SQL.format(x='line')} AS words FROM corpus_lines"
TOKENIZE_ALNUM_SQL = f"SELECT path, line_no, {_ALNUM_WORDS.format(x='line')} AS words FROM corpus_lines"
TOKENIZE_LETTERS_SQL = f"SELECT path, line_no, {_LETTER_WORDS.format(x='line')} AS words FROM corpus_lines"
TOKENIZE_LOWER_LETTERS_SQL = (
    f"SELECT path, line_no, {_LOWER_LETTER_WORDS.format(x='line')} AS words FROM corpus_lines"
)

WORDCOUNT_SPANISH_SQL = f"""
SELECT w AS word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT unnest({SPANISH_WORDS_SQL.format(x='line')}) AS w FROM corpus_lines)
GROUP BY w
"""

WORDCOUNT_LETTERS_SQL = f"""
SELECT w AS word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT unnest({_LETTER_WORDS.format(x='line')}) AS w FROM corpus_lines)
GROUP BY w ORDER BY total DESC, word
"""

WORDCOUNT_ALNUM_SQL = f"""
SELECT w AS word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT unnest({_ALNUM_WORDS.format(x='line')}) AS w FROM corpus_lines)
GROUP BY w ORDER BY total DESC, word
"""

INVERTED_INDEX_SPANISH_SQL = f"""
SELECT w AS word, list_sort(list(DISTINCT doc)) AS docs
FROM (SELECT {DOC_NAME_SQL} AS doc, unnest({SPANISH_WORDS_SQL.format(x='line')}) AS w FROM corpus_lines)
GROUP BY w
"""

INVERTED_INDEX_LETTERS_SQL = f"""
SELECT w AS word, array_to_string(list_sort(list(DISTINCT doc)), ', ') AS docs
FROM (SELECT {DOC_NAME_SQL} AS doc, unnest({_LOWER_LETTER_WORDS.format(x='line')}) AS w FROM corpus_lines)
GROUP BY w ORDER BY word
"""

DOC_WORD_COUNTS_SQL = f"""
SELECT doc, w AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {DOC_NAME_SQL} AS doc, unnest({SPANISH_WORDS_SQL.format(x='line')}) AS w FROM corpus_lines)
GROUP BY doc, w
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT w AS word, CAST(count(DISTINCT doc) AS BIGINT) AS docs
FROM (SELECT {DOC_NAME_SQL} AS doc, unnest({SPANISH_WORDS_SQL.format(x='line')}) AS w FROM corpus_lines)
GROUP BY w
"""

TFIDF_TOP_TERMS_SQL = f"""
WITH occ AS (
  SELECT {DOC_NAME_SQL} AS doc, unnest({SPANISH_WORDS_SQL.format(x='line')}) AS word FROM corpus_lines
), tf AS (
  SELECT doc, word, count(*) AS tf FROM occ GROUP BY doc, word
), df AS (
  SELECT word, count(*) AS df FROM tf GROUP BY word
), n AS (
  SELECT count(DISTINCT {DOC_NAME_SQL}) AS n FROM corpus_lines
), scored AS (
  SELECT tf.doc, tf.word, tf.tf, tf.tf * ln(CAST(n.n AS DOUBLE) / df.df) AS score
  FROM tf JOIN df USING (word), n
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc ORDER BY round(score, 10) DESC, word) AS rank FROM scored
)
SELECT doc, CAST(rank AS INTEGER) AS rank, word, CAST(tf AS BIGINT) AS tf, score
FROM ranked WHERE rank <= 10
"""

TOP_WORDS_PER_DOC_SQL = f"""
WITH tf AS (
  SELECT doc, word, count(*) AS count
  FROM (SELECT {DOC_NAME_SQL} AS doc, unnest({SPANISH_WORDS_SQL.format(x='line')}) AS word FROM corpus_lines)
  GROUP BY doc, word
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc ORDER BY count DESC, word) AS rank FROM tf
)
SELECT doc, CAST(rank AS INTEGER) AS rank, word, CAST(count AS BIGINT) AS count
FROM ranked WHERE rank <= 5
"""

WORDCOUNT_BY_COLLECTION_SQL = f"""
SELECT collection, w AS word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT split_part(path, '/', 3) AS collection, unnest({SPANISH_WORDS_SQL.format(x='line')}) AS w
      FROM corpus_lines)
GROUP BY collection, w
"""

WORD_BIGRAMS_SQL = f"""
WITH lw AS (SELECT {SPANISH_WORDS_SQL.format(x='line')} AS w FROM corpus_lines),
pairs AS (
  SELECT unnest(list_transform(range(1, len(w)), lambda i: {{'first': w[i], 'second': w[i + 1]}})) AS p
  FROM lw
)
SELECT p.first AS first, p.second AS second, CAST(count(*) AS BIGINT) AS total
FROM pairs GROUP BY 1, 2
"""

CORPUS_FILE_STATS_SQL = f"""
WITH u AS (SELECT DISTINCT path, line_no, line FROM corpus_lines),
w AS (SELECT path, {SPANISH_WORDS_SQL.format(x='line')} AS words, line FROM u),
sizes AS (
  SELECT path, count(*) AS lines,
         count(*) FILTER (WHERE regexp_full_match(line, '[ \\t\\n\\r\\f\\v]*')) AS blank_lines,
         sum(length(line)) AS chars, max(length(line)) AS max_line_chars, sum(len(words)) AS words
  FROM w GROUP BY path
),
vocab AS (
  SELECT path, count(DISTINCT word) AS distinct_words
  FROM (SELECT path, unnest(words) AS word FROM w) GROUP BY path
)
SELECT s.path, CAST(lines AS BIGINT) AS lines, CAST(blank_lines AS BIGINT) AS blank_lines,
       CAST(chars AS BIGINT) AS chars, CAST(max_line_chars AS INTEGER) AS max_line_chars,
       CAST(words AS BIGINT) AS words, CAST(coalesce(distinct_words, 0) AS BIGINT) AS distinct_words
FROM sizes s LEFT JOIN vocab v USING (path)
"""

DUPLICATE_LINES_SQL = """
SELECT line, CAST(count(DISTINCT path) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS occurrences
FROM corpus_lines
WHERE NOT regexp_full_match(line, '[ \\t\\n\\r\\f\\v]*')
GROUP BY line HAVING count(DISTINCT path) >= 2
"""

DUPLICATE_FILES_SQL = """
WITH u AS (SELECT DISTINCT path, line_no, line FROM corpus_lines),
content AS (
  SELECT path, md5(string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no)) AS h
  FROM u GROUP BY path
),
groups AS (SELECT h, min(path) AS group_first, count(*) AS files FROM content GROUP BY h HAVING count(*) >= 2)
SELECT c.path, g.group_first, CAST(g.files AS BIGINT) AS files FROM content c JOIN groups g USING (h)
"""

BOOLEAN_SEARCH_SQL = f"""
WITH terms AS (SELECT DISTINCT unnest({SPANISH_WORDS_SQL.format(x="'Canción niño'")}) AS t),
occ AS (
  SELECT {DOC_NAME_SQL} AS doc, unnest({SPANISH_WORDS_SQL.format(x='line')}) AS w FROM corpus_lines
)
SELECT doc, CAST(count(*) AS BIGINT) AS matches
FROM occ WHERE w IN (SELECT t FROM terms)
GROUP BY doc HAVING count(DISTINCT w) = (SELECT count(*) FROM terms)
"""

_TRIMMED = "regexp_replace(record, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g')"

SCAN_KEY_VALUE_SQL = f"""
WITH t AS (SELECT shard, {_TRIMMED} AS r FROM count_shards)
SELECT shard, r[1:strpos(r, chr(9)) - 1] AS key, r[strpos(r, chr(9)) + 1:] AS value
FROM t WHERE r <> '' AND strpos(r, chr(9)) > 0
"""

MERGE_PARTIAL_COUNTS_SQL = f"""
WITH t AS (SELECT {_TRIMMED} AS r FROM count_shards),
kv AS (
  SELECT r[1:strpos(r, chr(9)) - 1] AS key,
         regexp_replace(r[strpos(r, chr(9)) + 1:], '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g') AS v
  FROM t WHERE r <> '' AND strpos(r, chr(9)) > 0
)
SELECT key, CAST(sum(TRY_CAST(v AS BIGINT)) AS BIGINT) AS total
FROM kv WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
GROUP BY key
"""


# ---------------------------------------------------------------------------
# Near-duplicate files


def file_shingles(lines: DataFrame, size: int = 3, block: int = 10_000) -> DataFrame:
    """Distinct ``doc, sh``: hashed runs of ``size`` consecutive Spanish words
    of each file, over its distinct lines in line order, lines joined.

    Lines without words are skipped. A line's last words pair with the first
    words of the lines after it. Lines are grouped into blocks of ``block``
    line numbers: the following words inside a block come from a window over
    the block, and across blocks from the first words of the next blocks
    (a window over one row per block), so no window ever holds more than a
    block of a file, however large the file.
    """
    need = size - 1
    empty = F.array().cast("array<string>")
    words = (
        lines.dropDuplicates(["path", "line_no"])
        .select("path", "line_no", tokenize("line", "spanish").alias("w"))
        .where(F.size("w") > 0)
        .withColumn("blk", F.floor(F.col("line_no") / F.lit(block)))
    )
    in_block = Window.partitionBy("path", "blk").orderBy("line_no")
    ahead = [F.coalesce(F.lead("w", i).over(in_block), empty) for i in range(1, need + 1)]
    placed = words.select(
        "path", "blk", "line_no", "w",
        F.slice(F.flatten(F.array(*ahead)), 1, need).alias("next_in_block"),
        F.row_number().over(in_block).alias("pos"),
    )
    heads = (
        placed.where(F.col("pos") <= need)
        .groupBy("path", "blk")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "w"))).alias("first_lines"))
        .select("path", "blk", F.slice(F.flatten(F.transform("first_lines", lambda s: s["w"])), 1, need).alias("head"))
    )
    by_block = Window.partitionBy("path").orderBy("blk")
    later = [F.coalesce(F.lead("head", i).over(by_block), empty) for i in range(1, need + 1)]
    tails = heads.select("path", "blk", F.slice(F.flatten(F.array(*later)), 1, need).alias("after_block"))
    joined = placed.join(tails, ["path", "blk"]).select(
        "path", "w", F.concat("w", F.slice(F.concat("next_in_block", "after_block"), 1, need)).alias("all")
    )
    starts = F.sequence(F.lit(1), F.size("w"))
    grams = joined.select(
        "path",
        F.explode(F.filter(F.transform(starts, lambda i: F.slice("all", i, size)), lambda g: F.size(g) == size)).alias("g"),
    )
    return grams.select(F.col("path").alias("doc"), F.xxhash64(F.array_join("g", " ")).alias("sh")).distinct()


def near_duplicate_files_job(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of files whose word-triple sets have Jaccard similarity >= threshold."""
    # The shingle set feeds every later step; it is written once to the shared
    # checkpoint folder instead of re-tokenizing the corpus for each branch.
    pairs = similar_pairs(cut_lineage(file_shingles(lines)), threshold)
    return pairs.select(F.col("doc_a").alias("path_a"), F.col("doc_b").alias("path_b"), "similarity")


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of highly similar files, found with MinHash LSH and verified exactly."""
    return near_duplicate_files_job(corpus_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Stored outputs: the files and tables the classic text jobs leave behind.
# Every writer replaces the destination's previous contents, so re-runs are
# safe after a stop.


def write_wordcount_spanish(lines: DataFrame, destination: str, files: int = 3) -> DataFrame:
    """Write Spanish word counts as ``word<TAB>total`` lines in ``files``
    files whose keys are disjoint and byte-sorted within each file."""
    counts = wordcount_spanish_job(lines)
    write_sorted_shards(counts, "word", destination, files)
    return counts


def write_inverted_index_spanish(lines: DataFrame, destination: str) -> DataFrame:
    """Write the Spanish index as one ``word: ['a.txt', 'b.txt']`` line per word."""
    index = inverted_index_spanish_job(lines)
    write_postings(index, destination)
    return index


def store_text_table(
    result: DataFrame, name: str, location: str, export_to: str | None = None
) -> DataFrame:
    """Drop and rebuild table ``name`` at ``location``; optionally export it
    as tab-separated text to ``export_to``. Counts stay 64-bit integers."""
    stored = store_table(result, name, location)
    if export_to:
        write_tsv(stored, export_to)
    return stored


def run_text_reports(lines: DataFrame, destination: str) -> DataFrame:
    """Build the word counts and indexes of a corpus and export each as text.

    Every report gets its own folder below ``destination``; the two over plain
    letters are also stored as tables there. All are replaced on each run.
    Returns the exported lines as ``job, line``.
    """
    root = destination.rstrip("/")
    write_wordcount_spanish(lines, f"{root}/wordcount_spanish")
    write_postings(inverted_index_spanish_job(lines), f"{root}/inverted_index_spanish", quote=plain_quoted)
    counts = store_table(wordcount_letters_job(lines), "wordcount_letters", f"{root}/tables/wordcount_letters")
    write_tsv(most_frequent_first(counts), f"{root}/wordcount_letters")
    index = store_table(inverted_index_letters_job(lines), "inverted_index_letters", f"{root}/tables/inverted_index_letters")
    write_tsv(index.orderBy("word"), f"{root}/inverted_index_letters")
    names = ["wordcount_spanish", "wordcount_letters", "inverted_index_spanish", "inverted_index_letters"]
    read = lines.sparkSession.read.option("lineSep", "\n")
    exported = [read.text(f"{root}/{name}").select(F.lit(name).alias("job"), F.col("value").alias("line")) for name in names]
    return reduce(DataFrame.unionByName, exported)


def text_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole text run over ``corpus_lines``, exported to a fresh work folder."""
    return run_text_reports(corpus_lines(spark, data_dir), work_dir(spark, "text-reports"))


TEXT_REPORTS_RUN_SQL = f"""
SELECT 'wordcount_spanish' AS job, word || chr(9) || total AS line FROM ({WORDCOUNT_SPANISH_SQL})
UNION ALL SELECT 'wordcount_letters', word || chr(9) || total FROM ({WORDCOUNT_LETTERS_SQL})
UNION ALL SELECT 'inverted_index_letters', word || chr(9) || docs FROM ({INVERTED_INDEX_LETTERS_SQL})
UNION ALL SELECT 'inverted_index_spanish',
  word || ': [' || array_to_string(list_transform(docs, lambda d: '''' || d || ''''), ', ') || ']'
FROM ({INVERTED_INDEX_SPANISH_SQL})
"""


def write_merged_counts(shards: DataFrame, destination: str) -> DataFrame:
    """Merge partial counts and write ``key<TAB>total`` text sorted by key."""
    totals = merge_partial_counts_job(shards)
    ordered = totals.orderBy("key")
    ordered.select(tsv_record(ordered).alias("value")).write.mode("overwrite").text(destination)
    return totals
