"""The four tokenizers on small hand-made lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tesela.functions.text import tokenize
from tesela.plans.custom_jobs import spanish_words
from tesela.plans.text_jobs import count_words

# A three-file corpus: case, accents, repeats, digits, underscores, foreign letters.
SMALL_CORPUS = [
    ("/c/a.txt", 1, "El niño canta una canción."),
    ("/c/a.txt", 2, "La CANCIÓN del niño"),
    ("/c/b.txt", 1, "el año 2026"),
    ("/c/b.txt", 2, ""),
    ("/c/b.txt", 3, "foo_bar abc123 garçon"),
    ("/c/c d+e.txt", 1, "El pingüino, el árbol"),
]


def words(spark, line, tokenizer):
    df = spark.createDataFrame([(line,)], "line string")
    return df.select(tokenize("line", tokenizer).alias("w")).first().w


@pytest.mark.parametrize(
    "line, spanish, alnum, letters",
    [
        ("La Canción del NIÑO", ["la", "cancion", "del", "niño"], ["la", "canci", "n", "del", "ni", "o"], ["la", "canci", "n", "del", "niño"]),
        ("pingüino ÁRBOL", ["pinguino", "arbol"], ["ping", "ino", "rbol"], ["ping", "ino", "rbol"]),
        ("abc123 foo_bar 42 x", ["x"], ["abc123", "foo", "bar", "42", "x"], ["abc", "foo", "bar", "x"]),
        ("garçon très Straße", [], ["gar", "on", "tr", "s", "stra", "e"], ["gar", "on", "tr", "s", "stra", "e"]),
        ("don't re-enter", ["don", "t", "re", "enter"], ["don", "t", "re", "enter"], ["don", "t", "re", "enter"]),
    ],
)
def test_tokenizers_disagree_as_documented(spark, line, spanish, alnum, letters):
    assert words(spark, line, "spanish") == spanish
    assert words(spark, line, "alnum") == alnum
    assert words(spark, line, "letters") == letters
    assert words(spark, line, "lower_letters") == letters


@pytest.mark.parametrize(
    "line, expected",
    [
        ("", []),
        ("¡¿...?!", []),
        ("m² ok", ["ok"]),
        ("café niño", ["cafe", "nin", "o"]),
        ("İstanbul", ["i", "stanbul"]),
    ],
)
def test_spanish_edge_lines(spark, line, expected):
    assert words(spark, line, "spanish") == expected
    assert spanish_words(line) == expected


def test_null_line_gives_no_words(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(tokenize("line", "spanish").alias("w")).first().w == []


def test_kelvin_sign_separates_letters_but_lowercases_for_t4(spark):
    assert words(spark, "oKo", "letters") == ["o", "o"]
    assert words(spark, "oKo", "lower_letters") == ["oko"]


def test_small_corpus_counts(spark):
    lines = spark.createDataFrame(SMALL_CORPUS, "path string, line_no int, line string")
    got = {r.word: r.total for r in count_words(lines, "spanish").collect()}
    assert got == {"el": 4, "cancion": 2, "niño": 2, "arbol": 1, "año": 1, "canta": 1, "del": 1, "la": 1, "pinguino": 1, "una": 1}
    alnum = Counter({r.word: r.total for r in count_words(lines, "alnum").collect()})
    assert sum(alnum.values()) == 27 and len(alnum) == 19
    letters = {r.word: r.total for r in count_words(lines, "letters").collect()}
    assert sum(letters.values()) == 23 and len(letters) == 17
    assert letters == {r.word: r.total for r in count_words(lines, "lower_letters").collect()}


def test_python_and_spark_spanish_tokenizers_agree(spark, sf001):
    from tesela.sources.tables import read_table

    lines = read_table(spark, sf001, "corpus_lines").select("line", tokenize("line", "spanish").alias("w"))
    for row in lines.collect():
        assert spanish_words(row.line) == row.w


def test_unknown_tokenizer_rejected(spark):
    with pytest.raises(ValueError):
        tokenize(F.col("line"), "klingon")


# Characters the corpus mixes: ASCII, accented and decomposed vowels, ñ, ü,
# other Latin letters, the Kelvin sign, İ, a ligature, digits, underscore,
# superscripts, punctuation and blanks.
ALPHABET = (
    "abcnoxyzABCNOXYZáéíóúüÁÉÍÓÚÜñÑçßø019_"
    "\u212a"  # Kelvin sign
    "\u0130"  # capital I with dot above
    "\ufb01"  # fi ligature
    "\u0301\u0303"  # combining acute accent and tilde
    "\u00b2\u00b9"  # superscript two and one
    " .,;:!?¡¿«»'\"-()\t"
)


def test_spark_and_python_spanish_tokenizers_agree_on_random_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=400, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.text(alphabet=ALPHABET, max_size=40))
    def collect(text):
        texts.append(text)

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [r.w for r in df.select(tokenize("line", "spanish").alias("w")).collect()]
    for text, words in zip(texts, got):
        assert words == spanish_words(text), repr(text)


def test_lines_without_a_path_get_the_unknown_document(spark):
    from tesela.functions.text import UNKNOWN_DOC
    from tesela.plans.text_jobs import build_inverted_index

    lines = spark.createDataFrame([(None, 1, "hola mundo")], "path string, line_no int, line string")
    docs = {r.word: r.docs for r in build_inverted_index(lines).collect()}
    assert docs == {"hola": [UNKNOWN_DOC], "mundo": [UNKNOWN_DOC]}
