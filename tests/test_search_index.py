"""Searches in a stored index against loops over the words of each file."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tesela.plans import search_index
from tesela.plans.custom_jobs import spanish_words

LINES = "path string, line_no int, line string"


def plain_phrases(files, phrases):
    found = []
    for path, lines in files.items():
        words = [(word, n) for n, line in sorted(lines.items()) for word in spanish_words(line)]
        for phrase in phrases:
            asked = spanish_words(phrase)
            for i in range(len(words) - len(asked) + 1 if asked else 0):
                if [word for word, _ in words[i : i + len(asked)]] == asked:
                    around = words[max(i - 5, 0) : i + len(asked) + 5]
                    found.append((phrase, path, i + 1, words[i][1], " ".join(word for word, _ in around)))
    return sorted(found, key=str)


def test_phrases_across_lines_and_stretches(spark, scratch, monkeypatch):
    monkeypatch.setattr(search_index, "STRETCH", 7)
    rnd = random.Random(4)
    files = {f"/x/{i}.txt": {n: " ".join(rnd.choices(["La", "niña", "del", "río", "2x", "¡no!"], k=rnd.randrange(6))) for n in range(1, 30)} for i in range(6)}
    files["/x/empty.txt"], files[None] = {1: ""}, {1: "la niña del"}
    rows = [(path, n, line) for path, lines in files.items() for n, line in lines.items()]
    search_index.store_search_index(spark.createDataFrame(rows + rows[:40], LINES), scratch + "/index")
    phrases = ["la niña", "NINA", "niña del rio la", "la la", "del rio la nina no del rio la la", "2x", "", "nadie"]
    found = search_index.find_phrases(spark, scratch + "/index", phrases)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_phrases(files, phrases)
    assert search_index.find_phrases(spark, scratch + "/index", []).collect() == []


def test_documents_and_the_partitions_read_for_them(spark, scratch):
    rows = [("/a/x", 1, "uno dos"), ("/b/x", 1, "tres uno"), ("/b/y", 1, "uno"), ("/b/y", 1, "uno"), ("/b/z", 1, "dos tres")]
    search_index.store_search_index(spark.createDataFrame(rows, LINES), scratch + "/index")

    def found(query):
        return sorted(tuple(r) for r in search_index.find_documents(spark, scratch + "/index", query).collect())

    assert found("UNO") == [("x", 2), ("y", 2)]
    # Both files named x are one document.
    assert found("tres uno dos") == [("x", 4)]
    assert found("¿2026?") == found("") == found("uno nadie") == []
    plan = search_index.read_postings(spark, scratch + "/index", ["uno"]).groupBy().agg(F.sum("occurrences"))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,uno)" in plan


def test_an_empty_corpus_has_no_hits(spark, scratch):
    search_index.store_search_index(spark.createDataFrame([], LINES), scratch + "/index")
    assert search_index.find_documents(spark, scratch + "/index", "uno").collect() == []
    assert search_index.find_phrases(spark, scratch + "/index", ["uno"]).collect() == []


def test_indexing_leaves_no_copy_of_the_words_beside_the_index(spark, scratch):
    lines = spark.createDataFrame([("/a", 1, "uno dos"), (None, 2, "tres"), ("/a", None, "uno")], LINES)
    before = checkpoints(spark)
    search_index.store_search_index(lines, scratch + "/index")
    assert checkpoints(spark) == before


def checkpoints(spark):
    """Files that checkpoints of this session have written."""
    folder = spark.sparkContext.getCheckpointDir()
    return sum(len(files) for _, _, files in os.walk(folder.removeprefix("file:"))) if folder else 0
