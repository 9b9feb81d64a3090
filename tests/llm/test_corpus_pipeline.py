"""The pipeline's stages on sample documents and on odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tesela.llm.tables import stored


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_stage_takes_effect_and_packing_holds_what_is_left(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, data_dir), "stage")
        assert after.schema == docs.schema, name
        sizes.append(after.count())
        before, docs = docs, after
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > sizes[0] // 2
    changed = before.withColumnRenamed("text", "full").join(docs, "doc_id").where("length(text) < length(full)")
    assert changed.count() > 0 and docs.where("n_chars <> length(text)").count() == 0
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.where("piece = 0").count() == sizes[-1]
    assert packed.where("length(ids) = 4 * length").count() == packed.count()


def test_empty_documents_pass_through(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
        assert docs.collect() == []


def test_one_row_stays_of_copies_with_repeated_or_missing_ids(table):
    text, other = "a text of some length that several rows of the table hold word for word", "something else altogether, in other words"
    rows = [(1, text), (1, text), (None, text), (2, text), (2, other), (None, other), (3, None)]
    docs = table([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    left = corpus_pipeline.drop_near_duplicates(docs.sparkSession, docs, "")
    assert left.columns == docs.columns and sorted(str(r.text) for r in left.collect()) == sorted(["None", text, other])
