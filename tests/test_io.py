"""Readers and writers: text trees, key/value records, TSV tables, positional Parquet."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tesela.plans.trip_jobs import clean_trips
from tesela.plans.trip_pipeline import load_trip_batch, read_clean_trips, write_clean_trips
from tesela.sources.tables import insert_overwrite, read_table, store_table
from tesela.sources.trips import RAW_COLUMNS, RAW_NAMES, read_partitioned_tsv, read_trips_positional

FILES = {
    "a/a.txt": "El niño canta una canción.\nLa CANCIÓN del niño\n",
    "b/deep/b.txt": "el año 2026\n\nfoo_bar abc123 garçon\n",
    "b/c d+e ñ.TXT": "El pingüino, el árbol\r\nsecond line",
    "b/empty.txt": "",
}


def make_tree(root):
    for rel, body in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(body.encode("utf-8"))


def test_merge_partial_counts_skips_bad_values(spark):
    from tesela.plans.text_jobs import merge_partial_counts_job

    records = ["a\t1", "a\t2", "b\tx", "b\t 4 ", "c\t2.5", "d\t-3", "e\t1\t2", "f\t99999999999999999999", "g\t+5", "g\t1e3"]
    df = spark.createDataFrame([(r,) for r in records], "record string")
    got = {r.key: r.total for r in merge_partial_counts_job(df).collect()}
    assert got == {"a": 3, "b": 4, "d": -3, "g": 5}


def test_tsv_round_trip_keeps_types_and_strings(spark, scratch, sf001):
    raw = read_trips_positional(spark, f"{sf001}/trip_records.parquet")
    cleaned = clean_trips(raw)
    out = os.path.join(scratch, "tsv")
    write_clean_trips(cleaned, out, fmt="tsv")
    back = read_partitioned_tsv(spark, out)
    assert back.schema == cleaned.schema
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0
    assert back.where(F.col("month") == "01").count() > 0


def test_positional_read_ignores_names_and_rejects_short_files(spark, scratch, sf001):
    raw = read_table(spark, sf001, "trip_records")
    renamed = raw.toDF(*[f"C{i}" for i in range(len(raw.columns))])
    path = os.path.join(scratch, "renamed")
    renamed.write.parquet(path)
    back = read_trips_positional(spark, path)
    assert back.columns == RAW_NAMES
    assert back.exceptAll(raw).count() == 0
    short = os.path.join(scratch, "short")
    raw.select(raw.columns[:5]).write.parquet(short)
    with pytest.raises(ValueError):
        read_trips_positional(spark, short)


def test_files_of_two_layouts_keep_their_values(spark, scratch, sf001):
    from tesela.plans.trip_pipeline import declare_raw_trips

    raw = read_table(spark, sf001, "trip_records")
    folder = os.path.join(scratch, "mixed files")
    raw.repartition(2).write.parquet(folder)
    other = raw.select(*[F.col(c).cast("double" if t == "int" else t).alias(f"Campo {i}") for i, (c, t) in enumerate(raw.dtypes)], F.lit(1).alias("more"))
    other.repartition(2).write.mode("append").parquet(folder)
    for back in (read_trips_positional(spark, folder), declare_raw_trips(spark, "tesela_test_mixed", folder)):
        assert back.columns == RAW_NAMES and back.count() == 2 * raw.count()
        assert back.exceptAll(raw.unionAll(raw)).count() == 0
    spark.sql("DROP VIEW tesela_test_mixed")


def test_an_overwritten_table_keeps_no_old_partition(spark, scratch):
    key = "spark.sql.sources.partitionOverwriteMode"
    rows = spark.createDataFrame([(1, "01"), (2, "02")], "x int, month string")
    table = store_table(rows, "tesela_test_months", os.path.join(scratch, "months"), partition_by=["month"])
    spark.conf.set(key, "dynamic")
    try:
        insert_overwrite(rows.where("x = 2"), "tesela_test_months")
        assert spark.conf.get(key).lower() == "dynamic"
    finally:
        spark.conf.unset(key)
    assert [tuple(r) for r in spark.table("tesela_test_months").collect()] == [(2, "02")] and table.columns == ["x", "month"]


def test_month_batches_replace_only_their_partitions(spark, scratch, sf001):
    raw = read_trips_positional(spark, f"{sf001}/trip_records.parquet")
    table = os.path.join(scratch, "monthly")
    first = raw.where(F.substring("tpep_pickup_datetime", 1, 10) < "1767225600")
    rest = raw.where(~(F.substring("tpep_pickup_datetime", 1, 10) < "1767225600") | F.col("tpep_pickup_datetime").isNull())
    load_trip_batch(first, table)
    load_trip_batch(rest, table)
    load_trip_batch(first, table)
    assert read_clean_trips(spark, table).exceptAll(clean_trips(raw)).count() == 0
    assert clean_trips(raw).exceptAll(read_clean_trips(spark, table)).count() == 0


def test_store_table_rebuilds(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    loc = os.path.join(scratch, "t")
    assert store_table(df, "tesela_test_t", loc).count() == 2
    assert store_table(df.limit(1), "tesela_test_t", loc).count() == 1


def read_text_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        out.extend(open(part, encoding="utf-8").read().splitlines())
    return out


def test_stored_text_outputs_round_trip(spark, scratch, sf001):
    from tesela.plans import text_jobs as tj

    lines = read_table(spark, sf001, "corpus_lines")
    counts = {r.word: r.total for r in tj.wordcount_spanish_job(lines).collect()}
    shards = os.path.join(scratch, "wc")
    tj.write_wordcount_spanish(lines, shards)
    tj.write_wordcount_spanish(lines, shards)
    written = dict((w, int(t)) for w, t in (line.split("\t") for line in read_text_lines(shards)))
    assert written == counts

    postings = os.path.join(scratch, "ix")
    tj.write_inverted_index_spanish(lines, postings)
    assert len(read_text_lines(postings)) == len(counts)

    table = tj.store_text_table(tj.wordcount_letters_job(lines), "tesela_test_letters", os.path.join(scratch, "t"),
                                export_to=os.path.join(scratch, "export"))
    assert dict(table.dtypes)["total"] == "bigint"
    assert len(read_text_lines(os.path.join(scratch, "export"))) == table.count()

    merged = os.path.join(scratch, "merged")
    tj.write_merged_counts(read_table(spark, sf001, "count_shards"), merged)
    keys = [line.split("\t")[0] for line in read_text_lines(merged)]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_quarantine_and_clean_written_in_one_run(spark, scratch, sf001):
    from tesela.plans.trip_pipeline import clean_with_quarantine

    raw = read_trips_positional(spark, f"{sf001}/trip_records.parquet")
    clean_dir, bad_dir = os.path.join(scratch, "clean"), os.path.join(scratch, "bad")
    for _ in range(2):
        clean_with_quarantine(raw, clean_dir, bad_dir)
    kept = read_clean_trips(spark, clean_dir).count()
    rejected = spark.read.parquet(bad_dir)
    assert kept + rejected.count() == raw.count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "missing_pickup", "nonpositive_distance", "nonpositive_total"}


def test_declared_raw_table_binds_by_position_and_keeps_files(spark, scratch, sf001):
    from tesela.plans.trip_pipeline import declare_raw_trips

    raw = read_table(spark, sf001, "trip_records")
    path = os.path.join(scratch, "raw")
    raw.toDF(*[f"field {i}" for i in range(len(raw.columns))]).write.parquet(path)
    table = declare_raw_trips(spark, "tesela_test_raw", path)
    assert table.columns == RAW_NAMES and table.count() == raw.count()
    paid = spark.sql("SELECT count(*) FROM tesela_test_raw WHERE total_amount > 0").first()[0]
    assert paid == raw.where("total_amount > 0").count()
    spark.sql("DROP VIEW tesela_test_raw")
    with pytest.raises(ValueError):
        few = os.path.join(scratch, "few")
        raw.select("vendorid").write.parquet(few)
        declare_raw_trips(spark, "tesela_test_raw", path, few)
    assert spark.read.parquet(path).count() == raw.count()


def test_sharded_sort_files_are_disjoint_and_sorted(spark, sf001):
    from tesela.plans.storage_jobs import sharded_sort
    from tesela.plans.text_jobs import wordcount_spanish

    rows = sharded_sort(spark, sf001).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, []).append(r.word)
    assert len(by_file) == 3
    words = [w for ws in by_file.values() for w in ws]
    assert len(words) == len(set(words)) == wordcount_spanish(spark, sf001).count()
    for ws in by_file.values():
        assert ws == sorted(ws, key=lambda w: w.encode("utf-8"))


def test_several_tasks_write_the_month_of_a_batch(spark, tmp_path):
    # Made-up trips of one month.
    trips = spark.range(2000).selectExpr(
        "1 AS vendorid", "CAST(1767225600 + id AS STRING) AS tpep_pickup_datetime", "CAST(1767226600 + id AS STRING) AS tpep_dropoff_datetime",
        "1 AS passenger_count", "2.5D AS trip_distance", "1 AS ratecodeid", "'N' AS store_and_fwd_flag", "1 AS pulocationid", "2 AS dolocationid",
        "1 AS payment_type", *[f"10.0D AS {name}" for name, _ in RAW_COLUMNS[10:]],
    )
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before, files = spark.conf.get(merge), {}
    try:
        for merged in ("true", "false"):
            spark.conf.set(merge, merged)
            load_trip_batch(trips, f"{tmp_path}/{merged}")
            assert read_clean_trips(spark, f"{tmp_path}/{merged}").count() == 2000
            files[merged] = len(list((tmp_path / merged / "year=2026" / "month=01").glob("*.parquet")))
    finally:
        spark.conf.set(merge, before)
    assert files["true"] == 1 < files["false"]
