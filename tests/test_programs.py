"""Programs that read standard input and write standard output, run over tables."""

from __future__ import annotations

import os
import sys
import uuid

import pytest
from pyspark.sql import functions as F

from tesela.operators.programs import map_lines, reduce_records, run_programs

LINES = "path string, line_no int, line string"


@pytest.fixture()
def program(scratch):
    """Write a program to a new file; returns its path and the command that runs it."""

    def write(code: str) -> tuple[str, str]:
        name = f"p{uuid.uuid4().hex}.py"
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(code)
        return os.path.join(scratch, name), f"{sys.executable} {name}"

    return write


def test_each_file_is_mapped_with_its_path_and_keys_arrive_sorted(spark, scratch, program):
    mapper, map_command = program(
        "import os, sys\nlines = [line.rstrip('\\n') for line in sys.stdin]\n"
        "for line in lines: print(line[:1], os.environ['map_input_file'] + line, sep='\\t')\n"
    )
    reducer, reduce_command = program("import sys\nfor line in sys.stdin: print('<' + line.rstrip('\\n') + '>')\n")
    rows = [(f"/f {i % 5}", i, f"{'añb'[i % 3]}{i:03d}\tx") for i in range(300)] + [(None, 1, None), ("/f 1", 0, "")]
    printed = run_programs(
        spark.createDataFrame(rows, LINES).repartition(4), map_command, reduce_command, f"{scratch}/out", [mapper, reducer], order=["line_no"], partitions=1
    )
    records = [((line or "")[:1], (path or "") + (line or "")) for path, _, line in rows]
    assert [r.line for r in printed.collect()] == [f"<{k}\t{v}>" for k, v in sorted(records, key=lambda r: [x.encode() for x in r])]


def test_a_hot_key_streams_through_one_reducer(spark, program):
    file, command = program("import sys\nprint(sum(1 for _ in sys.stdin))\n")
    spark.sparkContext.addFile(file)
    records = spark.range(300_000).select(F.lit("hot").alias("key"), F.col("id").cast("string").alias("value"))
    assert [r.line for r in reduce_records(records, command).collect()] == ["300000"]
    assert reduce_records(records.limit(0), command).collect() == []


def test_a_failing_program_fails_the_job_and_one_that_stops_early_does_not(spark, program):
    lines = spark.createDataFrame([("/a", i, "text" * 100) for i in range(5000)], LINES).coalesce(1)
    for code, fails in (("raise SystemExit(3)", True), ("print(input()[:4])", False)):
        file, command = program(code)
        spark.sparkContext.addFile(file)
        if fails:
            with pytest.raises(Exception, match="exit code 3"):
                map_lines(lines, command).collect()
        else:
            assert [tuple(r) for r in map_lines(lines, command).collect()] == [("text", None)]


def test_many_small_files_share_one_start_of_the_interpreter(spark, scratch, program):
    file, command = program("import atexit, os, sys\natexit.register(print, 'end')\nprint(os.getppid(), os.getpid(), os.environ['map_input_file'], sep='\t')\nsys.exit(None)\n")
    spark.sparkContext.addFile(file)
    lines = spark.createDataFrame([(f"/é {i:03d}", i, "x") for i in range(200)], LINES).repartition(spark.sparkContext.defaultParallelism, "path")
    rows = map_lines(lines, command).collect()
    runs = [(r.key, *r.value.split("\t")) for r in rows if r.value]
    assert sorted(path for _, _, path in runs) == [f"/é {i:03d}" for i in range(200)]
    assert [r.key for r in rows if not r.value] == ["end"] * 200
    assert len({run for _, run, _ in runs}) == 200
    assert len({parent for parent, _, _ in runs}) <= lines.rdd.getNumPartitions()


def test_each_way_to_fail_is_noticed_in_any_run(spark, program):
    lines = spark.createDataFrame([(f"/{i}", 0, "x") for i in range(5)], LINES).coalesce(1)
    for failure, code in (("sys.exit('no')", 1), ("1 / 0", 1), ("sys.exit(7)", 7), ("os.kill(os.getpid(), 9)", -9)):
        file, command = program(f"import os, sys\nif os.environ['map_input_file'] == '/3': {failure}\n")
        spark.sparkContext.addFile(file)
        with pytest.raises(Exception, match=f"exit code {code}"):
            map_lines(lines, command).collect()
