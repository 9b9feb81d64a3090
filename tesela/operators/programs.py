"""Existing mapper and reducer programs run unchanged over Spark tables.

The programs read lines on standard input and write lines on standard output, in
the manner of Hadoop Streaming. A mapper sees the lines of one file (or of a part
of a large one) and finds that file's path in its environment. A reducer sees
``key<TAB>value`` lines, all values of a key together, sorted by key and then by
value. Lines stream through the programs, so neither a file nor a key is ever
held in memory whole.
"""

from __future__ import annotations

import itertools
import os
import re
import shlex
import signal
import socket
import subprocess
import sys
import threading
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesela.session import spread

# Task code defined in this package is shipped with each task by value, so
# executors run it without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

# The names under which a mapper finds its file's path.
FILE_VARIABLES = ["map_input_file", "mapreduce_map_input_file"]
BATCH_LINES = 8192

# Starts a Python program again and again, each time in a new process that is
# forked from this interpreter and falls through to the last lines. Modules of
# the standard library that the program imports are loaded once, before. A run
# ends after its own exit functions, without taking the interpreter apart.
STARTER = """
import ast, atexit, gc, importlib, os, runpy, socket, sys
link, program = socket.socket(fileno=int(sys.argv[1])), sys.argv[2]
for node in ast.walk(ast.parse(open(program, 'rb').read())):
    names = [alias.name for alias in node.names] if isinstance(node, ast.Import) else [node.module or ''] if isinstance(node, ast.ImportFrom) else []
    for name in names:
        if name.split('.')[0] in sys.stdlib_module_names - {'this', 'antigravity'}:
            importlib.import_module(name)
gc.collect()
gc.freeze()  # else each run copies the memory of what is loaded
while True:
    size, ends, _, _ = socket.recv_fds(link, 8, 2)
    if not size:
        os._exit(0)
    variables = link.recv(int.from_bytes(size, 'big'), socket.MSG_WAITALL)
    child = os.fork()
    if not child:
        break
    for end in ends:
        os.close(end)
    link.sendall(os.waitstatus_to_exitcode(os.waitpid(child, 0)[1]).to_bytes(8, 'big', signed=True))
link.close()
for number, end in enumerate(ends):
    os.dup2(end, number)
    os.close(end)
texts = variables.split(b'\\0')
os.environb.update(zip(texts[::2], texts[1::2]))
sys.argv[:] = sys.argv[2:]
sys.path[0] = os.path.dirname(os.path.abspath(program))
code = 1
def end():
    sys.stdout.flush()
    os._exit(code)
atexit.register(end)
try:
    runpy.run_path(program, run_name='__main__')
    code = 0
except SystemExit as stop:
    code = stop.code & 255 if isinstance(stop.code, int) else int(stop.code is not None)
    raise
"""


class Program:
    """A command that is run many times, one run after another, each in a process of its own.

    Starting an interpreter takes far longer than mapping a small file, so one
    that is given a Python file (``python3 mapper.py``) starts once and is
    forked for each run. Other commands are started anew.
    """

    def __init__(self, command: str) -> None:
        self.words = shlex.split(command)
        self.python = len(self.words) > 1 and re.fullmatch(r"python[\d.]*", os.path.basename(self.words[0])) and self.words[1].endswith(".py")
        self.process = self.starter = self.link = None

    def start(self, variables: dict[str, str]) -> tuple:
        """Streams to write to and to read from in a new run."""
        folder = SparkFiles.getRootDirectory()
        if not self.python:
            self.process = subprocess.Popen(self.words, stdin=subprocess.PIPE, stdout=subprocess.PIPE, cwd=folder, env={**os.environ, **variables})
            return self.process.stdin, self.process.stdout
        if not self.starter:
            self.link, other = socket.socketpair()
            with other:
                words = [self.words[0], "-c", STARTER, str(other.fileno()), *self.words[1:]]
                self.starter = subprocess.Popen(
                    words, stdin=subprocess.PIPE, stdout=subprocess.PIPE, cwd=folder, pass_fds=[other.fileno()], start_new_session=True
                )
        (read_in, write_in), (read_out, write_out) = os.pipe(), os.pipe()
        texts = b"\0".join(os.fsencode(text) for item in variables.items() for text in item)
        try:
            socket.send_fds(self.link, [len(texts).to_bytes(8, "big")], [read_in, write_out])
            self.link.sendall(texts)
        except OSError:  # it could not start; wait() tells
            pass
        os.close(read_in)
        os.close(write_out)
        return os.fdopen(write_in, "wb"), os.fdopen(read_out, "rb")

    def wait(self) -> int:
        """Exit code of the run."""
        if not self.python:
            return self.process.wait()
        try:
            code = self.link.recv(8, socket.MSG_WAITALL)
        except OSError:
            code = b""
        return int.from_bytes(code, "big", signed=True) if code else self.starter.wait() or 1

    def kill(self) -> None:
        """End the run, and what would start the next one."""
        if self.process:
            self.process.kill()
            self.process.wait()
        elif self.starter:
            if self.starter.poll() is None:
                os.killpg(self.starter.pid, signal.SIGKILL)
            self.starter.wait()
            for stream in (self.link, self.starter.stdin, self.starter.stdout):
                stream.close()
            self.starter = None


def run_program(command: str | Program, lines: Iterable[str], variables: dict[str, str] | None = None) -> Iterator[str]:
    """Lines that ``command`` writes while it reads ``lines``; fails if it ends with an error.

    It runs in the folder that holds the files shipped with the job. A program
    may end before it has read everything.
    """
    program = command if isinstance(command, Program) else Program(command)
    stdin, stdout = program.start(variables or {})
    failed, code = [], None

    def feed() -> None:
        try:
            with stdin:
                for line in lines:
                    stdin.write(line.encode() + b"\n")
        except BrokenPipeError:
            pass
        except BaseException as error:  # raised again below, in the task's own thread
            failed.append(error)
            program.kill()

    feeder = threading.Thread(target=feed, daemon=True)
    feeder.start()
    try:
        for line in stdout:
            yield line.decode().removesuffix("\n")
        feeder.join()
        if failed:
            raise failed[0]
        code = program.wait()
    finally:
        if code != 0 or program is not command:
            program.kill()
        stdout.close()
    if code:
        raise RuntimeError(f"{shlex.join(program.words)!r} ended with exit code {code}")


def _batches(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    for some in iter(lambda rows=iter(rows): list(itertools.islice(rows, BATCH_LINES)), []):
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*some)], names)


def map_lines(lines: DataFrame, mapper: str, order: list[str] | None = None) -> DataFrame:
    """``key, value`` records that a mapper program writes for ``lines(path, line)``.

    A record is cut at its first tab; one without a tab is a key without a
    value. Lines of a file come in the ``order`` of other columns, if given.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["path"].to_pylist(), batch["line"].to_pylist()))

        def records() -> Iterator[tuple]:
            program = Program(mapper)
            try:
                for path, group in itertools.groupby(rows, key=lambda row: row[0]):
                    for record in run_program(program, (line or "" for _, line in group), dict.fromkeys(FILE_VARIABLES, path or "")):
                        key, tab, value = record.partition("\t")
                        yield key, value if tab else None
            finally:
                program.kill()

        yield from _batches(records(), ["key", "value"])

    ordered = spread(lines, "path").sortWithinPartitions("path", *(order or []))
    return ordered.select("path", "line").mapInArrow(run, "key string, value string")


def reduce_records(records: DataFrame, reducer: str, partitions: int | None = None) -> DataFrame:
    """Lines that a reducer program writes for ``records(key, value)``.

    One program runs per partition and gets whole keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["key"].to_pylist(), batch["value"].to_pylist()))
        first = next(rows, None)
        if first is not None:
            texts = (key if value is None else f"{key}\t{value}" for key, value in itertools.chain([first], rows))
            yield from _batches(((line,) for line in run_program(reducer, texts)), ["line"])

    number = partitions or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(number, "key").sortWithinPartitions("key", "value").mapInArrow(run, "line string")


def combine_records(records: DataFrame, combiner: str) -> DataFrame:
    """Records after a combiner program has run over each partition, before they are exchanged."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["key"].to_pylist(), batch["value"].to_pylist()))
        texts = (key if value is None else f"{key}\t{value}" for key, value in rows)
        parts = (line.partition("\t") for line in run_program(combiner, texts))
        yield from _batches(((key, value if tab else None) for key, tab, value in parts), ["key", "value"])

    return records.sortWithinPartitions("key", "value").mapInArrow(split, "key string, value string")


def run_programs(
    lines: DataFrame,
    mapper: str,
    reducer: str,
    destination: str,
    files: Iterable[str] = (),
    combiner: str | None = None,
    order: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run a mapper and a reducer program over ``lines(path, line)`` and write what the reducer prints.

    ``mapper``, ``reducer`` and the optional ``combiner`` are commands such as
    ``python3 mapper.py``; ``files`` are the local files they need, which are
    sent to every executor. The lines go to text files in ``destination``,
    replacing what was there, and are returned as read back, as ``line``.
    """
    spark = lines.sparkSession
    for file in files:
        spark.sparkContext.addFile(file)
    records = map_lines(lines, mapper, order)
    if combiner:
        records = combine_records(records, combiner)
    printed = reduce_records(records, reducer, partitions)
    printed.write.mode("overwrite").text(destination)
    return spark.read.option("lineSep", "\n").text(destination).select(F.col("value").alias("line"))
