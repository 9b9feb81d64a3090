"""User-supplied map and reduce steps, in the style of streaming MapReduce.

``custom_map`` runs a Python function over each row and lets it emit zero or
more ``(key, value)`` records. ``custom_reduce`` hash-partitions the records
on the key, sorts each partition by key and streams it through the user's
reducer one key at a time: the reducer receives an iterator over *all* values
of its key, read lazily from the sorted partition, so a hot key is never held
in memory whole and cannot fail the job for size. An optional ``combiner``
runs the same streaming fold inside each map partition before the shuffle,
so a hot key crosses the network once per map task.

Both steps use Arrow-batched ``mapInArrow``; the per-row work is the user's
function, which is the point of this operator.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Task code defined in this package is shipped with each task by value, so
# executors run it without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

Mapper = Callable[..., Iterable[tuple[Any, Any]]]
Reducer = Callable[[Any, Iterator[Any]], Iterable[tuple]]

_BATCH_ROWS = 8192


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group an iterator of tuples into Arrow batches; unlike pandas, they keep integers exact beside NULLs."""
    it = iter(rows)
    while True:
        chunk = list(itertools.islice(it, _BATCH_ROWS))
        if not chunk:
            return
        columns = [pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _schema(spec: str | T.StructType) -> T.StructType:
    return T.StructType.fromDDL(spec) if isinstance(spec, str) else spec


def custom_map(
    df: DataFrame,
    mapper: Mapper,
    inputs: list[str],
    key_type: str = "string",
    value_type: str = "string",
) -> DataFrame:
    """Apply ``mapper(*row[inputs])`` to every row; it yields ``(key, value)``."""
    out_schema = T.StructType(
        [
            T.StructField("key", T.DataType.fromDDL(key_type), True),
            T.StructField("value", T.DataType.fromDDL(value_type), True),
        ]
    )

    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                cols = [column.to_pylist() for column in batch.columns]
                for values in zip(*cols):
                    yield from mapper(*values)

        yield from _batches(records(), arrow_schema)

    return df.select(*inputs).mapInArrow(run, out_schema)


def _stream_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Iterator[Any]]]:
    """Yield ``(key, values)`` for consecutive equal keys across batches."""

    def pairs():
        for batch in batches:
            yield from zip(batch["key"].to_pylist(), batch["value"].to_pylist())

    for key, group in itertools.groupby(pairs(), key=lambda kv: kv[0]):
        yield key, (v for _, v in group)


def _fold(reducer: Reducer, schema: T.StructType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for key, values in _stream_groups(batches):
                yield from reducer(key, values)

        yield from _batches(rows(), arrow_schema)

    return run


def custom_reduce(
    pairs: DataFrame,
    reducer: Reducer,
    output_schema: str | T.StructType,
    partitions: int | None = None,
    combiner: Reducer | None = None,
    sort_values: bool = False,
) -> DataFrame:
    """Run ``reducer(key, values)`` once per distinct key of ``pairs``.

    ``pairs`` has columns ``key`` and ``value``. ``combiner``, when given,
    must emit ``(key, value)`` records of the same types and is applied to
    each map partition's sorted records before the shuffle. With
    ``sort_values`` both get a key's values in ascending order, so they can
    drop repeats or compare neighbours without holding the values in memory.
    """
    order = ["key", "value"] if sort_values else ["key"]
    schema = _schema(output_schema)
    spark = pairs.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if combiner is not None:
        pairs = pairs.sortWithinPartitions(*order).mapInArrow(_fold(combiner, pairs.schema), pairs.schema)
    ordered = pairs.repartition(n, "key").sortWithinPartitions(*order)
    return ordered.mapInArrow(_fold(reducer, schema), schema)


def map_reduce(
    df: DataFrame,
    mapper: Mapper,
    inputs: list[str],
    reducer: Reducer,
    output_schema: str | T.StructType,
    key_type: str = "string",
    value_type: str = "string",
    combiner: Reducer | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``custom_map`` followed by ``custom_reduce``."""
    mapped = custom_map(df, mapper, inputs, key_type, value_type)
    return custom_reduce(mapped, reducer, output_schema, partitions, combiner)


# ---------------------------------------------------------------------------
# Ready-made steps


def sum_values(key: Any, values: Iterator[Any]) -> Iterable[tuple]:
    """Reduce (or combine) step: the key with the sum of its values."""
    yield key, sum(values)


def listed_once(key: Any, values: Iterator[Any]) -> Iterable[tuple]:
    """Reduce step over sorted values: the key with the list of its distinct values."""
    yield key, [value for value, _ in itertools.groupby(values)]


def each_once(key: Any, values: Iterator[Any]) -> Iterable[tuple]:
    """Reduce or combine step over sorted values: each distinct value of the key once."""
    for value, _ in itertools.groupby(values):
        yield key, value
