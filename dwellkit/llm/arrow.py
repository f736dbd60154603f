"""Small helpers around ``mapInArrow``: rows in, columns out."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a flat DDL schema string; works on executors, without a session."""
    return pa.schema([(name, TYPES[kind]) for name, kind in map(str.split, ddl.split(","))])


def table_of(rows: list[tuple], ddl: str) -> pa.Table:
    """A table of rows, which may be none."""
    schema = arrow_schema(ddl)
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def keep_batches_small(spark: SparkSession, rows: int = 1000) -> None:
    """Send fewer rows to Python at once than Spark's default, as texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def gathered(batches: Iterable[pa.RecordBatch], size: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Join record batches until they have ``size`` rows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= size:
            yield pa.concat_batches(held)
            held, count = [], 0
    if count:
        yield pa.concat_batches(held)


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches as tuples; few of a batch's texts are Python objects at once."""
    for batch in batches:
        for start in range(0, len(batch), 100):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 100).columns))


def map_rows(df: DataFrame, ddl: str, function: Callable[[Iterator[tuple]], Iterator[tuple]],
             size: int = 1000) -> DataFrame:
    """Apply a generator over each partition's rows; results leave in batches of ``size`` rows."""

    def run(batches):
        schema, held = arrow_schema(ddl), []
        for row in function(rows(batches)):
            held.append(row)
            if len(held) >= size:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return df.mapInArrow(run, ddl)
