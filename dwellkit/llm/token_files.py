"""Token ids as a Parquet dataset with list columns, in ascending document order.

Each file holds a run of documents with their ids, counts and offsets.  Ids
are dictionary- or delta-encoded; row groups and pages are kept small and
page indexes are written, so a reader can take the counts alone, or the ids
of a few documents, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellkit.llm.arrow import arrow_schema
from dwellkit.llm.encoders import encoder

FILE_ROWS = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"
#: Ids gathered before a batch leaves the encoder.
BATCH_IDS = 1_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      encoding: str = "dictionary", row_group_bytes: int = 32 << 20,
                      page_rows: int = 256) -> None:
    """Encode whole documents and write their ids, each closed by ``end_id``, to ``path``.

    A null or empty text is its end id alone.  Repeated rows are written each,
    equal ids in the order of their texts; rows without ``doc_id`` come first.
    Other columns are ignored.  ``encoding`` is ``dictionary`` or ``delta``.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding!r}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, schema = encoder(tokenizer).ids, arrow_schema(FILE_ROWS)
        part, at = TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)

        def batch(keys: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal at
            sizes = np.array([len(x) for x in ids])
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            values = pa.array(np.concatenate(ids).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)
            out = [pa.array(keys, pa.int64()), pa.array(np.full(len(keys), part, np.int32)),
                   pa.array(at + offsets[:-1]), pa.array(sizes), lists.cast(schema[4].type)]
            at += int(offsets[-1])
            return pa.RecordBatch.from_arrays(out, schema=schema)

        keys, ids, size = [], [], 0
        for rows in batches:
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                keys.append(doc_id)
                ids.append(np.concatenate((ids_of(text.as_py() or ""), end)))
                size += len(ids[-1])
                if size >= BATCH_IDS:
                    yield batch(keys, ids)
                    keys, ids, size = [], [], 0
        if keys:
            yield batch(keys, ids)

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, FILE_ROWS).write.mode("error")
     .option("compression", "zstd")
     .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .option("parquet.writer.version", "PARQUET_1_0" if encoding == "dictionary" else "PARQUET_2_0")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``doc_id, start, n_tokens, ids``; ``start`` counts all ids of the documents before.

    Unused columns are not read: counts and starts alone never touch the ids.
    """
    files = spark.read.schema(FILE_ROWS).parquet(path)
    # One row for each part: its ids, and those of all parts before it.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return files.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

    def run(batches):
        for rows in batches:
            ids = rows.column(3)
            values = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(i) for i in range(3)), pa.array(sums, pa.int64())],
                schema=arrow_schema(schema))

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(run, schema)
