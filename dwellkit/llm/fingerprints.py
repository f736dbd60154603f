"""Quartile bucket digests of documents, and how alike two digests are.

Byte triplets are hashed into buckets and counted.  A digest holds, for each
bucket, the quartile of its count among all buckets, and the text's length
on a logarithmic scale.  Two digests differ by the sum of their quartile
steps and length steps, which is bounded, so likeness runs from 0 to 1.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.arrow import map_rows

BUCKETS = 1024
#: Length steps for each doubling of the text, and the most that count.
LENGTH_STEPS, MOST_LENGTH_STEPS = 4, 16
#: What one length step weighs against one quartile step of one bucket.
LENGTH_WEIGHT = BUCKETS / 256


def fingerprint(text: bytes | None) -> str:
    """The digest as lowercase hex: a length byte, then two bits for each bucket.

    Texts under three bytes have no triplets; their digests differ by length alone.
    """
    data = np.frombuffer(text or b"", np.uint8)
    length = min(255, round(LENGTH_STEPS * math.log2(len(data) + 1)))
    value = data.astype(np.uint32)
    triplets = (value[:-2] << 16) + (value[1:-1] << 8) + value[2:]
    hashed = (triplets * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.bincount(hashed, minlength=BUCKETS)
    quartile = np.searchsorted(np.partition(counts, _CUTS)[_CUTS], counts).astype(np.uint8)
    packed = quartile.reshape(-1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    return bytes([length]).hex() + packed.astype(np.uint8).tobytes().hex()


_CUTS = [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]
_STEPS = np.array([[sum(abs((a >> s & 3) - (b >> s & 3)) for s in (0, 2, 4, 6))
                    for b in range(256)] for a in range(256)], np.uint8)


def likeness(left: str, right: str) -> float:
    """1 for equal digests, down to 0 for digests as far apart as unrelated bit patterns."""
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (left, right))
    length = min(MOST_LENGTH_STEPS, abs(int(a[0]) - int(b[0])))
    steps = int(_STEPS[a[1:], b[1:]].sum(dtype=np.int64)) + LENGTH_WEIGHT * length
    # Independent quartiles differ by 1.25 steps a bucket on average.
    return max(0.0, 1.0 - steps / (1.25 * BUCKETS))


def with_next(docs: DataFrame) -> DataFrame:
    """Rows ``(run, last, doc_id, text)`` laid out so that each row's successor follows it.

    Documents are cut into runs of ascending ``doc_id``.  The first document
    of a run also goes to the end of the run before it, marked ``last``, and
    the very first to the end of the last run.  Rows without ``doc_id`` come
    before all others.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    narrow = docs.select("doc_id", "text", key.alias("key"))
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / runs for i in range(runs)]
    found = narrow.agg(F.percentile_approx("key", shares, 100 * runs).alias("k"),
                       F.min("key").alias("first")).first()
    starts = np.unique(np.array([found["first"], *(found["k"] or ())], object).astype(np.int64)) \
        if found["first"] is not None else np.zeros(1, np.int64)

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy(np.int64)
        own = np.searchsorted(starts, values, "right") - 1
        opens = starts[own] == values
        # A negative place -1 - r is the end of run r.
        return pd.Series([[r, -1 - (r - 1) % len(starts)] if o else [r]
                          for r, o in zip(own.tolist(), opens.tolist())])

    placed = narrow.select("doc_id", "text", F.explode(places("key")).alias("place"))
    last = F.col("place") < 0
    return (placed.select(F.when(last, -1 - F.col("place")).otherwise(F.col("place")).alias("run"),
                          last.alias("last"), "doc_id", "text")
            .repartition(runs, "run").sortWithinPartitions("run", "last", "doc_id", "text"))


FINGERPRINTS = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                "edited_fingerprint string, near_edited double, near_next double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it, and the document after it.

    The edited text has its last half replaced by the start of the next
    document, by ascending ``doc_id``; the first follows the last.  Equal ids
    follow in the order of their texts.  A null text counts as empty, a lone
    document follows itself, and other columns are ignored.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, reached = None, None
        for run_id, last, doc_id, text in rows:
            text = text or ""
            mark = fingerprint(text.encode())
            if held and reached == run_id:
                yield compared(*held, text, mark)
            held, reached = (None if last else (doc_id, text, mark)), run_id

    def compared(doc_id, text: str, mark: str, after: str, after_mark: str) -> tuple:
        half = len(text) // 2
        edited = (text[:len(text) - half] + after[:half]).encode()
        edited_mark = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), mark, edited_mark,
                likeness(mark, edited_mark), likeness(mark, after_mark))

    return map_rows(with_next(docs), FINGERPRINTS, run)
