"""Packs token sequences by vector bin packing, for pre-training and instruction data.

A sequence has limits on its tokens, its segments and its loss-bearing
tokens.  The next example placed in an open sequence is the one whose demand
has the largest dot product with the room left, all three in shares of their
limits.  With ``cut`` an example may be divided to fill the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.arrow import map_rows
from dwellkit.llm.encoders import encoder

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, ids binary")
#: Sequence numbers of one task lie this many apart from the next task's.
TASK_STRIDE = 1 << 40


def pack_stream(examples: Iterable[tuple[object, np.ndarray, int]], tokens: int, segments: int,
                loss_tokens: int, cut: bool, window: int) -> Iterator[tuple]:
    """Yield ``(key, start, ids, total, sequence, offset)`` for every piece placed.

    ``examples`` are ``(key, ids, loss_start)``: ids from ``loss_start`` on
    bear loss.  At most ``window`` examples wait at a time.  Without ``cut``
    an example above a limit gets a sequence of its own, whole.
    """
    limits = np.array([tokens, 1, loss_tokens], float)
    limits[1] = segments
    keys, ids, starts = [None] * window, [None] * window, np.zeros(window, np.int64)
    loss_from, need = np.zeros(window, np.int64), np.zeros((window, 3))
    free, sequence = list(range(window)), 0

    def demand(i: int) -> None:
        total = len(ids[i])
        need[i] = total - starts[i], 1, max(0, total - max(starts[i], loss_from[i]))

    def fill() -> Iterator[tuple]:
        waiting = need[:, 0].sum()
        # A last, shorter sequence takes a power of two, which needs no padding.
        size = tokens if waiting >= tokens or not cut else 1 << int(waiting).bit_length() - 1
        room, offset = limits.copy(), 0
        room[0] = size
        while room[0] > 0 and room[1] > 0:
            fits = (need[:, 0] > 0) & (need <= room).all(axis=1)
            if fits.any():
                i = int(np.argmax(np.where(fits, (need / limits) @ (room / limits), -1)))
                length = int(need[i, 0])
            elif cut and need[:, 0].any():
                i = int(np.argmax(need[:, 0]))
                free_part = max(0, loss_from[i] - starts[i])
                length = int(min(room[0], need[i, 0], free_part + room[2]))
            elif not offset:
                i = int(np.argmax(need[:, 0]))
                length = int(need[i, 0])
            else:
                break
            if not length:
                break
            start = int(starts[i])
            yield keys[i], start, ids[i][start:start + length], len(ids[i]), sequence, offset
            before = need[i].copy()
            starts[i] += length
            offset += length
            demand(i)
            room -= length, 1, before[2] - need[i, 2]
            if not need[i, 0]:
                keys[i] = ids[i] = None
                need[i] = 0
                free.append(i)

    for key, values, loss_start in examples:
        if not len(values):
            yield key, 0, values, 0, None, 0
            continue
        i = free.pop()
        keys[i], ids[i], starts[i], loss_from[i] = key, values, 0, loss_start
        demand(i)
        while not free:
            yield from fill()
            sequence += 1
    while need[:, 0].any():
        yield from fill()
        sequence += 1


def _pack(df: DataFrame, encode, tokens: int, segments: int, loss_tokens: int | None, cut: bool,
          window: int) -> DataFrame:
    def run(rows):
        first = TaskContext.get().partitionId() * TASK_STRIDE
        pieces = pack_stream(encode(rows), tokens, segments, loss_tokens or tokens, cut, window)
        for key, start, ids, total, sequence, offset in pieces:
            number = None if sequence is None else first + sequence
            yield key, start, len(ids), total, number, offset, ids.astype("<u4").tobytes()

    return map_rows(df, PIECES, run)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tokens: int = 2048,
                   segments: int = 256, window: int = 512) -> DataFrame:
    """Encode and pack whole documents; every id, the end id included, lies in one piece.

    Each task packs the documents of its own input split, so nothing is
    shuffled and a lost task repeats alone.  ``ids`` holds the piece's ids as
    little-endian 32-bit integers.  A null or empty text is its end id alone;
    repeated rows are packed each; a null ``doc_id`` stays null.  Other
    columns are ignored.
    """
    def encode(rows):
        ids = encoder(tokenizer).ids
        for doc_id, text in rows:
            yield doc_id, np.append(ids(text or ""), np.uint32(end_id)), 0

    return _pack(docs.select("doc_id", "text"), encode, tokens, segments, None, True, window)


def pack_examples(examples: DataFrame, tokens: int = 2048, segments: int = 16,
                  loss_tokens: int | None = None, cut: bool = False,
                  window: int = 512) -> DataFrame:
    """Pack examples ``(doc_id, ids array<int>, loss_start int)`` whose ids are given.

    A null ``loss_start`` counts as 0.  An example without ids gets a row
    without a sequence.  Uncut examples above a limit stand alone.
    """
    def encode(rows):
        for doc_id, ids, loss_start in rows:
            yield doc_id, np.array(ids or (), np.uint32), loss_start or 0

    narrow = examples.select("doc_id", "ids", F.col("loss_start").cast("long"))
    return _pack(narrow, encode, tokens, segments, loss_tokens, cut, window)
