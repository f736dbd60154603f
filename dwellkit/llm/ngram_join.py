"""Exact Jaccard join of documents on word shingles, as a blocked sparse matrix product.

The incidence matrix of documents by shingles is cut into blocks of columns.
A block counts how many documents each of its shingles occurs in, and keeps
only the entries of shared shingles.  What a document shares bounds its
overlap with any other, so most documents leave here.  For the rest, pairs
meet in their rarest shingles; their overlaps are then counted in full.

Documents with equal shingle sets are one row of the matrix.  Large groups
of near copies are first tied together through one document of each shingle;
only pairs that lie in different groups after that are compared further.  So
no link between groups is lost, and no group is expanded into all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.arrow import map_rows, table_of
from dwellkit.llm.text import shingles
from dwellkit.operators.components import components
from dwellkit.session import cut_lineage

#: Matrix entries in one block of columns.
BLOCK_ENTRIES = 2_000_000
#: Matrix entries gathered by a task before it cuts them into blocks.
BUFFER_ENTRIES = 400_000

#: 64-bit words in a set's parity sketch.
SKETCH_WORDS = 8
#: Turns in which groups of copies are tied together before all pairs across groups are compared.
TIE_TURNS = 3


def digest(grams: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    name = hashlib.blake2b(grams.tobytes(), digest_size=8).digest()
    return int.from_bytes(name, "little", signed=True)


def by_part(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The parts that hashes fall into, each with the positions of its hashes."""
    part = (hashes % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
        yield int(part[at[0]]), at


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Rows ``doc_id, n, key``: the size of a document's shingle set and the set's 64-bit digest."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            grams = shingles(text, words)
            yield doc_id, len(grams), digest(grams)

    return map_rows(docs.select("doc_id", F.col("text").cast("binary")),
                    "doc_id bigint, n bigint, key bigint", run)


def column_blocks(docs: DataFrame, words: int, blocks: int) -> DataFrame:
    """The incidence matrix by blocks of columns: rows ``block, sets, sizes, grams``.

    ``sets`` holds the digest and the whole size of each set that has
    entries in the block, and ``sizes`` how many it has there.
    """
    def cut(sets: list[np.ndarray]) -> Iterator[tuple]:
        names = np.array([(digest(s), len(s)) for s in sets], "<i8")
        grams = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), names[:, 1])
        for b, at in by_part(grams, blocks):
            sizes = np.bincount(owner[at], minlength=len(sets))
            here = sizes > 0
            yield b, names[here].tobytes(), sizes[here].astype("<i8").tobytes(), grams[at].tobytes()

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        sets, size = [], 0
        for (text,) in rows:
            grams = shingles(text, words)
            if len(grams):
                sets.append(grams)
                size += len(grams)
            if size >= BUFFER_ENTRIES:
                yield from cut(sets)
                sets, size = [], 0
        if sets:
            yield from cut(sets)

    return map_rows(docs.select(F.col("text").cast("binary")),
                    "block bigint, sets binary, sizes binary, grams binary", run, size=4)


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """All numbers of a column of binary arrays, one after another."""
    return np.concatenate([np.frombuffer(x, kind) for x in column.to_pylist()])


def shared_entries(block: pa.Table, parts: int) -> pa.Table:
    """A block's entries in shingles of several sets, with the shingles' counts, by parts of the sets."""
    names = joined(block["sets"], "<i8").reshape(-1, 2)
    sizes, grams = joined(block["sizes"], "<i8"), joined(block["grams"], "<u8")
    once = np.zeros(len(names), bool)
    once[np.unique(names[:, 0], return_index=True)[1]] = True  # equal sets are one document
    kept = np.repeat(once, sizes)
    owner, grams = np.repeat(np.arange(len(names)), sizes)[kept], grams[kept]
    order = np.argsort(grams)
    ordered = grams[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    runs = np.diff(np.append(starts, len(ordered)))
    counts = np.empty(len(grams), "<i8")
    counts[order] = np.repeat(runs, runs)
    kept = counts > 1
    owner, grams, counts = owner[kept], grams[kept], counts[kept]
    rows = [(part, names[owner[at]].tobytes(), grams[at].tobytes(), counts[at].tobytes())
            for part, at in by_part(names[owner, 0].view("<u8"), parts)]
    return table_of(rows, SHARED)


SHARED = "part bigint, sets binary, grams binary, counts binary"


def likely_sets(part: pa.Table, percent: int) -> pa.Table:
    """The sets of one part that share enough entries to link, as ``candidates`` returns them."""
    names, owner = np.unique(joined(part["sets"], "<i8").reshape(-1, 2), axis=0, return_inverse=True)
    owner, sizes = owner.ravel(), names[:, 1]
    shared = np.bincount(owner, minlength=len(names))
    kept = (100 * shared >= percent * sizes)[owner]
    owner = owner[kept]
    grams, counts = joined(part["grams"], "<u8")[kept], joined(part["counts"], "<i8")[kept]
    order = np.lexsort((grams, counts, owner))
    owner, grams = owner[order], grams[order]
    rows = []
    for start in np.flatnonzero(np.diff(owner, prepend=-1)):
        (key, n), m = names[owner[start]].tolist(), int(shared[owner[start]])
        own = grams[start:start + m]
        # All but this many shingles may differ; shingles of its own come first.
        spare = n - -(-percent * n // 100)
        odd = np.bincount((own >> np.uint64(40)) % np.uint64(64 * SKETCH_WORDS),
                          minlength=64 * SKETCH_WORDS) & 1
        sketch = np.packbits(odd.astype(np.uint8)).view("<i8")
        rows.append((key, n, m, own.tobytes(), own[:spare + 1 - (n - m)].view("<i8"), sketch))
    return table_of(rows, LIKELY)


LIKELY = ("key bigint, n bigint, shared bigint, grams binary, rare array<bigint>, "
          "sketch array<bigint>")


def candidates(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Sets that share enough to link: rows ``key, n, shared, grams, rare, sketch``.

    ``grams`` are the shared shingles, the rarest first; ``rare`` are those in
    which a partner must meet the set.  ``sketch`` has the parities of the
    shared shingles' counts in hashed cells.  Entries travel packed, first by
    blocks of shingles, then by as many parts of the sets.
    """
    blocks = (sets.agg(F.sum("n")).first()[0] or 0) // BLOCK_ENTRIES + 1
    shared = (column_blocks(docs, words, blocks).groupBy("block")
              .applyInArrow(lambda block: shared_entries(block, blocks), SHARED))
    return shared.groupBy("part").applyInArrow(lambda part: likely_sets(part, percent), LIKELY)


def linked(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of keys whose sets reach the similarity, by their full overlap."""
    left = found.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("g_a"))
    right = found.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("g_b"))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, n_a, n_b, g_a, g_b in rows:
            both = np.sort(np.concatenate((np.frombuffer(g_a, "<u8"), np.frombuffer(g_b, "<u8"))))
            overlap = int((both[1:] == both[:-1]).sum())
            if 100 * overlap >= percent * (n_a + n_b - overlap):
                yield a, b

    return map_rows(pairs.join(left, "a").join(right, "b")
                    .select("a", "b", "n_a", "n_b", "g_a", "g_b"), "a bigint, b bigint", run)


def may_link(percent: int) -> str:
    """Condition that two sets' sizes and sketches allow the similarity.

    Cells of unlike parity are at most the shingles that only one set has,
    so half of the other shingles bound the overlap from above.
    """
    unlike = " + ".join(f"bit_count(sketch[{i}] ^ sketch_b[{i}])" for i in range(SKETCH_WORDS))
    most = f"(shared + shared_b - ({unlike}))"
    return (f"100 * least(n, m) >= {percent} * greatest(n, m) and "
            f"{100 + percent} * {most} >= {2 * percent} * (n + m)")


def grouped(entries: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Entries with the group of their set; a set without links is its own group."""
    if groups is None:
        return entries.withColumn("group", F.col("key"))
    return entries.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))


def tied(links: DataFrame) -> DataFrame:
    """Rows ``key, group``: the least set two links away or nearer.

    Sets of one group are connected, though one component may have several groups.
    """
    both = links.union(links.select("b", "a"))
    near = both.groupBy(F.col("a").alias("key")).agg(F.min(F.least("a", "b")).alias("group"))
    further = near.select(F.col("key").alias("group"), F.col("group").alias("root"))
    return near.join(further, "group").select("key", F.col("root").alias("group"))


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents link when their sets of ``words``-word shingles reach a Jaccard
    similarity of ``percent`` hundredths; ``component_id`` is the least
    ``doc_id`` reachable by links.  A text with fewer words is one shingle.
    Null and blank texts have no shingles and link with nothing, and rows
    without ``doc_id`` have no component unless others link with them.
    Repeated rows are kept each; other columns are ignored.
    """
    sets = cut_lineage(shingle_sets(docs, words))
    found = cut_lineage(candidates(docs, sets, words, percent))
    entries = cut_lineage(found.select(
        "key", "n", "shared", "sketch", F.explode("rare").alias("gram")))
    partner = {"key": "b", "n": "m", "shared": "shared_b", "sketch": "sketch_b", "group": "other"}
    links = None
    for turn in range(TIE_TURNS):
        # One document of each shingle, another one each turn, meets those of other groups.
        placed = grouped(entries, cut_lineage(tied(links)) if turn else None)
        # The first turn favours the same document for all shingles, which ties plain groups at once.
        order = F.xxhash64("gram", "key", F.lit(turn)) if turn else F.col("key")
        centre = F.min(F.struct(order.alias("order"),
                                *(F.col(a).alias(b) for a, b in partner.items())))
        met = placed.join(placed.groupBy("gram").agg(centre.alias("centre")), "gram")
        pairs = (met.select("*", "centre.*").where("group <> other").where(may_link(percent))
                 .select(F.col("key").alias("a"), "b").distinct())
        new = cut_lineage(linked(pairs, found, percent))
        links = new if links is None else links.union(new)
    # Every pair that shares a rare shingle across the groups left.
    groups = cut_lineage(components(links).withColumnsRenamed({"node": "key", "root": "group"}))
    placed = grouped(entries, groups)
    mixed = (placed.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("gram"))
    apart = placed.join(mixed, "gram")
    across = (apart.join(apart.withColumnsRenamed(partner), "gram")
              .where("group < other").where(may_link(percent))
              .select(F.col("key").alias("a"), "b").distinct())
    stars = groups.select(F.col("key").alias("a"), F.col("group").alias("b"))
    roots = components(stars.union(linked(across, found, percent))).withColumnRenamed("node", "key")
    members = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("least"))
    named = (members.join(roots, "key", "left")
             .select("key", "least", F.coalesce("root", "key").alias("root")))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = named.join(least, "root").select("key", "component_id")
    return (sets.join(labels, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def first_of_each(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The documents without near copies of a smaller ``doc_id``, with all their columns."""
    groups = jaccard_components(docs, words, percent)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
