"""Near-duplicate vectors by product quantisation with inverted lists and exact reranking.

Unit vectors are stored in the list of their nearest centre, with codes for
the subspaces of the residual.  Lists grow in number with the table and keep
their size.  Where they would be too many for an index fitted on a sample, a
fine level of centres divides what each coarse one leaves.  A query looks into
the few lists nearest to it.  There it sums table distances of the codes; the known coding
error of each vector turns that sum into a lower bound, so nothing within
reach is passed over.  What remains is compared by exact cosine in double
precision.  ``exact`` probes every list that could hold a vector within reach.

Equal vectors are one entry with a count.  Long lists are cut into blocks
that meet pairwise in different tasks, and a block pair returns counts and a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.arrow import arrow_schema, map_rows
from dwellkit.llm.sampling import first_rows
from dwellkit.operators.components import components
from dwellkit.session import cut_lineage

#: Vectors of a list in one block.
BLOCK = 2000
#: Vectors that a list should hold, and the most coarse centres.
LIST_SIZE, MOST_COARSE = 500, 1000
#: Lists that a query looks into; fine centres cut through groups, so they need more.
PROBES, FINE_PROBES = 4, 8


@dataclass(frozen=True)
class Index:
    """Coarse and fine centres, whose sums are the lists' centres, and codebooks for the residuals."""
    coarse: np.ndarray
    fine: np.ndarray
    books: np.ndarray  # subspace, code, dimension
    exact: bool = False

    def centres(self, places: np.ndarray) -> np.ndarray:
        return self.coarse[places // len(self.fine)] + self.fine[places % len(self.fine)]

    def near(self, units: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists nearest to each vector, the nearest first."""
        breadth = len(self.coarse) if self.exact else min(FINE_PROBES, len(self.coarse))
        found = []
        for part in np.array_split(units, len(units) // 1000 + 1):
            some = np.argpartition(squares(part, self.coarse), breadth - 1, axis=1)[:, :breadth]
            apart = np.stack([squares(part - self.coarse[c], self.fine) for c in some.T], axis=1)
            places = some[:, :, None] * len(self.fine) + np.arange(len(self.fine))
            apart, places = apart.reshape(len(part), -1), places.reshape(len(part), -1)
            order = np.argsort(apart, axis=1, kind="stable")[:, :count]
            found.append(np.take_along_axis(places, order, axis=1))
        return np.concatenate(found)

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest list, codes and coding error of unit vectors."""
        lists = self.near(units, 1)[:, 0]
        rest = split(units - self.centres(lists), len(self.books))
        codes = np.stack([nearest(r, b) for r, b in zip(rest, self.books)], axis=1)
        return lists, codes, np.linalg.norm(units - self.decode(lists, codes), axis=1)

    def decode(self, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        parts = [b[codes[:, i]] for i, b in enumerate(self.books)]
        return self.centres(lists) + np.concatenate(parts, axis=1)

    def table_distances(self, units: np.ndarray, place: int, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to the coded vectors of one list, by table lookup."""
        total = np.zeros((len(units), len(codes)))
        for i, rest in enumerate(split(units - self.centres(np.array([place])), len(self.books))):
            total += squares(rest, self.books[i])[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))

    def probes(self, units: np.ndarray, reach: float) -> list[np.ndarray]:
        """The lists that each query looks into."""
        if not self.exact:
            return list(self.near(units, FINE_PROBES if len(self.fine) > 1 else PROBES))
        centres = self.centres(np.arange(len(self.coarse) * len(self.fine)))
        apart = np.sqrt(squares(centres, centres))
        to = squares(units, centres)
        own = self.near(units, 1)[:, 0]
        with np.errstate(divide="ignore", invalid="ignore"):
            border = (to - to.min(axis=1, keepdims=True)) / (2 * apart[own])
        border[np.arange(len(units)), own] = 0
        return [np.flatnonzero(~(b > reach)) for b in border]


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between two sets of points."""
    found = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.maximum(found, 0)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squares(points, centres).argmin(axis=1)


def split(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.split(vectors, parts, axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of the points, at most ``k``; groups that fall empty keep their centre."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(1).permutation(len(centres))[:k]]
    for _ in range(rounds):
        near = nearest(points, centres)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit(vectors: DataFrame, exact: bool = False, subspaces: int = 8, codes: int = 64,
        max_rows: int = 10_000) -> Index | None:
    """Fit the index on at most ``max_rows`` distinct vectors, chosen by hash.

    ``vectors`` has ``vector`` and its hash ``key``.  The number of lists
    follows from the number of vectors.
    """
    share = F.col("key") / 2.0 ** 64 + 0.5
    rows = first_rows(vectors.select("key", "vector"), share, ["key", "vector"], max_rows)
    if not rows:
        return None
    units = unit([r["vector"] for r in rows])
    lists = math.ceil(vectors.count() / LIST_SIZE)
    coarse = k_means(units, min(lists, MOST_COARSE))
    rest = units - coarse[nearest(units, coarse)]
    fine = k_means(rest, min(lists // MOST_COARSE, len(units))) if lists > MOST_COARSE else np.zeros_like(rest[:1])
    subspaces = math.gcd(subspaces, units.shape[1])
    parts = split(rest - fine[nearest(rest, fine)], subspaces)
    books = [k_means(r, codes) for r in parts]
    size = max(map(len, books))
    return Index(coarse, fine, np.stack([np.resize(b, (size, b.shape[1])) for b in books]), exact)


def unit(vectors: list[bytes]) -> np.ndarray:
    """Double-precision unit vectors of stored 32-bit vectors."""
    x = np.frombuffer(b"".join(vectors), "<f4").reshape(len(vectors), -1).astype(float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def forest(close: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row and column pairs that connect what the matrix connects, one row or column at a time."""
    rows, columns = close.shape
    left, right = np.arange(rows), np.full(columns, rows)
    while True:
        low = np.where(close, left[:, None], rows).min(axis=0, initial=rows)
        new = np.minimum(left, np.where(close, low[None, :], rows).min(axis=1, initial=rows))
        if (low == right).all() and (new == left).all():
            break
        left, right = new, low
    for column in np.flatnonzero(right < rows):
        yield int(right[column]), int(column)
    for row in np.flatnonzero(close.any(axis=1)):
        yield row, int(close[row].argmax())


def near_duplicates(embeddings: DataFrame, similarity: float = 0.95, exact: bool = False) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``similarity``; ``component_id`` is the least ``vec_id`` reachable by such
    links, and ``kept`` marks it.  Vectors that are null, empty or zero, or
    hold null or non-finite values, link with nothing; so do vectors of
    another length.  Repeated rows link with each other.  Other columns are
    ignored.  All links found are true; without ``exact``, a few between
    vectors in different lists may be missed.
    """
    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        for vec_id, values in rows:
            vector = None
            if values and None not in values:
                x = np.array(values, "<f4")
                if np.isfinite(x).all() and x.any():
                    vector = x.tobytes()
            yield vec_id, vector

    packed = cut_lineage(map_rows(embeddings.select("vec_id", "embedding"),
                                  "vec_id bigint, vector binary", pack))
    size = F.octet_length("vector")
    found = []
    usable = packed.where("vector is not null")
    for (length,) in usable.select(size).distinct().collect():  # one length in a sound table
        found.append(_linked(usable.where(size == length), similarity, exact))
    if not found:
        return packed.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                             F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    labels = found[0]
    for more in found[1:]:
        labels = labels.union(more)
    component = F.coalesce("least", "vec_id")
    return packed.join(labels, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _linked(rows: DataFrame, similarity: float, exact: bool) -> DataFrame:
    """Rows ``vector, links, least`` for every distinct vector of one length."""
    same = cut_lineage(rows.groupBy("vector").agg(F.count("*").alias("copies"),
                                                  F.min("vec_id").alias("first"))
                       .withColumn("key", F.xxhash64("vector")))
    index = fit(same, exact)
    shared = rows.sparkSession.sparkContext.broadcast(index)
    reach = math.sqrt(max(0.0, 2 - 2 * similarity)) + 1e-9
    schema = "place bigint, key bigint, copies bigint, vector binary, codes binary, error double"

    def place(batches: Iterator[pa.RecordBatch], probing: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys, copies, vectors = (c.to_pylist() for c in batch.columns)
            units = unit(vectors)
            if probing:
                out = [(int(p), k, c, v, None, 0.0) for k, c, v, ps in
                       zip(keys, copies, vectors, shared.value.probes(units, reach)) for p in ps]
            else:
                lists, codes, errors = shared.value.encode(units)
                out = [(int(p), k, c, v, x.astype("<i4").tobytes(), float(e)) for p, k, c, v, x, e in
                       zip(lists, keys, copies, vectors, codes, errors)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*out), arrow_schema(schema))],
                schema=arrow_schema(schema))

    narrow = same.select("key", "copies", "vector")
    stored = cut_lineage(narrow.mapInArrow(lambda b: place(b, False), schema))
    queries = narrow.mapInArrow(lambda b: place(b, True), schema)
    blocks = stored.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    def blocked(df: DataFrame, own: str, other: str) -> DataFrame:
        spread = F.pmod(F.hash("key"), F.col("blocks")).alias(own)
        return (df.join(blocks, "place").select("*", spread)
                .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(other))
                # New column identities, as both sides share the block counts.
                .select(*(F.col(c).alias(c) for c in ("place", own, other, *stored.columns[1:]))))

    def compare(q: pa.Table, s: pa.Table) -> pa.Table:
        out = []
        if len(q) and len(s):
            place_id = s["place"][0].as_py()
            q_keys, s_keys = q["key"].to_numpy(), s["key"].to_numpy()
            s_units, copies = unit(s["vector"].to_pylist()), s["copies"].to_numpy()
            codes = np.frombuffer(b"".join(s["codes"].to_pylist()), "<i4").reshape(len(s), -1)
            most, vectors = reach + s["error"].to_numpy(), q["vector"].to_pylist()
            for at in range(0, len(q), BLOCK):
                units = unit(vectors[at:at + BLOCK])
                close = shared.value.table_distances(units, place_id, codes) <= most + 1e-6
                i, j = np.nonzero(close)
                for a in range(0, len(i), 1 << 18):
                    part = slice(a, a + (1 << 18))
                    cosine = np.einsum("ij,ij->i", units[i[part]], s_units[j[part]])
                    close[i[part], j[part]] = cosine >= similarity
                keys = q_keys[at:at + BLOCK]
                close &= keys[:, None] != s_keys[None, :]
                out += [(int(k), None, int(n)) for k, n in zip(keys, close @ copies) if n]
                out += [(int(keys[a]), int(s_keys[b]), 0) for a, b in forest(close)]
        columns = zip(*out) if out else [[]] * 3
        ddl = arrow_schema("a bigint, b bigint, links bigint")
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ddl)], schema=ddl)

    met = cut_lineage(
        blocked(queries, "q", "s").groupBy("place", "q", "s")
        .cogroup(blocked(stored, "s", "q").groupBy("place", "q", "s"))
        .applyInArrow(compare, "a bigint, b bigint, links bigint"))
    counts = met.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("others"))
    roots = components(met.where("b is not null").select("a", "b")).withColumnRenamed("node", "key")
    named = (same.join(counts, "key", "left").join(roots, "key", "left")
             .withColumn("root", F.coalesce("root", "key")))
    least = named.groupBy("root").agg(F.min("first").alias("least"))
    links = F.coalesce("others", F.lit(0)) + F.col("copies") - 1
    return named.join(least, "root").select("vector", links.alias("links"), "least")
