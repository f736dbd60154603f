"""Exact k-means on integer vectors, with a nearest-centre search that skips most distances.

Centres are kept in the order of their component sums.  From a vector's own
sum the search goes outward, one centre at a time.  For vectors of length n,
a squared distance is at least (difference of sums)^2 / n + (difference of
deviations)^2, where a deviation is the norm of what is left without the
mean.  The first part alone ends the search on its side; both together skip a
centre.  What remains is measured in whole numbers, so results don't depend
on the order of rows or on how they are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.arrow import arrow_schema
from dwellkit.llm.sampling import first_rows
from dwellkit.session import cut_lineage

#: Whole components times the vectors' length stay below this, so that all sums fit 64 bits.
LARGEST = 1 << 31


def whole_vectors(batch: pa.RecordBatch, length: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole components ``floor(scale * x)`` of a batch's usable rows."""
    ids, vectors = batch.columns
    lengths = pc.fill_null(pc.list_value_length(vectors), -1)
    fits = pc.equal(lengths, length)
    ids, vectors = ids.filter(fits), vectors.filter(fits)
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
    sound = np.isfinite(x).all(axis=1)  # a null component reads as NaN
    whole = np.floor(scale * x[sound])
    if len(whole) and np.abs(whole).max() * length > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // length // scale}")
    return ids.filter(pa.array(sound)), whole.astype(np.int64)


class Centres:
    """Centres in the order of their sums, ready to be searched."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self.order = np.argsort(centres.sum(axis=1), kind="stable")
        self.sorted = centres[self.order]
        self.sums, self.deviations = self.profile(self.sorted)

    @staticmethod
    def profile(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = x.sum(axis=1)
        return sums, np.sqrt((x.shape[1] * (x * x).sum(axis=1) - sums ** 2) / x.shape[1])

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and squared distance of each vector's nearest centre; ties go to the smaller number."""
        n, count = len(x), len(self.centres)
        sums, deviations = self.profile(x)
        best = np.full(n, np.iinfo(np.int64).max)
        found = np.full(n, count)
        up = np.searchsorted(self.sums, sums)
        places = {1: up, -1: up - 1}
        open_ = {side: np.ones(n, bool) for side in places}
        while any(o.any() for o in open_.values()):
            for side, place in places.items():
                open_[side] &= (place >= 0) & (place < count)
                rows = np.flatnonzero(open_[side])
                at = place[rows]
                by_mean = (sums[rows] - self.sums[at]).astype(float) ** 2 / x.shape[1]
                limit = best[rows] * (1 + 1e-9) + 0.01  # the bounds are rounded, distances are whole
                near = by_mean <= limit
                open_[side][rows[~near]] = False
                near &= by_mean + (deviations[rows] - self.deviations[at]) ** 2 <= limit
                rows, at = rows[near], at[near]
                apart = x[rows] - self.sorted[at]
                distance, number = np.einsum("ij,ij->i", apart, apart), self.order[at]
                wins = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
                best[rows[wins]], found[rows[wins]] = distance[wins], number[wins]
                place += side
        return found, best


def first_centres(vectors: DataFrame, k: int, length: int, scale: int, seed: int) -> np.ndarray:
    """The whole vectors of the ``k`` ids that a seeded hash puts first."""
    usable = (F.size("embedding") == length) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    share = F.conv(F.substring(key, 1, 8), 16, 10).cast("double") / 2 ** 32
    rows = first_rows(vectors.where(usable), share, [key, "embedding"], k)
    x = np.array([r["embedding"] for r in rows], float).reshape(-1, length)
    return np.floor(scale * x).astype(np.int64)


def cluster(embeddings: DataFrame, k: int = 16, rounds: int = 3, length: int = 64, scale: int = 64,
            seed: int = 1) -> DataFrame:
    """K-means over whole-number vectors: one row for each vector of the given length.

    Components become ``floor(scale * x)``.  The first centres are the vectors
    whose ``<seed>:<vec_id>`` has the smallest SHA-256.  Each round assigns
    all vectors, then moves each centre to the floor of its vectors' mean; one
    without vectors stays.  Columns: ``vec_id, cluster, distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all), ``centroid_sha256`` (of the final centre's components as text).

    Vectors that are null, of another length, or hold null or non-finite
    components are left out.  Repeated rows each count.  With fewer than ``k``
    vectors there are as many clusters as vectors; an empty table gives no
    rows.  Other columns are ignored.  The table is read once a round.
    """
    vectors = embeddings.select("vec_id", "embedding")
    centres = first_centres(vectors, k, length, scale, seed)
    spark, totals = embeddings.sparkSession, "cluster int, place int, total bigint, n bigint"
    assigned = "vec_id bigint, cluster int, distance bigint"

    def assign(batches: Iterator[pa.RecordBatch], search: Centres) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = whole_vectors(batch, length, scale)
            found, distance = search.nearest(x)
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), pa.array(found, pa.int32()), pa.array(distance)],
                schema=arrow_schema(assigned))

    def add_up(batches: Iterator[pa.RecordBatch], search: Centres) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(search.centres), length), np.int64), np.zeros(len(search.centres), np.int64)
        for batch in batches:
            _, x = whole_vectors(batch, length, scale)
            found, _ = search.nearest(x)
            np.add.at(sums, found, x)
            counts += np.bincount(found, minlength=len(counts))
        own, place = np.divmod(np.arange(sums.size), length)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own, pa.int32()), pa.array(place, pa.int32()), pa.array(sums.ravel()),
             pa.array(np.repeat(counts, length))], schema=arrow_schema(totals))

    def searched(function, ddl: str) -> DataFrame:
        search = spark.sparkContext.broadcast(Centres(centres))  # k centres
        return vectors.mapInArrow(lambda batches: function(batches, search.value), ddl)

    for _ in range(rounds if len(centres) else 0):
        moved = (searched(add_up, totals).groupBy("cluster", "place")
                 .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
        centres = centres.copy()
        for row in moved.collect():  # a row for each centre and component
            centres[row["cluster"], row["place"]] = row["total"] // row["n"]
    if not len(centres):
        return vectors.limit(0).selectExpr(
            "vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    found = cut_lineage(searched(assign, assigned))
    inertia = {r["cluster"]: r["s"] for r in
               found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    about = [(i, inertia[i], sum(inertia.values()), digests[i]) for i in inertia]
    about = spark.createDataFrame(
        about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
