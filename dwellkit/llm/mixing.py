"""Samples documents so that tokens follow target shares of sources, languages and topics.

Iterative proportional fitting scales the token counts of all combinations
until every marginal meets its target.  A document is taken as often as its
combination's weight says, scaled to the wanted number of tokens: groups that
must shrink lose documents, and groups that must grow repeat theirs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.arrow import arrow_schema, map_rows, table_of
from dwellkit.llm.text import word_hashes
from dwellkit.session import run_dir

#: Hashed word cells of a topic profile.
CELLS = 256
#: Length of a stored profile, whose cells are whole numbers of 16 bits.
FINE = 65_535
SUMS = "centre int, cell int, total bigint"
#: Largest values of a dimension with a share of their own, beside those with a target; the
#: others form one group, ``REST``.
MOST_VALUES = 1000
REST = "(other)"
DIMENSIONS = ("source", "lang", "topic")
#: Columns that ``mix`` adds to the documents.
ADDED = ("topic", "n_tokens", "weight", "probability", "selected", "copies")


def profile(text: bytes | None) -> tuple[int, np.ndarray]:
    """A text's word count and its damped word profile, of length ``FINE`` but for rounding."""
    words = word_hashes(text)
    cells = np.sqrt(np.bincount((words >> np.uint64(56)).astype(np.int64), minlength=CELLS))
    return len(words), np.rint(cells * (FINE / (np.linalg.norm(cells) or 1))).astype(np.uint16)


def profiles(docs: DataFrame) -> DataFrame:
    """One row ``source, lang, n_tokens, profile`` per document."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for source, lang, text in rows:
            n, cells = profile(text)
            yield source, lang, n, cells.tobytes()

    return map_rows(docs.select(*(F.col(c).cast("string") for c in ("source", "lang")),
                                F.col("text").cast("binary")),
                    "source string, lang string, n_tokens bigint, profile binary", run)


def points_of(column: pa.Array) -> np.ndarray:
    """Stored profiles as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, CELLS).astype(float)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point.  All numbers are whole, so the products are exact."""
    return np.argmax(points @ centres.T, axis=1)


def next_centre(found: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """A profile drawn by its squared distance from the centres so far; equal ones count once.

    Each profile waits for a time that its hash gives, shorter when it is far; the first one wins.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = []
        for batch in batches:
            if not len(batch):
                continue
            points = points_of(batch.column(0))
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            others = centres / np.linalg.norm(centres, axis=1, keepdims=True)
            apart = 1 - (points @ others.T).max(axis=1, initial=0)
            chance = ((batch.column(1).to_numpy().view(np.uint64) >> np.uint64(11)) + 0.5) / (1 << 53)
            wait = np.where(apart > 1e-9, -np.log(chance) / np.maximum(apart, 1e-9), np.inf)
            i = int(np.argmin(wait))
            if np.isfinite(wait[i]):
                first = [min([*first, (float(wait[i]), batch.column(0)[i].as_py())])]
        yield from table_of(first, "wait double, profile binary").to_batches()

    drawn = (found.select("profile", F.xxhash64("profile", F.lit(len(centres))))
             .mapInArrow(run, "wait double, profile binary").orderBy("wait", "profile").first())
    return drawn and whole_centres(np.frombuffer(drawn["profile"], np.uint16)[None].astype(float))


def whole_centres(sums: np.ndarray) -> np.ndarray:
    """Centres in the directions of the sums, in whole numbers."""
    return np.rint(sums * ((1 << 20) / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)))


def fit_topics(found: DataFrame, topics: int = 8, rounds: int = 20) -> np.ndarray:
    """Spherical k-means centres of all stored profiles; Spark adds up each round's sums."""
    found = found.where("n_tokens > 0").select("profile")
    centres = np.zeros((0, CELLS))
    while len(centres) < topics and (new := next_centre(found, centres)) is not None:
        centres = np.vstack([centres, new])
    if not len(centres):
        return np.zeros((1, CELLS))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape)
        for batch in batches:
            points = points_of(batch.column(0))
            near = nearest(points, centres)
            for k in range(len(sums)):
                sums[k] += points[near == k].sum(axis=0)
        at, cells = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at, pa.int32()), pa.array(cells, pa.int32()),
             pa.array(sums[at, cells].astype(np.int64))], schema=arrow_schema(SUMS))

    for _ in range(rounds if len(centres) > 1 else 1):
        sums = np.zeros(centres.shape)
        for k, cell, total in (found.mapInArrow(add_up, SUMS).groupBy("centre", "cell")
                               .agg(F.sum("total")).collect()):
            sums[k, cell] = total
        moved = np.where(sums.any(axis=1, keepdims=True), whole_centres(sums), centres)
        if (moved == centres).all():
            break
        centres = moved
    return centres


def rake(tokens: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray],
         rounds: int = 200, tolerance: float = 1e-6) -> np.ndarray:
    """Weights of cells whose weighted tokens meet each target marginal, as shares.

    ``places`` give each cell's position in each marginal.  Targets of values
    without tokens cannot be met and are left out.
    """
    weights = np.ones(len(tokens))
    wanted = []
    for at, target in zip(places, targets):
        there = np.bincount(at, tokens, len(target)) > 0
        wanted.append(np.where(there, target, 0) / max(target[there].sum(), 1e-300))
    for _ in range(rounds):
        worst = 0.0
        for at, target in zip(places, wanted):
            mass = np.bincount(at, tokens * weights, len(target))
            mass /= max(mass.sum(), 1e-300)
            factor = np.divide(target, mass, out=np.ones_like(target), where=mass > 0)
            weights *= factor[at]
            worst = max(worst, float(np.abs(target - mass).max()))
        if worst < tolerance:
            break
    return weights


def tempered(shares: pd.Series, power: float) -> pd.Series:
    """Shares raised to a power below 1, which lifts small groups."""
    raised = (shares / shares.sum()) ** power
    return raised / raised.sum()


def expected_copies(tokens: np.ndarray, weights: np.ndarray, keep: float) -> np.ndarray:
    """Weights scaled so that the sample has ``keep`` times the tokens; they may exceed 1."""
    return weights * (keep * tokens.sum() / max((tokens * weights).sum(), 1e-300))


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
        power: float = 0.8, keep: float = 0.85, topics: int = 8, seed: int = 1) -> DataFrame:
    """All documents with ``topic, n_tokens, weight, probability, selected, copies`` added.

    ``targets`` names token shares by value for ``source``, ``lang`` or
    ``topic``; a dimension without them gets its present shares, tempered by
    ``power``.  ``keep`` is the sample's size as a share of all tokens.  The
    sample meets the targets when each document is taken ``copies`` times;
    ``selected`` says whether it is taken at all.  Null values and
    values without a target beyond the largest thousand form groups like any other, and an
    empty text has no tokens and is selected like the rest of its group.
    Selection depends on ``doc_id`` and ``seed`` alone, so repeated rows stay
    or go together.  Columns of these six names are replaced.
    """
    path = run_dir(docs.sparkSession, "profiles")
    profiles(docs).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    centres = fit_topics(found, topics)

    @F.pandas_udf("struct<topic string, n_tokens bigint>")
    def described(text: pd.Series) -> pd.DataFrame:
        described = [profile(t) for t in text]
        near = [str(nearest(p[None].astype(float), centres)[0]) for _, p in described]
        return pd.DataFrame({"topic": near, "n_tokens": [n for n, _ in described]})

    @F.pandas_udf("string")
    def topic(stored: pd.Series) -> pd.Series:
        return pd.Series(nearest(points_of(pa.array(stored, pa.binary())), centres).astype(str))

    plain = docs.drop(*ADDED).withColumn("_d", described(F.col("text").cast("binary")))
    full = plain.select(*[c for c in plain.columns if c != "_d"], "_d.*")
    # The largest thousand values, those with targets and REST bound what reaches the driver.
    sizes = found.withColumn("topic", topic("profile")).groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    sizes = sizes.select(*(F.coalesce(c, F.lit("(none)")).alias(c) for c in DIMENSIONS), "tokens")
    sizes = sizes.persist()
    named = {}
    for c in DIMENSIONS:
        top = sizes.groupBy(c).agg(F.sum("tokens").alias("t")).orderBy(F.desc("t"), c)
        largest = {r[c] for r in top.limit(MOST_VALUES).collect()}
        named[c] = sorted(largest.union((targets or {}).get(c, ())))

    def group(c: str):
        value = F.coalesce(F.col(c), F.lit("(none)"))
        return F.when(value.isin(named[c]), value).otherwise(F.lit(REST)).alias(f"_{c}")

    keys = [f"_{c}" for c in DIMENSIONS]
    cells = (sizes.select(*map(group, DIMENSIONS), "tokens").groupBy(*keys)
             .agg(F.sum("tokens").alias("tokens")).toPandas())
    sizes.unpersist()
    places, wanted = [], []
    for c, key in zip(DIMENSIONS, keys):
        at, values = pd.factorize(cells[key], sort=True)
        given = (targets or {}).get(c)
        shares = cells.groupby(key)["tokens"].sum().reindex(values).clip(lower=1).astype(float)
        want = pd.Series(given, dtype=float).reindex(values).fillna(0) if given \
            else tempered(shares, power)
        places.append(at)
        wanted.append(want.to_numpy())
    tokens = cells["tokens"].to_numpy(float)
    cells["weight"] = rake(tokens, places, wanted) if len(cells) else []
    cells["expected"] = expected_copies(tokens, cells["weight"].to_numpy(float), keep)
    plan = docs.sparkSession.createDataFrame(
        [tuple(r) for r in cells[[*keys, "weight", "expected"]].itertuples(index=False)],
        ", ".join(f"{k} string" for k in keys) + ", weight double, _expected double")
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    whole = F.floor("_expected")
    return (full.select("*", *map(group, DIMENSIONS)).join(F.broadcast(plan), keys, "left")
            .withColumn("probability", F.least(F.lit(1.0), "_expected"))
            .withColumn("copies", whole + (place < F.col("_expected") - whole).cast("int"))
            .withColumn("selected", F.col("copies") > 0).drop(*keys, "_expected"))


def sample(docs: DataFrame, **settings) -> DataFrame:
    """The documents that ``mix`` takes, each as often as it says, with their own columns."""
    own = {c: f"_own_{c}" for c in docs.columns if c in ADDED}
    taken = (mix(docs.withColumnsRenamed(own), **settings)
             .withColumn("_copy", F.explode(F.expr("array_repeat(0, int(copies))"))))
    return taken.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))
