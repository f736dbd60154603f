"""Marginal log-probabilities of documents under unigram models over subword lattices.

An existing subword vocabulary gives the units; expectation-maximisation
over all training words gives their weights.  A word's probability sums over
all ways to cut it into units, by a forward recursion in log space.  The
whole word is one more unit where training documents hold it, with a
discounted share.  Units never cross words, so each distinct word is scored
once, many words at a time.

Each common language of the training documents has its own weights, and a
document's probability sums over the languages.  Words that a text has used
become likelier in the rest of it (a Polya urn), so the order of words does
not matter and the probabilities of all texts still add up to 1.

Words and documents meet in blocks: a block's documents list the words they
need, the word table answers each block once, and no task needs the whole
table.  Words are counted and looked up by their 64-bit hashes, many texts at
a time; a word's letters travel once for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.arrow import arrow_schema, gathered, rows
from dwellkit.llm.text import BASE, located_words, mix
from dwellkit.session import run_dir

START = "▁"
#: Count added to every unit, seen or not.
PRIOR = 0.1
#: Passes of expectation-maximisation over the training words.
PASSES = 3
#: Taken from each word's count, and given to the lattice.
DISCOUNT = 0.75
#: Languages with weights of their own, the shared rest included.
CLASSES = 8
#: Unit counts that each class takes from all classes together.
SHARED = 100
#: Words after which a text's own words weigh as much as the model.
RECURRENCE = 3000
SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")
NEEDS = "block int, class int, hash bigint, word binary, count bigint"
#: Bytes of text that share a block.
BLOCK_BYTES = 16 << 20
#: Bytes of text whose words are hashed at once; they should fit a processor's cache.
CHUNK_BYTES = 1 << 18
#: Bytes of distinct words that a task holds before it sends them on.
HELD_BYTES = 64 << 20
#: Bits of the unit lookup tables.
SLOTS = 20


def chunks(documents: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows that end with a text, in lists of about ``CHUNK_BYTES``."""
    held, size = [], 0
    for row in documents:
        held.append(row)
        size += len(row[-1] or b"")
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def words_of(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of several texts in order, A-Z lower-cased.

    Returns their hashes, the place of each text's first word (and the end), and an array that
    holds the words at its even positions.
    """
    texts = [text or b"" for text in texts]
    joined = b" ".join(texts).lower()
    hashes, edges = located_words(joined)
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    words = pa.Array.from_buffers(pa.binary(), max(len(edges) - 1, 0),
                                  [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(joined)])
    return hashes, np.searchsorted(edges[0::2], begins), words


class WordCounts:
    """Counts of distinct words by group, with each word's letters kept once."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]] = []
        self.size = 0

    def add(self, groups: np.ndarray, hashes: np.ndarray, counts: np.ndarray, words: pa.Array,
            stride: int = 1) -> None:
        """Add counts of words; word ``i`` stands at ``i * stride`` in ``words``."""
        if not len(hashes):
            return
        keys = mix(hashes + groups.astype(np.uint64) * np.uint64(BASE))
        order = np.argsort(keys)
        starts = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
        first = order[starts]
        letters = words.take(pa.array(first * stride))
        self.parts.append((groups[first], hashes[first], np.add.reduceat(counts[order], starts), letters))
        self.size += letters.nbytes

    def merge(self) -> None:
        """Count equal words of all parts together."""
        parts, self.parts, self.size = self.parts, [], 0
        if parts:
            *numbers, words = zip(*parts)
            self.add(*map(np.concatenate, numbers), pa.concat_arrays(words))


class Units:
    """The vocabulary's units, found by the hashes of their characters."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [(i, model.id_to_piece(i)) for i in range(size)]
        self.byte_ids = {int(name[3:5], 16): i for i, name in names if model.is_byte(i)}
        kept = [(i, name) for i, name in names
                if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.size = size
        self.longest = max(len(name) for _, name in kept)
        self.keys = np.zeros(size + 1, np.uint64)
        for i, name in kept:
            h = 0
            for c in name:
                h = h * BASE + ord(c) + 1 & (1 << 64) - 1
            self.keys[i] = h
        self.keys = mix(self.keys)
        # A unit whose slot is taken goes to the second table, which uses other bits.
        self.tables = np.full((2, 1 << SLOTS), size, np.int32)
        for i, _ in kept:
            slots = self.slots(self.keys[i:i + 1])
            free = [t for t in (0, 1) if self.tables[t, slots[t][0]] == size]
            self.tables[free[0], slots[free[0]][0]] = i

    @staticmethod
    def slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64((1 << SLOTS) - 1)
        return keys & mask, keys >> np.uint64(SLOTS) & mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Unit ids of hashed strings; ``size`` where there is none."""
        out = np.full(keys.shape, self.size, np.int32)
        for table, slots in zip(self.tables, self.slots(keys)):
            ids = table[slots]
            hit = self.keys[ids] == keys
            out[hit] = ids[hit]
        return out


@lru_cache(1)
def units_of(path: str) -> Units:
    return Units(path)


def lattice(units: Units, weights: np.ndarray, words: list[str], expected: bool = False
            ) -> np.ndarray:
    """Log probabilities of words of one length, one column per column of ``weights``.

    With ``expected``, the expected counts of the units over all words instead.  Characters
    outside the vocabulary are spelled in bytes.
    """
    length = len(words[0]) + 1
    codes = np.frombuffer("".join([START + w for w in words]).encode("utf-32-le"), np.uint32)
    codes = codes.reshape(-1, length).T.astype(np.uint64)
    forward = np.full((length + 1, len(words), weights.shape[1]), -np.inf)
    forward[0] = 0
    found = []
    hashes = np.zeros((length, len(words)), np.uint64)  # of the strings from each start to here
    for end in range(1, length + 1):
        first = max(0, end - units.longest)
        hashes[first:end] = hashes[first:end] * np.uint64(BASE) + codes[end - 1] + np.uint64(1)
        ids = units.find(mix(hashes[first:end]))
        steps = weights[ids]  # minus infinity where there is no such unit
        for i in np.flatnonzero(ids[-1] == units.size):  # single characters
            steps[-1, i] = sum(weights[units.byte_ids[b]] for b in chr(int(codes[end - 1, i])).encode())
        forward[end] = add_logs(forward[first:end] + steps)
        if expected:
            found.append((first, ids, steps))
    if not expected:
        return forward[length]
    backward = np.full_like(forward, -np.inf)
    backward[length] = 0
    counts = np.zeros(units.size + 1)
    for end in range(length, 0, -1):
        first, ids, steps = found.pop()
        after = steps + backward[end]
        share = np.exp(forward[first:end] + after - forward[length]).sum(-1)
        counts += np.bincount(ids.ravel(), share.ravel(), units.size + 1)
        backward[first:end] = add_logs(np.stack([backward[first:end], after]))
    return counts[:-1]


def add_logs(logs: np.ndarray) -> np.ndarray:
    """Logs of the sums over the first axis."""
    top = logs.max(0)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(logs - top).sum(0))


def by_length(words: list[str], most: int = 4000) -> Iterator[np.ndarray]:
    """Positions of words of equal length, in groups that fit a processor's cache."""
    sizes = np.array([len(w) for w in words])
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        for start in range(0, len(group), most):
            yield group[start:start + most]


def expected_units(words: DataFrame, path: str, weights: np.ndarray) -> np.ndarray:
    """Expected counts of the units in each class; one row per unit, class and task at most.

    Each distinct word of a class counts once, as the lattice stands in for rare and new words.
    """
    classes = weights.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, total = units_of(path), np.zeros((classes, weights.shape[0] - 1))
        for batch in gathered(batches):
            texts = np.array([w.decode() for w in batch.column(0).to_pylist()], object)
            for k in range(classes):
                held = texts[batch.column(1 + k).to_numpy() > 0]
                for at in by_length(held) if len(held) else ():
                    total[k] += lattice(units, weights[:, k:k + 1], list(held[at]), expected=True)
        kinds, ids = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.int32()), pa.array(ids, pa.int32()), pa.array(total[kinds, ids])],
            schema=arrow_schema("class int, unit int, n double"))

    found = (words.where("count > 0").select("word", *(f"count_{k}" for k in range(classes)))
             .mapInArrow(run, "class int, unit int, n double")
             .groupBy("class", "unit").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros((weights.shape[0] - 1, classes))
    for kind, unit, n in found:
        counts[unit, kind] = n
    return counts


def train_weights(words: DataFrame, path: str, classes: int) -> np.ndarray:
    """Log weights of the units in each class, from weights that fall with the unit's rank.

    The last row stands for "no such unit".
    """
    start = 1.0 / (np.arange(units_of(path).size) + 10)
    counts = np.repeat(start[:, None], classes, 1)
    for step in range(PASSES + 1):
        if step:
            counts = expected_units(words, path, weights) + PRIOR
            shared = counts.sum(1, keepdims=True)
            counts += SHARED * shared / shared.sum()
        # First units and later ones share one sum, so the probabilities of all words add up to 1.
        weights = np.vstack([np.log(counts / counts.sum(0)), np.full((1, classes), -np.inf)])
    return weights


def located(documents: Iterator[tuple], place: pd.Index) -> Iterator[tuple]:
    """Documents with the positions of their words' hashes in ``place`` instead of their texts."""
    for chunk in chunks(documents):
        hashes, first, _ = words_of([row[-1] for row in chunk])
        at = place.get_indexer(hashes.view(np.int64))
        for row, start, end in zip(chunk, first, first[1:]):
            yield *row[:-1], at[start:end]


def earlier(at: np.ndarray) -> np.ndarray:
    """How often each value occurred before its position."""
    order = np.argsort(at, kind="stable")
    place = np.arange(len(at))
    new = np.diff(at[order], prepend=-1) != 0
    out = np.empty(len(at))
    out[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return out


def class_of(docs: DataFrame) -> tuple[Column, int]:
    """The class of a document by its language, and the number of classes.

    The most common languages of the training documents ``docs`` have a class each; all others
    and null share the last.
    """
    common = [r[0] for r in docs.where("lang is not null").groupBy("lang").count()
              .orderBy(F.desc("count"), "lang").limit(CLASSES - 1).collect()]
    found = F.lit(len(common))
    for k, lang in enumerate(common):
        found = F.when(F.col("lang") == lang, k).otherwise(found)
    return found, len(common) + 1


def score_documents(docs: DataFrame, vocabulary_file: str, held_out: Column) -> DataFrame:
    """Score whole documents with a model learned from those that are not ``held_out``.

    ``lang`` sorts the training documents into classes; a score sums over all classes and never
    reads its own document's.  ``base_score`` is the word model with one added to every count.
    Null and empty texts are their end alone.  Repeated rows count and are scored each;
    a null ``held_out`` means false; other columns are ignored.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(False))
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    kind, classes = class_of(docs.where(~held_out))
    placed = docs.select(
        "doc_id", held_out.alias("held_out"),
        F.col("text").cast("binary").alias("text"), kind.alias("class"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> Iterator[pa.RecordBatch]:
            for groups, hashes, counts, words in found.parts:
                for start in range(0, len(words), 20_000):
                    at = slice(start, start + 20_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((groups[at] // classes).astype(np.int32)),
                         pa.array((groups[at] % classes).astype(np.int32)),
                         pa.array(hashes[at].view(np.int64)), words[at], pa.array(counts[at])],
                        schema=arrow_schema(NEEDS))

        found = WordCounts()
        for chunk in chunks(rows(batches)):
            held, kinds, places, texts = zip(*chunk)
            hashes, first, words = words_of(texts)
            sizes = np.diff(first)
            groups = np.array(places, np.int64) * classes + np.array(kinds, np.int64)
            found.add(np.repeat(groups, sizes), hashes,
                      np.repeat(1 - np.array(held, np.int64), sizes), words, stride=2)
            if found.size > HELD_BYTES:
                found.merge()
                if found.size > HELD_BYTES // 2:
                    yield from send()
                    found = WordCounts()
        found.merge()
        yield from send()

    needs = (placed.select("held_out", "class", "block", "text").repartition("block")
             .mapInArrow(needed, NEEDS))
    # A word has at most one entry per block, so its list of blocks is bounded.
    path = run_dir(spark, "word-counts")
    (needs.groupBy("hash").agg(
        F.min("word").alias("word"), F.sum("count").alias("count"), F.collect_set("block").alias("blocks"),
        *(F.sum(F.when(F.col("class") == k, F.col("count")).otherwise(0)).alias(f"count_{k}")
          for k in range(classes)))
     .write.parquet(path))
    words = spark.read.parquet(path)
    size = words.where("count > 0").agg(
        F.count("*"), F.sum("count"),
        *(F.count_if(F.col(f"count_{k}") > 0) for k in range(classes)),
        *(F.sum(f"count_{k}") for k in range(classes))).first()
    ends = np.zeros(classes)
    for k, n in placed.where(~F.col("held_out")).groupBy("class").count().collect():
        ends[k] = n
    n, distinct = (size[1] or 0) + int(ends.sum()), size[0] + bool(ends.any())
    # Whole words, the lattice and the end share each class's probability.
    kinds, tokens = (np.array([x or 0 for x in size[i:i + classes]], float) for i in (2, 2 + classes))
    total_k = tokens + ends + 2 * PRIOR
    spare, end = (DISCOUNT * kinds + PRIOR) / total_k, (ends + PRIOR) / total_k
    prior = np.log((ends + PRIOR) / (ends + PRIOR).sum())
    weights = train_weights(words, vocabulary_file, classes)
    columns = "hash bigint, count bigint, blocks array<int>, scores array<float>"

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = units_of(vocabulary_file)
        for batch in gathered(batches):
            texts = [w.decode() for w in batch.column("word").to_pylist()]
            log = np.empty((len(texts), classes))
            for at in by_length(texts) if texts else ():
                log[at] = lattice(units, weights, [texts[i] for i in at])
            counts = np.stack([batch.column(f"count_{k}").to_numpy() for k in range(classes)], 1)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(counts - DISCOUNT, 0) / total_k)
            scores = np.logaddexp(whole, np.log(spare) + log).astype(np.float32)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(texts) + 1) * classes, pa.int32()), pa.array(scores.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], schema=arrow_schema(columns))

    answers = (words.select("hash", "count", "blocks", "word", *(f"count_{k}" for k in range(classes)))
               .mapInArrow(weigh, columns)
               .select(F.explode("blocks").alias("block"), "hash", "count", "scores"))

    def total(texts: pa.Table, answers: pa.Table) -> pa.Table:
        place = pd.Index(answers["hash"].to_numpy())
        counts = answers["count"].to_numpy()
        scores = answers["scores"].combine_chunks().flatten().to_numpy().reshape(-1, classes).astype(float)
        base = np.log10((counts + 1) / (n + distinct + 1))
        end_base = math.log10((ends.sum() + 1) / (n + distinct + 1))
        out = []
        documents = zip(*(texts[c].to_pylist() for c in ("doc_id", "held_out", "text")))
        for doc_id, held, at in located(documents, place):
            seen = np.arange(len(at) + 1) + RECURRENCE
            again, log = earlier(at), scores[at] + math.log(RECURRENCE)
            used = again > 0
            log[used] = np.log(again[used, None] + np.exp(log[used]))
            log = log.sum(0) + np.log(end * RECURRENCE) - np.log(seen).sum()
            out.append((doc_id, held, len(at) + 1, int((counts[at] > 0).sum()) + bool(ends.any()), n,
                         float(base[at].sum()) + end_base,
                         float(add_logs(prior + log)) / math.log(10)))
        schema = arrow_schema(SCORES)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)]
                                    if out else [pa.array([], f.type) for f in schema],
                                    schema=schema)

    return (placed.select("doc_id", "held_out", "text", "block").groupBy("block")
            .cogroup(answers.groupBy("block")).applyInArrow(total, SCORES))
