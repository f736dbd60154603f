"""Exact token counts of every prefix of a text, by dynamic programming.

Under a byte-pair vocabulary with word ends, white space separates words
that are encoded alone: the count of a prefix is the count at the start of
its last word, known by then, plus the count of the word's part.  Short
words get the counts of their parts from the merges; long runs without a
break get them from a second recursion over tokens, so the work stays linear.

Special tokens cut a text into parts that are encoded alone.  Characters that
change when they are composed or lower-cased are counted on the changed text.

Counts are stored as steps: one signed byte for each character, the change
of the count.  Truncation and budget questions are then running sums.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.arrow import map_rows
from dwellkit.llm.encoders import encoder

#: Chunks and words remembered by a worker; a full memory starts anew with the next text.
REMEMBERED = 600_000
#: Words above this length use the recursion over tokens.
LONG_WORD = 48


class PrefixCounts(dict):
    """Steps of text chunks without blanks, by chunk."""

    def __init__(self, path: str):
        super().__init__()
        self.encoder = encoder(path)
        if not self.encoder.word_ends:
            raise ValueError("prefix counts need a vocabulary with word ends")
        self.ranks = self.encoder.merges._mergeable_ranks
        self.longest = max(map(len, self.ranks))
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.special = regex.compile("|".join(map(regex.escape, self.encoder.special)))
        self.pieces = regex.compile(self.encoder.pieces.pattern + r"|\s+")
        self.blank = regex.compile(r"\s")
        # Marks and the later letters of a Korean syllable can merge with what stands before them.
        self.clusters = regex.compile(r"(?s:.)[\p{M}\u1160-\u11ff]*")
        self.closing = np.zeros(max(self.ranks.values()) + 1, bool)
        self.closing[[i for token, i in self.ranks.items() if token.endswith(b" ")]] = True
        self.words: dict[str, bytes] = {}

    def compatible(self, left: bytes, right: bytes) -> bool:
        """True when merging the two tokens' bytes from scratch gives just these tokens."""
        if (known := self.pairs.get((left, right))) is not None:
            return known
        parts = [bytes([b]) for b in left + right]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, 1 << 30) for a, b in zip(parts, parts[1:])]
            i = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[i] == 1 << 30:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = answer = parts == [left, right]
        return answer

    def long_word(self, word: str) -> list[int]:
        """Token counts of every prefix of a word, each closed as a word.

        The encoding of a prefix is that of a shorter prefix and one token, and
        just one token is compatible with the token before it.
        """
        data = word.encode()
        count, last = [0] * (len(data) + 1), [b""] * (len(data) + 1)

        def extend(end: int, mark: bytes) -> tuple[int, bytes]:
            for start in range(max(0, end - self.longest), end):
                token = data[start:end] + mark
                if token in self.ranks and (not start or self.compatible(last[start], token)):
                    return count[start] + 1, token
            raise ValueError(f"no encoding of {data[:end]!r}")

        counts = []
        for end in range(1, len(data) + 1):
            if end == len(data) or data[end] & 0xC0 != 0x80:  # a character ends here
                counts.append(extend(end, b" ")[0])
            count[end], last[end] = extend(end, b"")
        return counts

    def direct(self, text: str) -> list[int]:
        return [len(self.encoder.ids(text[:i])) for i in range(1, len(text) + 1)]

    def learn(self, words: set[str]) -> None:
        """Add the steps of normalised words."""
        short = []
        for word in words:
            if len(word) > LONG_WORD:
                self.words[word] = steps_of(self.long_word(word))
            elif word[0] == "'" and word[1:2].isalpha():  # a cut contraction falls apart
                self.words[word] = steps_of(self.direct(word))
            else:
                short.append(word)
        if short:
            parts = " ".join([w[:i] for w in short for i in range(1, len(w) + 1)])
            ids = self.encoder.merges.encode_to_numpy(parts + " ")
            counts = np.diff(np.flatnonzero(self.closing[ids]), prepend=-1)
            at = 0
            for word in short:
                self.words[word] = steps_of(counts[at:at + len(word)])
                at += len(word)

    def lower_steps(self, text: str) -> tuple[bytes, list[str]]:
        """Steps and pieces of a normalised text whose words have been learned."""
        words = self.pieces.findall(text)
        return b"".join([bytes(len(w)) if self.blank.match(w) else self.words[w] for w in words]), words

    def changed(self, chunk: str) -> bytes:
        """Steps of a chunk that normalising changes in length, from those of the changed text."""
        clusters = self.clusters.findall(chunk)
        normal = [self.encoder.normal(c) for c in clusters]
        lower = "".join(normal)
        steps, words = self.lower_steps(lower)
        totals = np.concatenate(([0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)))
        starts = np.cumsum([0, *map(len, words)])
        counts, at = [], 0
        for cluster, changed in zip(clusters, normal):
            if len(cluster) > 1:  # parts of a cluster follow the last word before it
                word = max(np.searchsorted(starts, at) - 1, 0)
                if word and lower[starts[word] - 1] == "'":  # may still become a contraction
                    word -= 1
                start = int(starts[word])
                before = lower[start:at]
                counts += [totals[start] + len(self.encoder.ids(before + cluster[:i]))
                           for i in range(1, len(cluster))]
            at += len(changed)
            counts.append(totals[at])
        return steps_of(counts)

    def around_special(self, chunk: str) -> bytes:
        """Steps of a chunk with special tokens: plain text up to the last character of each one."""
        parts, at = [], 0
        found = list(self.special.finditer(chunk))
        plain = [chunk[a:b] for a, b in zip([0, *(m.end() for m in found)],
                                            [*(m.end() - 1 for m in found), len(chunk)])]
        self.add({p for p in plain if p not in self})
        for match, part in zip(found, plain):
            steps = np.frombuffer(self[part], np.int8)
            # The token is one, where its characters but the last were several.
            parts += [self[part], steps_of([1 - int(steps[match.start() - at:].sum(dtype=np.int64))])]
            at = match.end()
        return b"".join([*parts, self[plain[-1]]])

    def add(self, chunks: set[str]) -> None:
        """Add the steps of chunks of text that hold no blank."""
        split, changed, new = {}, [], set()
        for chunk in chunks:
            if self.special.search(chunk):
                self[chunk] = self.around_special(chunk)
            elif not self.encoder.plain(chunk):
                self[chunk] = steps_of(self.direct(chunk))
            else:
                lower = self.encoder.normal(chunk)
                if len(lower) != len(chunk) or not chunk.isascii() \
                        and not unicodedata.is_normalized("NFC", chunk):
                    changed.append(chunk)
                else:
                    split[chunk] = lower
                new.update(w for w in self.pieces.findall(lower) if not self.blank.match(w))
        self.learn(new.difference(self.words))
        for chunk, lower in split.items():
            self[chunk] = self.lower_steps(lower)[0]
        for chunk in changed:
            self[chunk] = self.changed(chunk)

    def steps(self, text: str) -> bytes:
        """The text's steps: a signed byte for each character."""
        # Only here: within a text, what was found in the memories must stay.
        for memory in (self, self.words):
            if len(memory) > REMEMBERED:
                memory.clear()
        chunks = text.split(" ")
        if missing := {c for c in chunks if c not in self}:
            self.add(missing)
        return b"\0".join([self[c] for c in chunks])


def steps_of(counts: Sequence[int]) -> bytes:
    """Changes between successive counts, from 0, as signed bytes."""
    steps = np.diff(np.asarray(counts, np.int64), prepend=0)
    if len(steps) and abs(steps).max() > 127:
        raise OverflowError("a token count changes by over 127 within one character")
    return steps.astype(np.int8).tobytes()


@lru_cache(2)
def prefix_counts(path: str) -> PrefixCounts:
    """This worker's prefix counts for a tokenizer file."""
    return PrefixCounts(path)


def count_prefixes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, steps``.

    ``steps`` holds a signed byte per character: how the token count changes
    with it.  A null text counts as empty.  Other columns are ignored.
    """
    def run(rows):
        table = prefix_counts(tokenizer)
        for doc_id, text in rows:
            text = text or ""
            steps = table.steps(text)
            total = int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))
            yield doc_id, len(text.encode()), total, steps

    return map_rows(docs.select("doc_id", "text"),
                    "doc_id bigint, n_bytes bigint, n_tokens bigint, steps binary", run)


def tokens_at(steps: Column, n_chars: Column | int) -> Column:
    """Token count of the first ``n_chars`` characters, from stored steps."""
    @F.pandas_udf("long")
    def count(steps: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, np.int8)[:max(0, k)].sum(dtype=np.int64))
                          for s, k in zip(steps, n)])
    return count(steps, F.lit(n_chars) if isinstance(n_chars, int) else n_chars)


def chars_within(steps: Column, budget: Column | int) -> Column:
    """Length of the longest prefix with at most ``budget`` tokens, from stored steps."""
    @F.pandas_udf("long")
    def fit(steps: pd.Series, budget: pd.Series) -> pd.Series:
        def one(s: bytes, most: int) -> int:
            within = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= most)
            return int(within[-1]) + 1 if len(within) else 0
        return pd.Series([one(s, b) for s, b in zip(steps, budget)])
    return fit(steps, F.lit(budget) if isinstance(budget, int) else budget)
