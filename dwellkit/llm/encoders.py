"""Exact token ids of two byte-pair vocabularies, several times faster than their own library.

Both encoders read a ``tokenizers`` JSON file and give the ids that library
gives with ``add_special_tokens=False``.  The merges run in ``tiktoken``,
whose rank table is built from the file.  Texts that hold characters newer
than this Python's Unicode tables go to the library itself.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Split pattern of the byte-level vocabulary, as its tokenizer file implies.
BYTE_PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_END = "</w>"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, and the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(1)
def _unassigned() -> np.ndarray:
    """For each code point, whether this Python's Unicode tables do not know it."""
    return np.fromiter((unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)),
                       bool, sys.maxunicode + 1)


class Encoder:
    """Token ids of texts for a byte-level or a word-end byte-pair vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.path = path
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.word_ends = spec["model"].get("end_of_word_suffix") == WORD_END
        letters, ranks = byte_alphabet(), {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                # White space never enters a word, so a blank byte can mark the word's end.
                end = self.word_ends and token.endswith(WORD_END)
                body = token[:-len(WORD_END)] if end else token
                ranks[bytes(letters[c] for c in body) + b" " * end] = i
        if self.word_ends:
            pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                           if p["type"] == "Split")
            self.pieces = regex.compile(pattern)
        self.merges = tiktoken.Encoding(
            "merges", pat_str="[^ ]+ " if self.word_ends else BYTE_PIECES,
            mergeable_ranks=ranks, special_tokens=self.special)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def plain(self, text: str) -> bool:
        """True when every character is known to this Python's Unicode tables."""
        return text.isascii() or not _unassigned()[
            np.frombuffer(text.encode("utf-32-le"), np.uint32)].any()

    def normal(self, text: str) -> str:
        """The text as a word-end vocabulary sees it: composed and lower-case."""
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # One character at a time: a final capital sigma becomes the usual small one.
        return text.replace("Σ", "σ").lower()

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids."""
        if not self.plain(text) or self.word_ends and any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        if self.word_ends:
            return self.merges.encode_to_numpy(" ".join(self.pieces.findall(self.normal(text))) + " ")
        return self.merges.encode_to_numpy(text, allowed_special="all")


@lru_cache(4)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file that every executor finds under ``path``."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
