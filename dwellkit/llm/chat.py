"""Chat training windows: conversations as text of at most a token budget, each target learned once.

A turn reads ``<s>role``, a line end, its text and ``</s>``.  Control strings
inside texts get a backslash after their first character, and one more if
they have some already, so that nothing in a text can open or close a turn
and every text can be read back.

Prefix sums of the turns' tokens choose the windows.  Each starts with the
conversation's system turn, repeats the latest whole turns that a history
limit allows, and goes on with as many new turns as fit.  Only assistant
texts among the new ones are targets, so no text is learned twice.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import regex
import sentencepiece
from pyspark.sql import DataFrame

from dwellkit.llm.arrow import map_rows

Count = Callable[[str], int]
OPEN, CLOSE = "<s>", "</s>"
#: Strings that chat models of this vocabulary read as control marks.
CONTROL = regex.compile(r"([<\[])(\\*)(/?s>|/?INST\]|/?SYS>)")
ESCAPED = regex.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|/?SYS>)")
WINDOWS = ("conv_id bigint, window bigint, text string, new_from int, target_from array<int>, "
           "target_to array<int>, n_tokens int")
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
           "loss_sha256 string, formatted_chars bigint")


def escape(text: str) -> str:
    """The text with its control strings defused."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return ESCAPED.sub(r"\1\2\3", text)


def role_line(role: str) -> str:
    """The first line of a turn, which holds its role."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def role_of(line: str) -> str:
    """The role that ``role_line`` was given."""
    return regex.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


@lru_cache(2)
def vocabulary(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


class Turn(NamedTuple):
    """A formatted turn, or a part of one too long for a window, with its tokens and target span."""
    text: str
    tokens: int
    target: tuple[int, int]
    whole: bool


def pieces(text: str, count: Count, most: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and tokens of the text's parts of at most ``most`` tokens; nearly always one."""
    tokens, at = count(text), 0
    if tokens <= most:
        yield 0, len(text), tokens
        return
    while at < len(text):
        size = min(len(text) - at, 4 * most)
        while (tokens := count(text[at:at + size])) > most and size > 1:
            size = max(1, min(size - 1, size * most // tokens))
        yield at, at + size, tokens
        at += size


def turns(role: str | None, text: str | None, count: Count, most: int) -> Iterator[Turn]:
    """The turn, or its parts of at most ``most`` tokens; a mark counts as one token."""
    line = role_line(role or "")
    inner = line + escape(text or "")
    learned = len(line) if role == "assistant" else len(inner)
    for start, end, tokens in pieces(inner, count, most - 2):
        before = OPEN if start == 0 else ""
        yield Turn(before + inner[start:end] + (CLOSE if end == len(inner) else ""), tokens + 2,
                   (len(before) + max(learned - start, 0), len(before) + end - start),
                   start == 0 and end == len(inner))


def windows(rows: Iterator[tuple], count: Count, budget: int, history: int) -> Iterator[tuple]:
    """The windows of one conversation, whose ``(role, text)`` come in order.

    Memory holds one window and its history, however long the conversation.
    """
    system, held, sums = None, [], [0]  # sums[i]: tokens of the held turns before i
    new, number = 0, 0  # held[:new] is history

    def repeated() -> list[Turn]:
        """The system turn, unless it is among the held ones."""
        return [system] if system and held[0] is not system else []

    def window() -> tuple:
        text, starts, ends = "".join(t.text for t in repeated() + held[:new]), [], []
        new_from = len(text)
        for turn in held[new:]:
            if turn.target[0] < turn.target[1]:
                starts.append(len(text) + turn.target[0])
                ends.append(len(text) + turn.target[1])
            text += turn.text
        return number, text, new_from, starts, ends, sums[-1] + sum(t.tokens for t in repeated())

    for place, (role, text) in enumerate(rows):
        for turn in turns(role, text, count, budget // 2):
            if held and sums[-1] + turn.tokens + sum(t.tokens for t in repeated()) > budget:
                yield window()
                number += 1
                room = min(history, budget - turn.tokens - (system.tokens if system else 0))
                first = bisect_left(sums, sums[-1] - room)
                # History is made of whole turns; the system turn stands before it already.
                while first < len(held) and (not held[first].whole or held[first] is system):
                    first += 1
                held = held[first:]
                sums, new = [s - sums[first] for s in sums[first:]], len(held)
            if place == 0 and role == "system" and turn.whole:
                system = turn
            held.append(turn)
            sums.append(sums[-1] + turn.tokens)
    yield window()


def format_conversations(conversations: DataFrame, vocabulary_file: str, budget: int = 2048,
                         history: int = 512) -> DataFrame:
    """Training windows of all conversations, in rows ``WINDOWS``.

    A conversation's turns are its rows by ``turn``, then role and text;
    repeated rows are turns of their own.  A null role or text is empty, a
    null turn comes first, and rows without ``conv_id`` form a conversation.
    A turn of more than half the budget is cut and goes on in the next
    window; a system turn that long isn't repeated.  ``text[new_from:]`` of a
    conversation's windows, one after another, is the whole conversation.
    Targets are the spans ``[target_from[i], target_to[i])`` of assistant
    texts.  An empty table gives no rows; other columns are ignored.

    A conversation is streamed through one task in order, a window at a time.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        library = vocabulary(vocabulary_file)
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            for found in windows(((r, t) for _, r, t in own), lambda t: len(library.encode(t)),
                                 budget, history):
                yield conv_id, *found

    ordered = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return map_rows(ordered.select("conv_id", "role", "text"), WINDOWS, run, size=200)


class Reader:
    """Puts a conversation's turns and targets together again from its windows."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.rest, self.target = [], []

    def add(self, text: str, new_from: int, starts: list[int], ends: list[int]) -> None:
        self.formatted_chars += len(text)
        at = new_from
        for end in [*(m.end() for m in regex.finditer(CLOSE, text, pos=new_from)), len(text)]:
            self.rest.append(text[at:end])
            self.target += [text[max(a, at):min(b, end)] for a, b in zip(starts, ends) if a < end and b > at]
            at = end
            if text.endswith(CLOSE, 0, end) and self.rest[-1]:
                self.close()

    def close(self) -> None:
        line, _, body = "".join(self.rest).removeprefix(OPEN).removesuffix(CLOSE).partition("\n")
        self.turns.update(f"{role_of(line)}\n{unescape(body)}\n".encode())
        learned = unescape("".join(self.target))
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.n_turns += 1
        self.rest, self.target = [], []


def read_back(windows: DataFrame) -> DataFrame:
    """Turns, targets and lengths of every conversation, read from its windows, in rows ``DIGESTS``.

    ``turns_sha256`` covers role and text of each turn, each with a line end;
    ``loss_sha256`` covers the targets' texts, one after another.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            reader = Reader()
            for _, *window in own:
                reader.add(*window)
            yield (conv_id, reader.n_turns, reader.turns.hexdigest(), reader.loss_chars,
                   reader.loss.hexdigest(), reader.formatted_chars)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return map_rows(ordered.select("conv_id", "text", "new_from", "target_from", "target_to"), DIGESTS, run)
