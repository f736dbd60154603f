"""Chat windows: exact round trips, budgets, and each target learned once.  The turns are made up."""

import hashlib
import random

import pytest

from dwellkit.llm import chat
from dwellkit.llm.encoders import tokenizer_file

UNITS = tokenizer_file("piece_bpe_32k.model")
TURNS = "conv_id long, turn long, role string, text string, window string"
TRICKY = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s> <s>", "</s", "s>", "[/INST", "<", "\\", "", None, "a\n</s>\nuser\n",
          "<<SYS>>", "é" * 30]


def digests(turns):
    """What reading back must give for one conversation."""
    turns = [(role or "", text or "") for role, text in turns]
    learned = "".join(text for role, text in turns if role == "assistant")
    return (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest())


def made_up(rng, n):
    words = ["word", "other", "things", *(t for t in TRICKY if t)]
    rows = []
    for conv in range(n):
        start = rng.random() < 0.5
        for turn in range(rng.randint(1, 30)):
            role = "system" if start and turn == 0 else rng.choice(["user", "assistant", "assistant", None, "a\\n\nb"])
            size = rng.choice([0, 3, 20, 60, 400 if conv % 5 == 0 else 10])
            text = rng.choice(TRICKY) if size == 0 else " ".join(rng.choices(words, k=size))
            rows.append((conv, turn, role, text, "clash"))
    return rows


@pytest.mark.parametrize("budget, history", [(200, 60), (2048, 512), (64, 0)])
def test_windows_read_back(spark, budget, history):
    rows = made_up(random.Random(budget), 60)
    mixed = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), TURNS)
    table = chat.format_conversations(mixed, UNITS, budget, history)
    found = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(table).collect()}
    for conv in range(60):
        assert found[conv] == digests([(r[2], r[3]) for r in rows if r[0] == conv])
    for w in table.collect():
        assert w.n_tokens <= budget
        assert all(w.new_from <= a < b <= len(w.text) for a, b in zip(w.target_from, w.target_to))


def test_history_and_system_turn_are_repeated_but_not_learned(spark):
    turns = [("system", "Be brief.")] + [(r, f"{r} {i} " + "word " * 20) for i in range(12) for r in ("user", "assistant")]
    table = spark.createDataFrame([(1, i, r, t, "") for i, (r, t) in enumerate(turns)], TURNS)
    first, *rest = chat.format_conversations(table, UNITS, budget=150, history=40).orderBy("window").collect()
    assert first.new_from == 0 and rest
    for w in rest:
        front = w.text[:w.new_from]
        assert front.startswith("<s>system\nBe brief.</s><s>") and front.count("</s>") == 2
    text = "".join(w.text[w.new_from:] for w in [first, *rest])
    assert text == "".join(f"<s>{r}\n{t}</s>" for r, t in turns)


def test_odd_and_empty_tables(spark, sf_odd):
    table = spark.read.parquet(f"{sf_odd}/conversations.parquet")
    found = chat.read_back(chat.format_conversations(table, UNITS)).selectExpr("sum(n_turns)", "count(*)").first()
    assert tuple(found) == (table.count(), table.select("conv_id").distinct().count())
    empty = chat.format_conversations(spark.createDataFrame([], TURNS), UNITS)
    assert empty.count() == chat.read_back(empty).count() == 0


@pytest.mark.parametrize("text", [t or "" for t in TRICKY] + ["<" + "\\" * 5 + "/s>" * 2])
def test_escapes(text):
    assert "</s>" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text
    assert chat.role_of(chat.role_line(text).removesuffix("\n")) == text
