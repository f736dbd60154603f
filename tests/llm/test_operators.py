"""Each operator on small rows, against brute force, round trips or held-out accuracy.

The texts are made up for these tests.
"""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellkit.llm import (embedding_dedup, fingerprints, html_text, lattice_lm, mixing, ngram_join,
                          packing, token_counts, token_files, toxicity)
from dwellkit.llm.encoders import encoder, tokenizer_file
from dwellkit.operators.components import components

DOCS = "doc_id bigint, text string, source string, lang string, score string, key string"
WORD, BYTE = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")
UNITS = tokenizer_file("piece_bpe_32k.model")
ODD = [None, "", "  \n\t ", "one", "It's 42 ½ ΣΑΣ İx éa <|endoftext|> 中文 'Re\x1f", "same text", "same text",
       "x" * 5000, "a b " * 4000]


def docs_of(spark, texts):
    rows = [(i, t, None if i % 3 else "web", None if i % 4 else "en", "clash", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentences(n, seed=1):
    rng = random.Random(seed)
    words = ["".join(p) for p in itertools.product("bdklm", "aeo", "nrst", "iu")]
    return [" ".join(rng.choices(words, k=rng.randint(3, 60))) for _ in range(n)]


def collect(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_ids_equal_the_library(path):
    e, rng = encoder(path), random.Random(4)
    letters = list("ab '.19AB \n") + ["é", "é", "Σ", "İ", "🙂", "한", "\x85", "Ᲊ", "don't"]
    for text in [t or "" for t in ODD] + ["".join(rng.choices(letters, k=12)) for _ in range(500)]:
        assert e.ids(text).tolist() == e.library.encode(text, add_special_tokens=False).ids


def test_prefix_counts(spark):
    texts = ODD + ["unbreakable" * 8 + " don't, 'Ve stop", "Ab" * 60]
    rows = collect(token_counts.count_prefixes(docs_of(spark, texts), WORD))
    library = encoder(WORD).library

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    for i, text in enumerate(t or "" for t in texts):
        assert (rows[i].n_tokens, rows[i].n_bytes) == (count(text), len(text.encode()))
        if len(text) < 200:
            steps = np.cumsum(np.frombuffer(rows[i].steps, np.int8), dtype=int)
            assert steps.tolist() == [count(text[:k]) for k in range(1, len(text) + 1)]
    table = token_counts.count_prefixes(docs_of(spark, ["one two three four"]), WORD)
    row = table.select(token_counts.tokens_at(F.col("steps"), 7).alias("n"),
                       token_counts.chars_within(F.col("steps"), 2).alias("k")).first()
    assert (row.n, row.k) == (2, len("one two "))


def test_prefix_counts_of_odd_characters():
    table, library, rng = token_counts.PrefixCounts(WORD), encoder(WORD).library, random.Random(5)
    # Made-up texts: decomposed letters, capitals that lower to two characters, special tokens.
    parts = [*"ab's.-19AB \n", "e\u0301", "\u0301", "İ", "<|endoftext|>", "<|endof", "\u1112\u1161\u11ab",
             "Σ", "中", "'ve", "=\u0338"]
    for text in ("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(600)):
        steps = np.cumsum(np.frombuffer(table.steps(text), np.int8), dtype=int)
        assert steps.tolist() == [len(library.encode(text[:i], add_special_tokens=False).ids)
                                  for i in range(1, len(text) + 1)], ascii(text)


@pytest.mark.parametrize("odd", ["<|endoftext|>", "İ"])
def test_prefix_counts_of_long_odd_texts_take_few_encodings(monkeypatch, odd):
    table, text = token_counts.PrefixCounts(WORD), "ab" * 25_000 + odd + "cd" * 25_000
    monkeypatch.setattr(table, "direct", None)  # would encode each prefix anew
    count = int(np.frombuffer(table.steps(text), np.int8).sum(dtype=int))
    assert count == len(encoder(WORD).library.encode(text, add_special_tokens=False).ids)


def test_prefix_counts_with_a_full_memory(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    table, library = token_counts.PrefixCounts(WORD), encoder(WORD).library
    for text in ["one two, three four five", "one six, two-three seven", "two eight.three nine one"] * 2:
        steps = np.cumsum(np.frombuffer(table.steps(text), np.int8), dtype=int)
        assert steps.tolist() == [len(library.encode(text[:k], add_special_tokens=False).ids)
                                  for k in range(1, len(text) + 1)]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, tmp_path, encoding):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs_of(spark, ODD), path, WORD, 2, encoding)
    tokens = token_files.read_token_files(spark, path)
    rows, sums, start = collect(tokens), collect(token_files.with_id_checksums(tokens)), 0
    for i, text in enumerate(ODD):
        ids = [*encoder(WORD).ids(text or "").tolist(), 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids) == (start, len(ids), ids)
        assert sums[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing_keeps_every_id_and_the_limits(spark):
    texts = ODD + sentences(200)
    rows = packing.pack_documents(docs_of(spark, texts), BYTE, 1, tokens=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == [*encoder(BYTE).ids(text or "").tolist(), 1]
    for pieces in by_sequence.values():
        ends = np.cumsum([p.length for p in sorted(pieces, key=lambda r: r.offset)])
        assert sorted(p.offset for p in pieces) == [0, *ends[:-1]]
        assert ends[-1] == 256 or ends[-1] & (ends[-1] - 1) == 0


def test_packing_of_examples_obeys_all_limits():
    rng = random.Random(2)
    examples = [(i, np.arange(n := rng.randint(1, 90)), rng.randint(0, n)) for i in range(400)]
    loss = {i: len(ids) - start for i, ids, start in examples}
    bins = {}
    for key, start, ids, total, sequence, _ in packing.pack_stream(examples, 100, 4, 60, False, 64):
        assert (start, len(ids)) == (0, total)
        bins.setdefault(sequence, []).append((key, total))
    assert sorted(k for b in bins.values() for k, _ in b) == list(range(400))
    for b in bins.values():
        assert len(b) == 1 or (sum(n for _, n in b) <= 100 and len(b) <= 4
                               and sum(loss[k] for k, _ in b) <= 60)


def test_components(spark):
    links = [(5, 4), (4, 3), (9, 9), (7, 8), (8, 7), (3, 1), (None, 2)] + [(i, i + 1) for i in range(20, 60)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {1: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 7, 9: 9} | {i: 20 for i in range(20, 61)}


def test_jaccard_groups_equal_brute_force(spark):
    rng, texts = random.Random(3), ODD + sentences(40)
    for base in texts[10:30]:
        for _ in range(6):  # near copies on both sides of the threshold
            words = base.split()
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words).upper())
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        k = min(5, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = collect(ngram_join.jaccard_components(docs_of(spark, texts)))
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(len(texts))] == \
        [(len(s), r) for s, r in zip(sets, root)]


def vectors_near_others(n, groups, seed=1):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(groups, 16))
    x = (base[rng.integers(0, groups, n)] + rng.normal(size=(n, 16)) * 0.25).astype("f4")
    x[5] = x[6]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    return x, unit @ unit.T >= 0.95


def components_of(close):
    """The least number reachable from each row, link by link."""
    root = np.arange(len(close))
    while True:
        new = np.where(close, root[None, :], len(close)).min(axis=1)
        if (new == root).all():
            return root.tolist()
        root = new


@pytest.mark.parametrize("list_size, most", [(500, 1000), (20, 1000), (20, 4)])
def test_near_vectors_equal_brute_force(spark, monkeypatch, list_size, most):
    monkeypatch.setattr(embedding_dedup, "LIST_SIZE", list_size)
    monkeypatch.setattr(embedding_dedup, "MOST_COARSE", most)
    x, close = vectors_near_others(300, 12)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(300, None), (301, []), (302, [0.0] * 16), (303, [None] * 16), (304, [float("nan")] * 16)]
    found = collect(embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), exact=True), "vec_id")
    assert [found[i].n_links for i in range(305)] == [*(close.sum(1) - 1), 0, 0, 0, 0, 0]
    assert [found[i].component_id for i in range(305)] == [*components_of(close), *range(300, 305)]
    assert all(found[i].kept == (found[i].component_id == i) for i in found)


@pytest.mark.parametrize("list_size, most", [(20, 1000), (20, 10)])
def test_recall_of_few_probes(spark, monkeypatch, list_size, most):
    monkeypatch.setattr(embedding_dedup, "LIST_SIZE", list_size)
    monkeypatch.setattr(embedding_dedup, "MOST_COARSE", most)
    x, close = vectors_near_others(1500, 200)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = collect(embedding_dedup.near_duplicates(table), "vec_id")
    links = close.sum(1) - 1
    assert all(found[i].n_links <= links[i] for i in range(1500))
    assert sum(found[i].n_links for i in range(1500)) >= 0.9 * links.sum()


def test_toxicity_on_held_out_documents(spark):
    rng, rows, labels = random.Random(5), [], []
    for i, text in enumerate(sentences(1600)):
        toxic = i % 5 == 0
        rows.append(f"{text} {rng.choice(['grumbag', 'snotface'])} {text[:20]}" if toxic else text)
        labels.append((i, int(toxic)))
    docs = docs_of(spark, rows + [None, ""])
    found = toxicity.classify(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [r for r in found if r.held_out and r.doc_id < 1600]
    assert len(found) == 1602 and held
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in held]) > 0.97


def test_fingerprints_follow_edits(spark):
    texts = ODD + sentences(60)
    rows = collect(fingerprints.compare_with_edits(docs_of(spark, texts)))
    assert len(rows) == len(texts) and rows[5].fingerprint == rows[6].fingerprint and rows[5].near_next == 1
    long = [r for r in rows.values() if r.doc_id > 8 and r.n_chars > 100]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.95
    import hashlib
    for i, text in enumerate(t or "" for t in texts):
        half, after = len(text) // 2, texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_lattice_sums_all_segmentations():
    units = lattice_lm.units_of(UNITS)
    weights = np.log(np.random.default_rng(0).dirichlet(np.ones(units.size)))
    import sentencepiece
    names = sentencepiece.SentencePieceProcessor(model_file=UNITS)

    def total(text):  # every way to cut the text, one by one
        if not text:
            return 1.0
        return sum(np.exp(weights[names.piece_to_id(text[:k])]) * total(text[k:])
                   for k in range(1, len(text) + 1) if names.piece_to_id(text[:k]) != names.unk_id())
    words = ["thing", "other"]
    columns = np.append(weights, -np.inf)[:, None]
    assert np.allclose(lattice_lm.lattice(units, columns, words)[:, 0],
                       [np.log(total("▁" + w)) for w in words])


def test_document_likelihoods(spark):
    rows = collect(lattice_lm.score_documents(docs_of(spark, ODD + ["One one"]), UNITS, F.col("doc_id") == 9))
    assert len(rows) == 10 and rows[9].held_out and rows[9].n_tokens == rows[9].n_known == 3
    words = [w for t in ODD for w in (t or "").encode().lower().split()]
    n, v = len(words) + 9, len(set(words)) + 1
    want = 2 * np.log10((words.count(b"one") + 1) / (n + v + 1)) + np.log10(10 / (n + v + 1))
    assert rows[9].train_tokens == n and rows[9].base_score == pytest.approx(want)
    assert all(r.score < 0 for r in rows.values())


def test_held_out_texts_are_likelier_than_under_the_word_model(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = lattice_lm.score_documents(docs, UNITS, toxicity.held_out(folds=7)).where("held_out")
    score, base = rows.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > base


def test_mixing_meets_marginals(spark):
    tokens = np.array([500.0, 100, 50, 350])
    places = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    weights = mixing.rake(tokens, places, [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
    mass = tokens * weights / (tokens * weights).sum()
    assert np.allclose([np.bincount(p, mass)[0] for p in places], [0.5, 0.3], atol=1e-5)
    rows = mixing.mix(docs_of(spark, ODD + sentences(300)), keep=0.6).collect()
    kept = sum(r.n_tokens for r in rows if r.selected) / sum(r.n_tokens for r in rows)
    assert len(rows) == 309 and 0.2 < kept < 1 and all(0 <= r.probability <= 1 for r in rows)


@pytest.mark.parametrize("most_values", [1000, 1])
def test_samples_meet_their_targets(spark, monkeypatch, most_values):
    monkeypatch.setattr(mixing, "MOST_VALUES", most_values)
    rows = [(i, t, "small" if i % 10 == 0 else "large", "en") for i, t in enumerate(sentences(4000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    targets = {"source": {"small": 0.5, "large": 0.5}, "topic": {"0": 1.0}}
    taken = mixing.sample(docs, targets=targets, topics=1, keep=0.8).collect()
    words = {s: sum(len(r.text.split()) for r in taken if r.source == s) for s in ("small", "large")}
    total = sum(len(r[1].split()) for r in rows)
    assert words["small"] / sum(words.values()) == pytest.approx(0.5, abs=0.03)
    assert sum(words.values()) / total == pytest.approx(0.8, abs=0.04)


def test_samples_keep_columns_named_like_the_results(spark):
    docs = docs_of(spark, sentences(50)).selectExpr("*", "-doc_id AS n_tokens", "'mine' AS topic", "text AS copies")
    taken = mixing.sample(docs)
    rows = taken.collect()
    assert taken.columns == docs.columns and rows
    assert all((r.n_tokens, r.topic, r.copies) == (-r.doc_id, "mine", r.text) for r in rows)


def test_topics_when_one_text_fills_most_rows(spark):
    themes = [[f"{theme}{i}" for i in range(20)] for theme in ("sea", "law", "art", "tax")]
    rng = random.Random(6)
    texts = [" ".join(rng.choices(themes[i % 4], k=60)) for i in range(400)] + ["sea10 sea11 sea12"] * 9000
    found = mixing.mix(docs_of(spark, texts), topics=5).select("topic").distinct()
    assert found.count() == 5  # equal starting centres would leave some topics empty


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<a href=/>", "", "</head><body>"])
def test_text_after_an_open_head(start):
    page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>\n{start}Some text"
    assert [text for text, _, _ in html_text.Blocks(page).found] == ["Some text"]


@pytest.fixture(scope="module")
def page_field(spark):
    texts = [t + "." for t in sentences(80)]
    pages = [(i, f"<article><p>{t}</article>") for i, t in enumerate(texts)]
    return html_text.train(spark.createDataFrame(pages, "page_id long, html string"))


@pytest.mark.parametrize("layout", [
    '<html class="menu"><body class="has-sidebar header-fixed footer"><nav><a href=/>home</a></nav>'
    '<article class="post">{}</article><footer>© us</footer>',
    '<body><nav><ul><li><a href=/>home</a></ul></nav><article><p>See <a href="/x">this.</p>{}</article>',
    '<body><div class="nav menu"><a href=/>home</a></div><div class="x1"><div class="x2">{}</div></div>'])
@pytest.mark.parametrize("paragraph", ["<p>{}</p>", '<div class="x3">{}</div>', "<p>{}"])
def test_articles_in_common_layouts(page_field, layout, paragraph):
    """The pages are made up."""
    texts = [t + "." for t in sentences(12, seed=9) if len(t) > 80]
    blocks = html_text.Blocks(layout.format("".join(paragraph.format(t) for t in texts))).found
    kept = [b[0] for b, label in zip(blocks, page_field.decode(blocks)) if label]
    assert [t for t in kept if t != "See this."] == texts


def test_blocks_are_not_cut_by_buttons_and_pictures():
    page = "<p>One <button>no</button>two <svg><g><text>no</text></g></svg>three<script>no</script> four</p><p>five"
    assert [b[0] for b in html_text.Blocks(page).found] == ["One two three four", "five"]


def test_decoding_equals_the_best_of_all_label_chains(page_field):
    blocks = html_text.Blocks("<nav><a>menu</a></nav><p>A text.</p><div>b</div><p>Some more of it.</p><footer>© c</footer>").found
    scores, moves = page_field.scores(blocks), page_field.moves

    def value(labels):
        return sum(s for s, x in zip(scores, labels) if x) + sum(moves[a][b] for a, b in zip(labels, labels[1:]))
    assert page_field.decode(blocks) == list(max(itertools.product((0, 1), repeat=len(blocks)), key=value))


def test_page_text(spark):
    texts = [t + "." for t in sentences(80)]
    held, wrong, total = html_text.labelled_pages(texts, 60, seed=8), 0, 0
    pages = [(i, "u", f"<nav><a>menu</a></nav><article><h1>T &amp; t</h1><p>{t}\n x</article><footer>© y</footer>")
             for i, t in enumerate(texts)] + [(80, None, None), (81, "u", ""), (82, "u", "<p")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    field = html_text.train(df)
    for blocks, labels in held:
        wrong += sum(a != b for a, b in zip(field.decode(blocks), labels))
        total += len(labels)
    assert wrong < 0.03 * total
    found = collect(html_text.extract_text(df, field), "page_id")
    assert all(found[i].text == f"T & t\n\n{t} x" for i, t in enumerate(texts))
    assert [found[i].text for i in (80, 81)] == ["", ""]


def test_empty_tables(spark):
    docs, labels = docs_of(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for df in (toxicity.classify(docs, labels), mixing.mix(docs), ngram_join.jaccard_components(docs),
               embedding_dedup.near_duplicates(vectors), packing.pack_documents(docs, BYTE, 1),
               html_text.extract_text(pages), token_counts.count_prefixes(docs, WORD),
               fingerprints.compare_with_edits(docs),
               lattice_lm.score_documents(docs, UNITS, toxicity.held_out())):
        assert df.count() == 0


def test_files_of_an_empty_table(spark, tmp_path):
    token_files.write_token_files(docs_of(spark, []), os.fspath(tmp_path / "ids"), WORD, 2)
    assert token_files.read_token_files(spark, os.fspath(tmp_path / "ids")).count() == 0
