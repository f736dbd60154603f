"""The filter audit against a document-by-document statement, and its bit counts against plain sums."""

import random

import duckdb
import numpy as np
import pytest

from dwellkit.llm import filter_audit
from tests.oracle import rows_of

DOCS = "doc_id long, text string, lang string, quality string, part string"
LABELS = "doc_id long, quality int, toxic int"


def stated(docs, labels):
    """What the SQL statement gives for the same rows."""
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("labels", labels.toPandas())
    return con.execute(filter_audit.FILTER_AUDIT_SQL).df()


def equal(found, want):
    columns = list(want.columns)
    assert sorted(found.columns) == sorted(columns)
    assert rows_of(found.toPandas(), columns) == rows_of(want, columns)


def test_audit_of_odd_rows(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "a", "é" * 50, "A$B", "x y \x0b z"]
    for _ in range(300):
        words = rng.choices([f"w{i}" for i in range(rng.choice([20, 400]))], k=rng.randint(80, 130))
        texts.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words) + rng.choice(["", "|"]))
    texts += rng.choices(texts, k=200) + [texts[-1]] * 300  # copies, many of one text
    rows = [(i, t, rng.choice([None, "", "en", "de"]), "clash", "clash") for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)]
    docs, marks = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)
    found = filter_audit.audit(docs, marks)
    equal(found, stated(docs, marks))
    assert found.count() == 3 * 120 * 5


def test_audit_of_whole_tables(spark, sf001, sf_odd):
    for folder in (sf001, sf_odd):
        docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
        equal(filter_audit.audit(docs, labels), stated(docs, labels))


def test_repeated_and_unnamed_rows(spark):
    docs = spark.createDataFrame([(1, "one", "en", "", ""), (1, "one", "en", "", ""), (None, "one", "en", "", ""),
                                  (None, "two", "en", "", ""), (None, "two", "en", "", "")], DOCS)
    labels = spark.createDataFrame([(1, 0, 0), (1, 1, 0)], LABELS)
    rows = filter_audit.audit(docs, labels).where("filter_order = 'EABCD'").orderBy("step").collect()
    assert (rows[0].kept, rows[0].removed, rows[1].good_lost) == (4, 1, 2)


def test_audit_of_empty_tables_and_wrong_names(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.audit(docs, labels).count() == 0
    with pytest.raises(ValueError, match="one-letter"):
        filter_audit.audit(docs, labels, copies="A")


def test_bit_counts_equal_plain_sums():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 1000, 12345):
        words = rng.integers(0, 1 << 32, n, np.uint32)
        assert filter_audit.bit_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]
