"""Row positions that don't depend on how files are split, and exact medians of large columns."""

import random
import statistics

import pytest

from dwellkit.operators import preprocess as PP
from dwellkit.operators import validation as V


@pytest.fixture
def layouts(spark, sf001, tmp_path):
    """The feature sheet as one file and as several of different sizes, with the same rows in order."""
    rows = spark.read.parquet(f"{sf001}/feature_sheet.parquet").coalesce(1)
    one, many = tmp_path / "one", tmp_path / "many"
    rows.write.parquet(str(one / "feature_sheet.parquet"))
    held, start = rows.toPandas(), 0
    for i, size in enumerate([40, 7, 500, len(held)]):
        part = spark.createDataFrame(held[start:start + size], rows.schema).coalesce(1)
        part.write.parquet(str(many / f"feature_sheet.parquet/part={i}"))
        start += size
    return str(one), str(many)


@pytest.mark.parametrize("held", [1, 3, 100_000])
def test_medians_equal_the_sorted_answer(spark, monkeypatch, held):
    monkeypatch.setattr(PP, "HELD_VALUES", held)
    rng = random.Random(held)
    columns = [[rng.gauss(0, 1e6) for _ in range(2001)], [rng.gauss(5, 1) for _ in range(2000)],
               [rng.choice([1.0, 2.0]) for _ in range(1999)], [1.0] * 1000 + [2.0] * 1000,
               [7.0] * 1500 + [rng.random() for _ in range(10)], [4.0], [3.0, 4.0], []]
    rows = [tuple(c[i] if i < len(c) else None for c in columns) for i in range(2001)]
    table = spark.createDataFrame(rows, ", ".join(f"c{i} double" for i in range(len(columns))))
    found = PP.exact_medians(table, table.columns)
    assert list(found.values()) == [statistics.median(c) if c else None for c in columns]


def test_sheets_without_files_have_positions(spark):
    rows = spark.createDataFrame([("b", "1"), ("a", "2")], "user_id string, search_freq string")
    assert [r.user_id for r in V.coerce(rows).orderBy("row_pos").collect()] == ["b", "a"]
