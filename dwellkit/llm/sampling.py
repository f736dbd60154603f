"""Small, repeatable choices from tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row


def first_rows(rows: DataFrame, share: Column, order: list[Column | str], n: int) -> list[Row]:
    """The first ``n`` rows by ``order``; all rows if there are fewer.

    ``share`` places each row between 0 and 1, evenly and in the same order.
    Only rows below a bound that a few times ``n`` rows are expected to meet
    leave their tasks; the bound grows until enough are found.
    """
    below = (4 * n + 40) / max(rows.count(), 1)
    while True:
        found = (rows.where(share < below) if below < 1 else rows).orderBy(*order).limit(n).collect()
        if len(found) == n or below >= 1:
            return found
        below *= 8
