"""Numeric expressions: minute rounding, two-decimal rounding, guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000

# Decimal text accepted as a number: optional sign, digits with an optional
# fraction or a fraction alone, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Cells that a CSV reader treats as missing, compared after trimming.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]


def minutes_2dp(ms: Column) -> Column:
    """Milliseconds to minutes, rounded half up to two decimals in doubles.

    ``floor(ms / 60000 * 100 + 0.5) / 100``: 60300 ms gives 1.0, 150000 gives
    2.5.  Spark's ``round`` would give 1.01 for 60300 ms.
    """
    return F.floor(ms.cast("double") / F.lit(float(MS_PER_MINUTE)) * F.lit(100.0)
                   + F.lit(0.5)) / F.lit(100.0)


def round_half_up_2(x: Column) -> Column:
    """Round a double half up to two decimals on its exact binary value.

    A double is exactly halfway between two hundredths only when ``8 x`` is
    an odd integer; there ``round`` (half up on the shortest decimal text) is
    right.  Elsewhere ``format_number`` rounds the exact binary value, so
    41/40 (stored just below 1.025) gives 1.02.
    """
    tie = F.abs(x * F.lit(8.0)) % F.lit(2.0) == F.lit(1.0)
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(tie, F.round(x, 2)) \
        .otherwise(F.regexp_replace(F.call_function("format_number", x, F.lit("0.00")), ",", "").cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double (null ``num`` is 0), or 0 when ``den`` is null or not positive."""
    return F.when(den > 0, F.coalesce(num.cast("double"), F.lit(0.0)) / den.cast("double")) \
        .otherwise(F.lit(0.0))


def strip_ws(text: Column) -> Column:
    """Trim leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_decimal(text: Column) -> Column:
    """Text to double: null when missing or not a plain decimal number.

    The regex guard matters: ``try_cast('1d' as double)`` is 1.0 in Spark.
    """
    t = strip_ws(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_missing_text(text: Column) -> Column:
    """True for null cells and the usual missing-value tokens."""
    return text.isNull() | strip_ws(text).isin(MISSING_TOKENS)
