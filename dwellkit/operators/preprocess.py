"""Feature cleaning and scaling as a fitted, saveable model of column expressions.

Order of steps: coerce (validation), fill the usage and session columns
with their median, fill and round the search count, clip the ratios, swap
session max and mean where the max is smaller, switch the tab count off,
then z-score nine features with population deviation (scale 1 for a
constant column).  ``fit`` computes medians, means and deviations with one
aggregate each; only those few numbers reach the driver, and ``save``
keeps them, never rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.operators.validation import FEATURES, RATIO_FEATURES

MEDIAN_FEATURES = ["total_usage_daily", "total_usage_weekly", "session_length_max",
                   "session_length_mean"]
INTEGER_FEATURE = "search_freq"
DISABLED_FEATURE = "avg_tab_cnt"
SCALED_FEATURES = [c for c in FEATURES if c != DISABLED_FEATURE]


def require_features(df: DataFrame, features=FEATURES) -> None:
    """Raise when a model feature column is absent."""
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")


#: Most values of a column that are sorted in one place; larger columns are narrowed down first.
HELD_VALUES = 100_000


def exact_medians(df: DataFrame, cols) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count); null without values.

    A sketch brackets each middle value, counting tells which bracket holds
    its rank, and this repeats until a bracket is one value or holds few.  No
    task holds more of a column than that, whatever its size.
    """
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    middles = [_Rank(c, rank, counts[c]) for c in cols if counts[c]
               for rank in sorted({(counts[c] + 1) // 2, counts[c] // 2 + 1})]
    while wide := [m for m in middles if m.value is None and m.size > HELD_VALUES]:
        pivots = df.agg(*[m.pivots().alias(f"{i}") for i, m in enumerate(wide)]).first()
        found = df.agg(*[m.places(pivots[i]).alias(f"{i}") for i, m in enumerate(wide)]).first()
        for i, m in enumerate(wide):
            m.narrow(pivots[i], found[i])
    if few := [m for m in middles if m.value is None]:
        values = df.agg(*[m.pick().alias(f"{i}") for i, m in enumerate(few)]).first()
        for m, value in zip(few, values):
            m.value = value
    own = {c: [m.value for m in middles if m.column == c] for c in cols}
    return {c: (v[0] + v[-1]) / 2 if v else None for c, v in own.items()}


class _Rank:
    """The value of one rank in a column, known to lie between two bounds that close in on it."""

    def __init__(self, column: str, rank: int, size: int):
        self.column, self.rank, self.size = column, rank, size
        self.inside, self.value = F.col(column).isNotNull(), None

    def _held(self) -> Column:
        return F.when(self.inside, F.col(self.column))

    def pivots(self) -> Column:
        """Three values near the rank, rising."""
        at = (self.rank - 0.5) / self.size
        return F.percentile_approx(self._held(), [max(at - 1e-3, 0.0), at, min(at + 1e-3, 1.0)], 10_000)

    def _ranges(self, pivots: list[float]) -> list[Column]:
        low, middle, high = pivots
        c = F.col(self.column)
        return [c < low, (c >= low) & (c < middle), c == middle, (c > middle) & (c <= high), c > high]

    def places(self, pivots: list[float]) -> Column:
        """How many values lie below, between, at and above the pivots."""
        return F.array(*[F.count_if(self.inside & r) for r in self._ranges(pivots)])

    def narrow(self, pivots: list[float], counts: list[int]) -> None:
        """Keep the range that holds the rank; each time at least the middle pivot goes."""
        for place, (kept, count) in enumerate(zip(self._ranges(pivots), counts)):
            if self.rank <= count:
                self.inside, self.size = self.inside & kept, count
                self.value = pivots[1] if place == 2 else None
                return
            self.rank -= count

    def pick(self) -> Column:
        return F.get(F.sort_array(F.collect_list(self._held())), F.lit(self.rank - 1))


def approx_medians(df: DataFrame, cols, relative_error: float = 0.01) -> DataFrame:
    """``column, n, fill``: a value within ``relative_error * n`` ranks of the median.

    Uses the bounded-memory quantile sketch, for continuous values at scale.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"),
                 F.percentile_approx(c, 0.5, accuracy).alias(f"{c}__fill")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__fill").cast("double").alias("fill")) for c in cols])))


#: The first whole number beyond a 64-bit integer.
LONG_END = float(2**63)


def fill_medians(df: DataFrame, medians: dict) -> DataFrame:
    """Null cells take their column's median; an all-null column stays null."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(medians.get(c)).cast("double"))
                           for c in MEDIAN_FEATURES if c in df.columns})


def fill_round_integer(df: DataFrame, median: float | None, col: str = INTEGER_FEATURE) -> DataFrame:
    """Fill with the median, then round every value half to even into a whole number.

    Values beyond a 64-bit integer take its nearest end.
    """
    filled = F.bround(F.coalesce(F.col(col), F.lit(median).cast("double")), 0)
    inside = F.when(F.abs(filled) < LONG_END, filled).cast("long")
    end = F.when(filled >= LONG_END, F.lit(2**63 - 1)).when(filled <= -LONG_END, F.lit(-2**63))
    return df.withColumn(col, F.coalesce(inside, end))


def clip_ratios(df: DataFrame, cols=RATIO_FEATURES) -> DataFrame:
    """Null becomes 0, then values are clamped to [0, 1]."""
    return df.withColumns({c: F.least(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)),
                                      F.lit(1.0)) for c in cols})


def repair_session_order(df: DataFrame) -> DataFrame:
    """Swap max and mean session length where both are set and max < mean."""
    mx, mean = F.col("session_length_max"), F.col("session_length_mean")
    swap = F.coalesce(mx < mean, F.lit(False))
    return df.withColumns({"session_length_max": F.when(swap, mean).otherwise(mx),
                           "session_length_mean": F.when(swap, mx).otherwise(mean)})


def select_features(df: DataFrame, keep=("user_id", "period_start")) -> DataFrame:
    """The ten model inputs in training order, with the tab count forced to 0."""
    require_features(df)
    cols = [F.lit(0.0).alias(c) if c == DISABLED_FEATURE else F.col(c).cast("double").alias(c)
            for c in FEATURES]
    return df.select(*[k for k in keep if k in df.columns], *cols)


def clean(df: DataFrame, medians: dict, keep=("user_id", "period_start")) -> DataFrame:
    """All cleaning steps with the given medians (``search_freq`` key included)."""
    require_features(df)
    out = fill_medians(df, medians)
    out = fill_round_integer(out, medians.get(INTEGER_FEATURE))
    out = clip_ratios(out)
    out = repair_session_order(out)
    return select_features(out, keep)


def batch_medians(df: DataFrame) -> dict:
    """Medians of the fill columns over the rows at hand."""
    return exact_medians(df, MEDIAN_FEATURES + [INTEGER_FEATURE])


@dataclass
class Preprocessor:
    """Fitted cleaning medians and z-score statistics."""
    medians: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    scales: dict = field(default_factory=dict)

    def scale(self, cleaned: DataFrame) -> DataFrame:
        """Apply the stored means and scales; the tab count stays 0."""
        exprs = {c: (F.col(c) - F.lit(self.means[c])) / F.lit(self.scales[c])
                 for c in SCALED_FEATURES if self.means.get(c) is not None}
        exprs.update({c: F.lit(None).cast("double") for c in SCALED_FEATURES
                      if self.means.get(c) is None})
        return cleaned.withColumns(exprs)

    def transform(self, coerced: DataFrame, medians: str = "batch",
                  keep=("user_id", "period_start")) -> DataFrame:
        """Clean and scale new rows.

        ``medians="batch"`` fills nulls with medians of the rows being
        transformed (a row's result then depends on its batch);
        ``"fitted"`` uses the medians stored at fit time, as streams need.
        """
        if not self.means:
            raise RuntimeError("the preprocessor is not fitted")
        meds = batch_medians(coerced) if medians == "batch" else self.medians
        return self.scale(clean(coerced, meds, keep))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Preprocessor":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as a one-row JSON dataset."""
        spark.createDataFrame([(self.to_json(),)], "stats string").coalesce(1) \
            .write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        row = spark.read.json(path).first()
        if row is None:
            raise RuntimeError(f"no fitted preprocessor at {path}")
        return cls.from_json(row["stats"])


def fit_preprocessor(coerced: DataFrame) -> tuple[Preprocessor, DataFrame]:
    """Fit medians, means and population deviations; return the model and the scaled rows."""
    medians = batch_medians(coerced)
    cleaned = clean(coerced, medians, keep=[c for c in coerced.columns if c not in FEATURES])
    stats = cleaned.agg(*[F.avg(c).alias(f"{c}__mean") for c in SCALED_FEATURES],
                        *[F.stddev_pop(c).alias(f"{c}__std") for c in SCALED_FEATURES]).first()
    means = {c: stats[f"{c}__mean"] for c in SCALED_FEATURES}
    scales = {}
    for c in SCALED_FEATURES:
        sd = stats[f"{c}__std"]
        scales[c] = 1.0 if sd is None or sd == 0 else sd
    model = Preprocessor(medians=medians, means=means, scales=scales)
    return model, model.scale(cleaned)


def z_column(c: str, mean: float, scale: float) -> Column:
    return (F.col(c) - F.lit(mean)) / F.lit(scale)
