"""Feature layout of the forests: numeric inputs and one-hot categories.

A :class:`FeatureLayout` is fitted once and then frozen: the category levels
(sorted in binary text order, the first one dropped as the baseline) and the
scaling statistics (mean and population standard deviation, a zero
deviation replaced by 1).  The saved pipeline holds the constants in a SQL
projection and the levels in a lookup from level to place in the feature
vector, so scoring later applies exactly the same ones: an unseen or null level
sets no indicator, and scores do not depend on the other rows in a batch.

Only the levels and six pairs of statistics reach the Spark driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def numeric_input(name: str):
    """A model input as a double; booleans become 1/0."""
    return F.col(name).cast("double")


@dataclass
class FeatureLayout:
    """Frozen feature layout: numerics (optionally standardised), then indicators."""

    numeric: list[str]
    categorical: dict[str, list[str]] = field(default_factory=dict)
    stats: dict[str, tuple[float, float]] | None = None

    def encoded(self) -> list[str]:
        """The categories that have indicators: those with more levels than the baseline."""
        return [c for c, levels in self.categorical.items() if len(levels) > 1]

    def indicator_names(self) -> list[str]:
        return [f"{c}_{lvl}" for c, levels in self.categorical.items() for lvl in levels[1:]]

    def names(self) -> list[str]:
        """Feature names in model order: numerics, then ``column_level`` indicators."""
        return list(self.numeric) + self.indicator_names()

    def slots(self) -> list[str]:
        """Internal column names of the numeric features."""
        return [f"_f{i}" for i in range(len(self.numeric))]

    def numeric_sql(self, name: str, scaled: bool = True) -> str:
        x = f"CAST({_quote_ident(name)} AS DOUBLE)"
        if scaled and self.stats is not None:
            mean, std = self.stats[name]
            return f"(({x} - {_double(mean)}) / {_double(std)})"
        return x

    def sql(self, scaled: bool = True) -> str:
        """The ``SQLTransformer`` statement adding one column per numeric feature."""
        cols = ", ".join(f"{self.numeric_sql(n, scaled)} AS {s}" for n, s in zip(self.numeric, self.slots()))
        return f"SELECT *{', ' + cols if cols else ''} FROM __THIS__"

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "categorical": self.categorical,
                           "stats": self.stats})

    @staticmethod
    def from_json(text: str) -> "FeatureLayout":
        d = json.loads(text)
        stats = {k: tuple(v) for k, v in d["stats"].items()} if d.get("stats") else None
        return FeatureLayout(d["numeric"], d.get("categorical") or {}, stats)


def category_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-null levels of each column in ascending binary text order."""
    if not columns:
        return {}
    stacked = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("level")) for c in columns))))
    out: dict[str, list[str]] = {c: [] for c in columns}
    for name, level in stacked.where(F.col("level").isNotNull()).distinct().collect():
        out[name].append(level)
    return {c: sorted(levels, key=lambda s: s.encode("utf-8")) for c, levels in out.items()}


def scaling_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation (0 replaced by 1) per column."""
    aggs = []
    for c in columns:
        x = numeric_input(c)
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in columns:
        std = row[f"s_{c}"]
        out[c] = (float(row[f"m_{c}"] or 0.0), float(std) if std else 1.0)
    return out


def fit_layout(df: DataFrame, numeric: list[str], categorical: list[str], scale: bool = True,
               scale_rows: DataFrame | None = None) -> FeatureLayout:
    """Freeze levels from ``df`` and, when ``scale``, statistics from ``scale_rows`` (default ``df``)."""
    levels = category_levels(df, categorical)
    stats = scaling_stats(scale_rows if scale_rows is not None else df, numeric) if scale else None
    return FeatureLayout(list(numeric), levels, stats)


def set_indicators(df: DataFrame, columns: list[str], name: str = "ones") -> DataFrame:
    """Add the names of the indicators that the rows of ``df`` set, whatever the number of levels.

    Only the smallest level of each column, its baseline, has to be known.
    """
    baseline = df.agg(*(F.min(c).alias(c) for c in columns)).first()
    flags = [F.when(F.col(c) != F.lit(baseline[c]), F.concat(F.lit(f"{c}_"), F.col(c))) for c in columns]
    return df.withColumn(name, F.array_compact(F.array(*flags)))


def one_hot_ones(df: DataFrame, layout: FeatureLayout, name: str = "ones") -> DataFrame:
    """Add an array with the names of the indicators equal to 1, in layout order."""
    flags = [F.when(F.col(c).eqNullSafe(F.lit(lvl)), F.lit(f"{c}_{lvl}"))
             for c, levels in layout.categorical.items() for lvl in levels[1:]]
    return df.withColumn(name, F.array_compact(F.array(*flags)) if flags
                         else F.array().cast("array<string>"))


def standardize(df: DataFrame, layout: FeatureLayout, prefix: str = "z_") -> DataFrame:
    """Add ``z_<col>`` = (value - mean) / deviation for each numeric input."""
    if layout.stats is None:
        raise ValueError("layout has no scaling statistics")
    return df.select("*", *[F.expr(layout.numeric_sql(c)).alias(prefix + c) for c in layout.numeric])


def feature_array(df: DataFrame, layout: FeatureLayout, scaled: bool = False,
                  name: str = "features") -> DataFrame:
    """Add the feature vector as ``array<double>`` in layout order (raw numerics by default)."""
    numbers = F.array(*[F.expr(layout.numeric_sql(n, scaled)) for n in layout.numeric]).cast("array<double>")

    def indicators(c: str, levels: list[str]):
        return F.transform(F.lit(levels), lambda level: F.col(c).eqNullSafe(level).cast("double"))

    flags = [indicators(c, levels[1:]) for c, levels in layout.categorical.items() if len(levels) > 1]
    return df.withColumn(name, F.concat(numbers, *flags))
