"""Cleaning: zeros as missing, and missing-value fills learned from data.

:class:`MissingFiller` learns one fill value per column with one of five
strategies and :class:`MissingFillerModel` applies it in one projection.
Numeric columns are cast to double before filling, so a fractional fill is
never truncated, and NaN counts as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions import as_value, col, column_types, is_numeric, is_string, resolve_columns
from tabwise.operators.profile import column_modes
from tabwise.operators.quantiles import DEFAULT_EXACT_LIMIT, exact_quantiles
from tabwise.operators.stateful import StatEstimator, StatModel, param

STRATEGIES = ("mean", "median", "min_mean_median", "max_mean_median", "mode")


def zeros_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Treat 0 (and -0.0) and NaN as missing in numeric ``cols``, which become
    double whether or not they held zeros."""
    types = column_types(df)
    chosen = resolve_columns(df, cols)
    for c in chosen:
        if not is_numeric(types[c]):
            raise ValueError(f"column {c!r} is not numeric")
    wanted = set(chosen)
    out = []
    for c in df.columns:
        if c in wanted:
            v = as_value(c, types[c])
            out.append(F.when(v != F.lit(0.0), v).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def fit_fill_values(df: DataFrame, cols: Sequence[str], strategy: str, *,
                    exact_limit: int = DEFAULT_EXACT_LIMIT) -> dict:
    """The fill value of each column under ``strategy``; ``None`` when the
    column has no values."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown fill strategy: {strategy!r}")
    types = column_types(df)
    chosen = resolve_columns(df, cols)
    if strategy == "mode":
        for c in chosen:
            if not is_string(types[c]):
                raise ValueError(f"mode fill needs a string column, got {c!r}")
        return column_modes(df, chosen) if chosen else {}
    for c in chosen:
        if not is_numeric(types[c]):
            raise ValueError(f"{strategy} fill needs a numeric column, got {c!r}")
    exprs = {c: as_value(c, types[c]) for c in chosen}
    if not exprs:
        return {}
    row = df.agg(*[F.avg(e).alias(f"m{i}") for i, e in enumerate(exprs.values())],
                 *[F.count(e).alias(f"n{i}") for i, e in enumerate(exprs.values())]).first()
    means = {c: row[f"m{i}"] for i, c in enumerate(chosen)}
    if strategy == "mean":
        return means
    counts = {c: int(row[f"n{i}"]) for i, c in enumerate(chosen)}
    medians = {c: v[0] for c, v in exact_quantiles(df, exprs, [0.5], counts=counts,
                                                    exact_limit=exact_limit).items()}
    if strategy == "median":
        return medians
    pick = min if strategy == "min_mean_median" else max
    return {c: None if means[c] is None else pick(means[c], medians[c]) for c in chosen}


class MissingFiller(StatEstimator):
    """Learns fill values for missing cells.

    Strategies: ``mean``, ``median`` (exact), ``min_mean_median``,
    ``max_mean_median`` for numeric columns and ``mode`` (most frequent
    value, lowest on ties) for string columns.
    """

    inputCols = param("inputCols", "columns to fill")
    strategy = param("strategy", "fill strategy")
    _defaults = {"strategy": "mean"}

    def __init__(self, inputCols: list[str] | None = None, strategy: str | None = None):
        super().__init__(inputCols=inputCols, strategy=strategy)

    def _fit(self, df: DataFrame) -> "MissingFillerModel":
        fills = fit_fill_values(df, self.get("inputCols"), self.get("strategy"))
        return MissingFillerModel(fills=fills)


class MissingFillerModel(StatModel):
    """Replaces missing cells with learned values, in place.

    Numeric columns come out as double; a column whose fill is ``None`` (no
    values when fitted) keeps its missing cells as NULL.
    """

    fills = param("fills", "column name to fill value")

    def __init__(self, fills: dict | None = None):
        super().__init__(fills=fills)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.get("fills")
        types = column_types(df)
        out = []
        for c in df.columns:
            if c not in fills:
                out.append(col(c))
            elif is_numeric(types[c]):
                v = as_value(c, types[c])
                fill = fills[c]
                out.append((v if fill is None else F.coalesce(v, F.lit(float(fill)))).alias(c))
            else:
                fill = fills[c]
                out.append((col(c) if fill is None else F.coalesce(col(c), F.lit(fill))).alias(c))
        return df.select(*out)


def impute(df: DataFrame, cols: Sequence[str], strategy: str) -> DataFrame:
    """Fit :class:`MissingFiller` on ``df`` and apply it to ``df``."""
    return MissingFiller(inputCols=list(cols), strategy=strategy).fit(df).transform(df)
