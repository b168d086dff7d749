"""Interquartile-range outlier fences, reports and capping.

Fences are ``lo = Q1 - k * IQR`` and ``hi = Q3 + k * IQR`` from linearly
interpolated quartiles. A value is an outlier only when strictly outside the
fences. Reports may first fill missing values with the column mean
(``fill_mean``); fences used for capping never fill.

The quartiles come from :mod:`tabwise.operators.quantiles` (exact, a few
distributed passes) or from ``percentile_approx`` in one pass. Once fences
are known they are literals in a single projection or aggregate: no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.functions import as_value, col, column_types, is_floating, resolve_columns
from tabwise.operators.quantiles import (
    DEFAULT_ACCURACY, DEFAULT_EXACT_LIMIT, approx_quantiles, exact_quantiles,
)
from tabwise.operators.stateful import StatEstimator, StatModel, param

#: Multipliers the reports are usually run with.
STANDARD_MULTIPLIERS = (1.5, 2.0, 2.5, 3.0)

Fences = dict[str, tuple[float | None, float | None, float | None, float | None]]


def check_multiplier(k: float) -> float:
    if not isinstance(k, (int, float)) or not k > 0:
        raise ValueError(f"the fence multiplier must be positive, got {k!r}")
    return float(k)


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    return means_and_rows(df, cols)[0]


def means_and_rows(df: DataFrame, cols: Sequence[str]) -> tuple[dict[str, float | None], int]:
    """Column means over non-missing values and the row count, in one pass."""
    types = column_types(df)
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.avg(as_value(c, types[c])).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}, int(row["_rows"])


def filled_counts(means: dict, rows: int) -> dict[str, int]:
    """Values per mean-filled column: every row, unless the column had none."""
    return {c: (rows if m is not None else 0) for c, m in means.items()}


def _values(df: DataFrame, cols: Sequence[str], fill_means: dict | None) -> dict[str, Column]:
    types = column_types(df)
    out = {}
    for c in cols:
        v = as_value(c, types[c])
        if fill_means is not None and fill_means.get(c) is not None:
            v = F.coalesce(v, F.lit(float(fill_means[c])))
        out[c] = v
    return out


def _fences_from(q: dict, k: float) -> Fences:
    out = {}
    for c, (q1, q3) in q.items():
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def outlier_fences_for(df: DataFrame, cols: Sequence[str], k: float = 3.0, *,
                       fill_means: dict | None = None, counts: dict | None = None,
                       exact_limit: int = DEFAULT_EXACT_LIMIT) -> Fences:
    """Fences ``(q1, q3, lo, hi)`` per column, collected; values filled with
    ``fill_means`` when given. ``counts`` (values per column), when known,
    saves a counting pass."""
    k = check_multiplier(k)
    q = exact_quantiles(df, _values(df, cols, fill_means), [0.25, 0.75], counts=counts,
                        exact_limit=exact_limit)
    return _fences_from(q, k)


def _is_outlier(v: Column, fence) -> Column:
    _, _, lo, hi = fence
    if lo is None:
        return F.lit(False)
    return (v < F.lit(lo)) | (v > F.lit(hi))


def outlier_counts_from_fences(df: DataFrame, cols: Sequence[str], fences: Fences, *,
                               fill_means: dict | None = None) -> dict[str, int]:
    if not cols:
        return {}
    vals = _values(df, cols, fill_means)
    row = df.agg(*[F.count_if(_is_outlier(vals[c], fences[c])).alias(f"o{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: int(row[f"o{i}"]) for i, c in enumerate(cols)}


def _numeric(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    return resolve_columns(df, cols, kinds="numeric")


def _fences_frame(df: DataFrame, fences: Fences) -> DataFrame:
    rows = [(c,) + tuple(None if x is None else float(x) for x in f) for c, f in fences.items()]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, q3 double, lo double, hi double")


def outlier_fences(df: DataFrame, cols: Sequence[str] | None = None, k: float = 3.0, *,
                   fill_mean: bool = False, exact_limit: int = DEFAULT_EXACT_LIMIT) -> DataFrame:
    """``(column_name, q1, q3, lo, hi)`` per numeric column, exact quartiles."""
    chosen = _numeric(df, cols)
    means = column_means(df, chosen) if fill_mean else None
    return _fences_frame(df, outlier_fences_for(df, chosen, k, fill_means=means, exact_limit=exact_limit))


def approx_outlier_fences(df: DataFrame, cols: Sequence[str] | None = None, k: float = 3.0, *,
                          accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Fences from ``percentile_approx`` quartiles: one pass, bounded memory.

    Each quartile is an observed value whose rank is within ``n / accuracy``
    of the target; suited to very large continuous columns.
    """
    k = check_multiplier(k)
    chosen = _numeric(df, cols)
    q = approx_quantiles(df, _values(df, chosen, None), [0.25, 0.75], accuracy=accuracy)
    return _fences_frame(df, _fences_from(q, k))


def outlier_counts(df: DataFrame, cols: Sequence[str] | None = None, k: float = 3.0, *,
                   fill_mean: bool = True, exact_limit: int = DEFAULT_EXACT_LIMIT) -> DataFrame:
    """``(column_name, outlier_count)`` per numeric column, repeats counted."""
    chosen = _numeric(df, cols)
    means, counts = None, None
    if fill_mean:
        means, rows = means_and_rows(df, chosen)
        counts = filled_counts(means, rows)
    fences = outlier_fences_for(df, chosen, k, fill_means=means, counts=counts, exact_limit=exact_limit)
    counts = outlier_counts_from_fences(df, chosen, fences, fill_means=means)
    return df.sparkSession.createDataFrame([(c, counts[c]) for c in chosen],
                                           "column_name string, outlier_count bigint")


def outlier_counts_by_multiplier(df: DataFrame, cols: Sequence[str] | None = None,
                                 ks: Sequence[float] = STANDARD_MULTIPLIERS, *, fill_mean: bool = True,
                                 exact_limit: int = DEFAULT_EXACT_LIMIT) -> DataFrame:
    """``(column_name, k, outlier_count)`` for several multipliers.

    The quartiles are found once; all counts then come from one aggregate.
    """
    ks = [check_multiplier(k) for k in ks]
    chosen = _numeric(df, cols)
    means, counts = None, None
    if fill_mean:
        means, rows = means_and_rows(df, chosen)
        counts = filled_counts(means, rows)
    vals = _values(df, chosen, means)
    q = exact_quantiles(df, vals, [0.25, 0.75], counts=counts, exact_limit=exact_limit)
    per_k = {k: _fences_from(q, k) for k in ks}
    aggs, names = [], []
    for c in chosen:
        for k in ks:
            aggs.append(F.count_if(_is_outlier(vals[c], per_k[k][c])).alias(f"o{len(names)}"))
            names.append((c, k))
    row = df.agg(*aggs).first() if aggs else None
    rows = [(c, float(k), int(row[f"o{i}"])) for i, (c, k) in enumerate(names)]
    return df.sparkSession.createDataFrame(rows, "column_name string, k double, outlier_count bigint")


def _outlier_cells(df: DataFrame, cols: Sequence[str] | None, k: float, fill_mean: bool,
                   exact_limit: int, payload) -> DataFrame:
    chosen = _numeric(df, cols)
    means, counts = None, None
    if fill_mean:
        means, rows = means_and_rows(df, chosen)
        counts = filled_counts(means, rows)
    fences = outlier_fences_for(df, chosen, k, fill_means=means, counts=counts, exact_limit=exact_limit)
    vals = _values(df, chosen, means)
    cells = [F.when(_is_outlier(vals[c], fences[c]), payload(c, vals[c])) for c in chosen]
    return df.select(F.inline(F.filter(F.array(*cells), lambda s: s.isNotNull())))


def outlier_keys(df: DataFrame, key: str, cols: Sequence[str] | None = None, k: float = 3.0, *,
                 fill_mean: bool = True, exact_limit: int = DEFAULT_EXACT_LIMIT) -> DataFrame:
    """``(column_name, key)`` for each outlying cell; one pass, no shuffle."""
    return _outlier_cells(df, cols, k, fill_mean, exact_limit,
                          lambda c, v: F.struct(F.lit(c).alias("column_name"), col(key).alias(key)))


def outlier_values(df: DataFrame, cols: Sequence[str] | None = None, k: float = 3.0, *,
                   fill_mean: bool = True, exact_limit: int = DEFAULT_EXACT_LIMIT) -> DataFrame:
    """``(column_name, value)`` for each outlying cell, duplicates kept."""
    return _outlier_cells(df, cols, k, fill_mean, exact_limit,
                          lambda c, v: F.struct(F.lit(c).alias("column_name"), v.alias("value")))


class OutlierCapper(StatEstimator):
    """Learns fences from the non-missing values of numeric columns.

    The fitted :class:`OutlierCapperModel` clamps values below ``lo`` to
    ``lo`` and above ``hi`` to ``hi``; other values, NULL and NaN are kept,
    and no row is removed.
    """

    inputCols = param("inputCols", "columns to cap")
    k = param("k", "fence multiplier")
    _defaults = {"k": 3.0}

    def __init__(self, inputCols: list[str] | None = None, k: float | None = None):
        super().__init__(inputCols=inputCols, k=k)

    def _fit(self, df: DataFrame) -> "OutlierCapperModel":
        cols = _numeric(df, self.get("inputCols") if self.isSet("inputCols") else None)
        fences = outlier_fences_for(df, cols, self.get("k"))
        return OutlierCapperModel(fences={c: [f[2], f[3]] for c, f in fences.items()})


class OutlierCapperModel(StatModel):
    fences = param("fences", "column name to [lo, hi]")

    def __init__(self, fences: dict | None = None):
        super().__init__(fences=fences)

    def _transform(self, df: DataFrame) -> DataFrame:
        fences = self.get("fences")
        types = column_types(df)
        out = []
        for c in df.columns:
            if c in fences and fences[c][0] is not None:
                lo, hi = fences[c]
                v = as_value(c, types[c])
                kept = col(c) if is_floating(types[c]) else col(c).cast("double")
                out.append(F.when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi))
                            .otherwise(kept).alias(c))
            else:
                out.append(col(c))
        return df.select(*out)


def cap_outliers(df: DataFrame, cols: Sequence[str] | None = None, k: float = 3.0) -> DataFrame:
    """Fit :class:`OutlierCapper` on ``df`` and apply it to ``df``."""
    return OutlierCapper(inputCols=_numeric(df, cols), k=k).fit(df).transform(df)
