"""Data-quality checks: constant or ID-like columns, sparse columns, zeros,
missing values. No check copies the table once per column, whatever its width.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions import as_value, col, column_types, is_numeric, missing, resolve_columns, to_long
from tabwise.operators.profile import distinct_counts


def _check_share(p: float) -> float:
    if not isinstance(p, (int, float)) or not 0.0 <= p <= 1.0:
        raise ValueError(f"share must lie in [0, 1], got {p!r}")
    return float(p)


def low_cardinality_columns(df: DataFrame, exclude: Iterable[str] = (), k: int = 1) -> DataFrame:
    """``(column_name, distinct_count, flagged)``: at most ``k`` distinct
    non-null values (NaN is a value)."""
    if k < 0:
        raise ValueError("k must not be negative")
    chosen = resolve_columns(df, None, exclude)
    return distinct_counts(df, chosen, null_as_value=False).withColumn("flagged", F.col("distinct_count") <= k)


def high_cardinality_columns(df: DataFrame, exclude: Iterable[str] = (), p: float = 0.95) -> DataFrame:
    """``(column_name, ratio, flagged)``: distinct non-null values over all
    rows reaching ``p`` marks an ID-like column. An empty table gives NULL."""
    p = _check_share(p)
    chosen = resolve_columns(df, None, exclude)
    ratio = F.try_divide(F.col("distinct_count").cast("double"), F.lit(float(df.count())))
    return distinct_counts(df, chosen, null_as_value=False).select(
        "column_name", ratio.alias("ratio"), F.coalesce(ratio >= p, F.lit(False)).alias("flagged"))


def high_null_columns(df: DataFrame, exclude: Iterable[str] = (), p: float = 0.5) -> DataFrame:
    """``(column_name, missing_share, flagged)``: missing share at or above ``p``."""
    p = _check_share(p)
    types = column_types(df)
    chosen = resolve_columns(df, None, exclude)
    one = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(missing(c, types[c])).alias(f"m{i}") for i, c in enumerate(chosen)])
    fields = {}
    for i, c in enumerate(chosen):
        share = F.try_divide(F.col(f"m{i}").cast("double"), F.col("rows").cast("double"))
        fields[c] = F.struct(share.alias("missing_share"),
                             F.coalesce(share >= F.lit(p), F.lit(False)).alias("flagged"))
    return to_long(one, fields)


def zero_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, zero_count)``: values equal to 0 (and -0.0) in numeric
    columns; NULL for other types."""
    types = column_types(df)
    chosen = resolve_columns(df, cols)
    aggs = [F.count_if(as_value(c, types[c]) == 0).alias(f"z{i}")
            for i, c in enumerate(chosen) if is_numeric(types[c])]
    one = df.agg(*aggs) if aggs else df.limit(1).select(F.lit(1).alias("_"))
    return to_long(one, {c: F.struct((F.col(f"z{i}") if is_numeric(types[c]) else F.lit(None))
                                     .cast("bigint").alias("zero_count"))
                         for i, c in enumerate(chosen)})


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, null_count)``: NULL, or NaN in float columns, any type."""
    types = column_types(df)
    chosen = resolve_columns(df, cols)
    one = df.agg(*[F.count_if(missing(c, types[c])).alias(f"m{i}") for i, c in enumerate(chosen)])
    return to_long(one, {c: F.struct(F.col(f"m{i}").cast("bigint").alias("null_count"))
                         for i, c in enumerate(chosen)})
