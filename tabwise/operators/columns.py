"""Projections: drop, rename, select, cast, missing-cell listing, preview."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions import col, column_types, missing, resolve_columns


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns by exact name; absent names are ignored."""
    names = set(names)
    return df.select(*[col(c) for c in df.columns if c not in names])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by exact name, keeping order, values and types."""
    for old in mapping:
        if old not in df.columns:
            raise ValueError(f"unknown column: {old!r}")
    return df.select(*[col(c).alias(mapping.get(c, c)) for c in df.columns])


def select_columns(df: DataFrame, cols: Sequence[str] | None = None,
                   exclude: Iterable[str] = ()) -> DataFrame:
    """Project onto ``cols`` (default all) minus ``exclude``, in table order."""
    return df.select(*[col(c) for c in resolve_columns(df, cols, exclude)])


def cast_to_double(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the named columns to double in place.

    Text that does not read as a number becomes NULL instead of failing, so
    the cast is safe under ANSI mode.
    """
    resolve_columns(df, names)
    wanted = set(names)
    return df.select(*[col(c).try_cast("double").alias(c) if c in wanted else col(c)
                       for c in df.columns])


def flag_missing(df: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """One row ``(key, column_name)`` per missing cell (NULL, or NaN in floats).

    One pass with no shuffle: each row emits the names of its missing cells.
    """
    types = column_types(df)
    chosen = resolve_columns(df, cols)
    names = [F.when(missing(c, types[c]), F.lit(c)) for c in chosen]
    return (df.select(col(key).alias(key), F.explode(
                F.filter(F.array(*names), lambda x: x.isNotNull())).alias("column_name")))


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key; a top-k per partition, then a merge."""
    return df.orderBy(col(key).asc_nulls_first()).limit(n)
