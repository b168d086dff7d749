"""Type dispatch and the handful of scalar expressions every operator uses.

All helpers build JVM-side Catalyst expressions; nothing here runs Python per
row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """A column reference that accepts any name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.CharType, T.VarcharType))


def simple_type(dtype: T.DataType) -> str:
    """Spark's short SQL name for a type: bigint, double, string, timestamp."""
    return dtype.simpleString()


def column_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def resolve_columns(df: DataFrame, cols: Sequence[str] | None = None,
                    exclude: Iterable[str] = (), *, kinds: str = "all") -> list[str]:
    """Choose columns by name and kind, in table order.

    ``cols`` limits the choice to the named columns, ``exclude`` removes
    names, and ``kinds`` is ``all``, ``numeric`` or ``string``. Unknown names
    in ``cols`` or ``exclude`` raise ``ValueError``.
    """
    types = column_types(df)
    exclude = list(exclude)
    for name in list(cols or []) + exclude:
        if name not in types:
            raise ValueError(f"unknown column: {name!r}")
    chosen = [n for n in df.columns if (cols is None or n in cols) and n not in exclude]
    if kinds == "numeric":
        chosen = [n for n in chosen if is_numeric(types[n])]
    elif kinds == "string":
        chosen = [n for n in chosen if is_string(types[n])]
    elif kinds != "all":
        raise ValueError(f"unknown column kind: {kinds!r}")
    return chosen


def missing(name: str, dtype: T.DataType) -> Column:
    """True where a value is missing: NULL, or NaN in a float column."""
    c = col(name)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_value(name: str, dtype: T.DataType) -> Column:
    """A numeric column as double with NaN mapped to NULL."""
    c = col(name)
    if is_floating(dtype):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def round_half_up(c: Column, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero, on the decimal text."""
    return F.round(c, scale)


def keyed_split(key: Column, seed: int = 707) -> Column:
    """Bucket in [0, 10000) from the MD5 of '<seed>:<key>'.

    The bucket is the first eight hex digits of the digest as an integer,
    modulo 10000. It depends only on the key, so the split is stable under
    any partitioning or row order and copies of a row share a side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(10000)


def is_train_row(key: Column, seed: int = 707, train_share: int = 8000) -> Column:
    """True for the roughly ``train_share / 10000`` share of keys used for training."""
    return keyed_split(key, seed) < F.lit(train_share)


def to_long(df: DataFrame, fields: dict[str, Column], name_col: str = "column_name") -> DataFrame:
    """Reshape one struct per column into rows.

    ``fields`` maps a column name to a struct expression; every struct must
    have the same field names and types. Used on one-row aggregate results,
    so it costs nothing.
    """
    entries = [F.struct(F.lit(n).alias(name_col), s.alias("s")) for n, s in fields.items()]
    flat = df.select(F.inline(F.array(*entries)))
    return flat.select(name_col, "s.*")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
