"""Per-column profiles of a table.

Each report is one or two aggregate passes over the table, whatever its
width, reshaped to long form ``(column_name, ...)``. Numeric statistics skip
missing values (NULL, and NaN in float columns); text compares by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.functions import (
    as_value, col, column_types, is_floating, is_numeric, is_string, missing, resolve_columns,
    round_half_up, simple_type, to_long,
)
from tabwise.operators.quantiles import (
    DEFAULT_ACCURACY, DEFAULT_EXACT_LIMIT, approx_quantiles, exact_quantiles,
)
from tabwise.operators.ranking import global_rank


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats counted) and column count, as one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"))


def schema_profile(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, is_string)`` for each column."""
    rows = [(i + 1, f.name, simple_type(f.dataType), is_string(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, is_string boolean")


def numeric_values(df: DataFrame, cols: Sequence[str]) -> dict:
    """Double expressions with NaN mapped to NULL for the numeric ``cols``."""
    types = column_types(df)
    return {c: as_value(c, types[c]) for c in cols if is_numeric(types[c])}


def _distinct_kind(dtype: T.DataType) -> str:
    """Which typed long form a column's values travel in."""
    if is_floating(dtype):
        return "double"
    if isinstance(dtype, (T.IntegralType, T.BooleanType, T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "long"
    return "string"


def _as_kind(name: str, dtype: T.DataType, kind: str):
    c = col(name)
    if kind == "double":
        return c.cast("double")
    if kind == "long":
        if isinstance(dtype, T.TimestampType):
            return F.unix_micros(c)
        if isinstance(dtype, T.TimestampNTZType):
            return F.unix_micros(c.cast("timestamp"))
        if isinstance(dtype, T.DateType):
            return F.unix_date(c).cast("long")
        return c.cast("long")
    return c if is_string(dtype) else c.cast("string")


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, *,
                    null_as_value: bool = True) -> DataFrame:
    """Exact distinct values per column; NULL counts as one value if present
    and ``null_as_value`` is set. NaN is an ordinary value and -0.0 equals 0.0.

    Cells go to long form ``(column, value)``, one form per value kind
    (double, 64-bit integer, text) so no value is cast to text, and are
    de-duplicated with map-side combining: each shuffle carries distinct
    values only, and a wide table is not copied once per column into one
    very wide ``Expand``.
    """
    types = column_types(df)
    chosen = resolve_columns(df, cols)
    if not chosen:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count bigint")
    groups: dict[str, list[int]] = {}
    for i, c in enumerate(chosen):
        groups.setdefault(_distinct_kind(types[c]), []).append(i)
    parts = []
    for kind, idx in groups.items():
        cells = [F.struct(F.lit(i).alias("k"), _as_kind(chosen[i], types[chosen[i]], kind).alias("v")) for i in idx]
        long = df.select(F.inline(F.array(*cells)))
        if not null_as_value:
            long = long.where(F.col("v").isNotNull())
        parts.append(long.distinct().groupBy("k").agg(F.count(F.lit(1)).alias("distinct_count")))
    per = parts[0]
    for p in parts[1:]:
        per = per.unionByName(p)
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(chosen)], "k int, column_name string")
    return (names.join(F.broadcast(per), "k", "left").orderBy("k")
                 .select("column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")))


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, *,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column.

    Each cell becomes ``(column_name, 64-bit hash)`` and one sketch per
    column is merged across tasks, so the aggregation buffer stays one
    sketch wide however many columns the table has.
    """
    chosen = resolve_columns(df, cols)
    cells = [F.struct(F.lit(c).alias("column_name"),
                      F.when(col(c).isNotNull(), F.xxhash64(col(c))).alias("h")) for c in chosen]
    long = df.select(F.inline(F.array(*cells)))
    est = long.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).cast("double").alias("distinct_estimate"))
    names = df.sparkSession.createDataFrame([(c,) for c in chosen], "column_name string")
    return names.join(F.broadcast(est), "column_name", "left").select(
        "column_name", F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate"))


def _extreme(df: DataFrame, cols: Sequence[str] | None, fn) -> DataFrame:
    types = column_types(df)
    chosen = resolve_columns(df, cols)
    aggs, fields = [], {}
    for i, c in enumerate(chosen):
        t = types[c]
        if is_numeric(t):
            aggs.append(fn(as_value(c, t)).alias(f"v{i}"))
            fields[c] = F.struct(F.col(f"v{i}").alias("num_value"),
                                 F.lit(None).cast("string").alias("str_value"))
        elif is_string(t):
            aggs.append(fn(col(c)).alias(f"v{i}"))
            fields[c] = F.struct(F.lit(None).cast("double").alias("num_value"),
                                 F.col(f"v{i}").alias("str_value"))
        else:
            fields[c] = F.struct(F.lit(None).cast("double").alias("num_value"),
                                 F.lit(None).cast("string").alias("str_value"))
    one = df.agg(*aggs) if aggs else df.limit(1).select(F.lit(1).alias("_"))
    return to_long(one, fields)


def column_min(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Smallest value per column: numbers numerically, text by code point."""
    return _extreme(df, cols, F.min)


def column_max(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Largest value per column: numbers numerically, text by code point."""
    return _extreme(df, cols, F.max)


def column_mean(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Mean of the non-missing values of each numeric column; NULL otherwise."""
    types = column_types(df)
    chosen = resolve_columns(df, cols)
    aggs = [F.avg(as_value(c, types[c])).alias(f"v{i}")
            for i, c in enumerate(chosen) if is_numeric(types[c])]
    one = df.agg(*aggs) if aggs else df.limit(1).select(F.lit(1).alias("_"))
    fields = {c: F.struct((F.col(f"v{i}") if is_numeric(types[c]) else F.lit(None)).cast("double").alias("value"))
              for i, c in enumerate(chosen)}
    return to_long(one, fields)


def _values_frame(df: DataFrame, chosen: Sequence[str], values: dict) -> DataFrame:
    rows = [(c, values.get(c)) for c in chosen]
    return df.sparkSession.createDataFrame(rows, "column_name string, value double")


def column_median(df: DataFrame, cols: Sequence[str] | None = None, *,
                  exact_limit: int = DEFAULT_EXACT_LIMIT) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) of each
    numeric column; NULL for other types and for columns with no values."""
    chosen = resolve_columns(df, cols)
    exprs = numeric_values(df, chosen)
    q = exact_quantiles(df, exprs, [0.5], exact_limit=exact_limit)
    return _values_frame(df, chosen, {c: v[0] for c, v in q.items()})


def approx_column_median(df: DataFrame, cols: Sequence[str] | None = None, *,
                         accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """An observed value ranked within ``n / accuracy`` of the middle, per numeric column."""
    chosen = resolve_columns(df, cols)
    q = approx_quantiles(df, numeric_values(df, chosen), [0.5], accuracy=accuracy)
    return _values_frame(df, chosen, {c: v[0] for c, v in q.items()})


def long_strings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every non-null cell of the string ``cols``."""
    cells = [F.when(col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), col(c).alias("value")))
             for c in cols]
    return df.select(F.inline(F.filter(F.array(*cells), lambda s: s.isNotNull())))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per ``(column_name, value)`` over non-null string cells.

    Partial aggregation combines cells map-side, so a value held by a third
    of all rows costs no more in the shuffle than a rare one.
    """
    return long_strings(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def column_mode(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Most frequent non-null value per string column and its count.

    Ties go to the lowest value in code-point order. A column with no values
    gives NULL and 0.
    """
    chosen = resolve_columns(df, cols, kinds="string") if cols is None else resolve_columns(df, cols)
    counts = value_counts(df, chosen)
    best = (counts.groupBy("column_name")
                  .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("b"))
                  .select("column_name", F.col("b.value").alias("mode_value"),
                          (-F.col("b.neg")).cast("bigint").alias("frequency")))
    names = df.sparkSession.createDataFrame([(c,) for c in chosen], "column_name string")
    return (names.join(best, "column_name", "left")
                 .select("column_name", "mode_value",
                         F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency")))


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """The modes of :func:`column_mode`, collected (one value per column)."""
    return {r["column_name"]: r["mode_value"] for r in column_mode(df, cols).collect()}


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of one column, NULL first, with a 1-based rank."""
    resolve_columns(df, [column])
    values = df.select(col(column).alias("value")).distinct()
    ranked = global_rank(values, [F.col("value").asc_nulls_first()])
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "value")


def label_check(df: DataFrame, label: str) -> DataFrame:
    """Distinct non-null labels and the task they call for.

    Two labels make a binary task and more a multiclass one; fewer than two
    cannot be learned, and the result then has no row.
    """
    resolve_columns(df, [label])
    n = df.agg(F.count_distinct(col(label)).alias("n_classes"))
    return (n.where(F.col("n_classes") >= 2)
             .select(F.col("n_classes").cast("bigint"),
                     F.when(F.col("n_classes") == 2, "binary").otherwise("multiclass").alias("task")))


def task_for_labels(df: DataFrame, label: str) -> str:
    """``'binary'`` or ``'multiclass'``; raises when fewer than two labels exist."""
    rows = label_check(df, label).collect()
    if not rows:
        raise ValueError(f"column {label!r} holds fewer than two distinct labels")
    return rows[0]["task"]


_SUMMARY_STATS = ("count", "mean", "stddev", "min", "max")


def describe_summary(df: DataFrame, cols: Sequence[str] | None = None, *, quartiles: bool = False,
                     exact_limit: int = DEFAULT_EXACT_LIMIT) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, rounded to 2 places.

    The result has a ``summary`` column and one double column per input
    column. Numeric columns skip missing values; other columns report only
    their non-null count. With ``quartiles`` the rows 25%, 50% and 75% are
    added before ``max``: the smallest observed value with at least that
    share of values at or below it.
    """
    types = column_types(df)
    chosen = resolve_columns(df, cols)
    aggs = []
    for i, c in enumerate(chosen):
        t = types[c]
        if is_numeric(t):
            v = as_value(c, t)
            aggs += [F.count(v).alias(f"count{i}"), F.avg(v).alias(f"mean{i}"),
                     F.stddev_samp(v).alias(f"stddev{i}"), F.min(v).alias(f"min{i}"),
                     F.max(v).alias(f"max{i}")]
        else:
            aggs.append(F.count(col(c)).alias(f"count{i}"))
    stats = df.agg(*aggs)
    quart: dict[str, list] = {}
    if quartiles:
        exprs = numeric_values(df, chosen)
        quart = exact_quantiles(df, exprs, [0.25, 0.5, 0.75], method="lower", exact_limit=exact_limit)
    order = ["count", "mean", "stddev", "min"] + (["25%", "50%", "75%"] if quartiles else []) + ["max"]
    rows = []
    for stat in order:
        cells = []
        for i, c in enumerate(chosen):
            if stat in _SUMMARY_STATS:
                numeric = is_numeric(types[c])
                v = F.col(f"{stat}{i}") if (stat == "count" or numeric) else F.lit(None)
            else:
                qv = quart.get(c, [None, None, None])[["25%", "50%", "75%"].index(stat)]
                v = F.lit(qv)
            cells.append(round_half_up(v.cast("double"), 2).alias(c))
        rows.append(F.struct(F.lit(stat).alias("summary"), *cells))
    return stats.select(F.inline(F.array(*rows)))


def quartile_summary(df: DataFrame, cols: Sequence[str] | None = None, *,
                     exact_limit: int = DEFAULT_EXACT_LIMIT) -> DataFrame:
    """:func:`describe_summary` with the 25%, 50% and 75% rows."""
    return describe_summary(df, cols, quartiles=True, exact_limit=exact_limit)


def profile_table(df: DataFrame, cols: Sequence[str] | None = None, *, k: float = 3.0,
                  exact_limit: int = DEFAULT_EXACT_LIMIT) -> DataFrame:
    """One row per column: type, distinct, missing and zero counts, min,
    mean, exact median, max and outlier count (mean-filled, fences at ``k``).

    Four passes over the table whatever its width: one aggregate for the
    plain statistics, one for distinct counts, one exact-quantile selection
    for medians and fences together, and one to count outliers.
    """
    from tabwise.operators.outliers import outlier_counts_from_fences

    types = column_types(df)
    chosen = resolve_columns(df, cols)
    numeric = [c for c in chosen if is_numeric(types[c])]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(chosen):
        t = types[c]
        aggs.append(F.count_if(missing(c, t)).alias(f"miss{i}"))
        if is_numeric(t):
            v = as_value(c, t)
            aggs += [F.count_if(v == 0).alias(f"zero{i}"), F.min(v).alias(f"min{i}"),
                     F.avg(v).alias(f"mean{i}"), F.max(v).alias(f"max{i}"), F.count(v).alias(f"n{i}")]
    stats = df.agg(*aggs).first()
    distinct = {r["column_name"]: r["distinct_count"] for r in distinct_counts(df, chosen).collect()}
    means = {c: stats[f"mean{chosen.index(c)}"] for c in numeric}
    # Medians of the values and quartiles of the mean-filled values share one
    # selection pass; both counts are known from the statistics above.
    values = numeric_values(df, numeric)
    exprs, counts = {}, {}
    for c in numeric:
        exprs[f"v:{c}"] = values[c]
        counts[f"v:{c}"] = int(stats[f"n{chosen.index(c)}"])
        exprs[f"f:{c}"] = values[c] if means[c] is None else F.coalesce(values[c], F.lit(float(means[c])))
        counts[f"f:{c}"] = int(stats["_rows"]) if means[c] is not None else 0
    quarts = exact_quantiles(df, exprs, [0.25, 0.5, 0.75], counts=counts, exact_limit=exact_limit)
    medians = {c: [quarts[f"v:{c}"][1]] for c in numeric}
    fences = {}
    for c in numeric:
        q1, _, q3 = quarts[f"f:{c}"]
        fences[c] = (None,) * 4 if q1 is None else (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    outliers = outlier_counts_from_fences(df, numeric, fences, fill_means=means)
    rows = []
    for i, c in enumerate(chosen):
        t = types[c]
        base = (c, simple_type(t), int(distinct[c]), int(stats[f"miss{i}"]))
        if is_numeric(t):
            rows.append(base + (int(stats[f"zero{i}"]), stats[f"min{i}"], stats[f"mean{i}"],
                                medians[c][0], stats[f"max{i}"], outliers.get(c)))
        else:
            rows.append(base + (None,) * 6)
    schema = T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("distinct_count", T.LongType()), T.StructField("missing_count", T.LongType()),
        T.StructField("zero_count", T.LongType()), T.StructField("min_value", T.DoubleType()),
        T.StructField("mean_value", T.DoubleType()), T.StructField("median_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()), T.StructField("outlier_count", T.LongType()),
    ])
    return df.sparkSession.createDataFrame(
        [tuple(None if v is None else (float(v) if isinstance(v, float) else v) for v in r) for r in rows],
        schema)
