"""Profiling and data-quality jobs over the training file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwise.operators import profile, quality
from tabwise.jobs.survey import (
    DOUBLE_COLUMNS, KEY, LABEL, TRAIN, TRAIN_COLUMNS, load, q, sql_is_numeric, sql_missing, sql_round2,
    sql_value,
)

#: Columns profiled: the training file without its row number.
PROFILED = [c for c in TRAIN_COLUMNS if c != KEY]
STRING_COLUMNS = [c for c in TRAIN_COLUMNS if c not in DOUBLE_COLUMNS and c not in ("_c0", "site_id", "submitted_at")]


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, TRAIN)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the training file."""
    return profile.table_shape(_train(spark, folder))


TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, CAST(20 AS INTEGER) AS column_count FROM survey_train"


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and text flag of each training-file column."""
    return profile.schema_profile(_train(spark, folder))


SCHEMA_PROFILE_SQL = (
    "SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' "
    "WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'DATE' THEN 'date' "
    "ELSE lower(data_type) END AS data_type, data_type = 'VARCHAR' AS is_string "
    "FROM information_schema.columns WHERE table_name = 'survey_train'")


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values per column, NULL counted as one value."""
    return profile.distinct_counts(_train(spark, folder), PROFILED)


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {q(c)}) + max(CASE WHEN {q(c)} IS NULL THEN 1 ELSE 0 END) "
    f"AS BIGINT) AS distinct_count FROM survey_train" for c in PROFILED)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct non-null values per column."""
    return profile.approx_distinct_counts(_train(spark, folder), PROFILED)


def _summary_sql(quartiles: bool) -> str:
    stats = ["count", "mean", "stddev", "min"] + (["25%", "50%", "75%"] if quartiles else []) + ["max"]
    fns = {"count": "count({v})", "mean": "avg({v})", "stddev": "stddev_samp({v})", "min": "min({v})",
           "max": "max({v})"}
    ctes = []
    if quartiles:
        for c in PROFILED:
            if sql_is_numeric(c):
                ctes.append(
                    f"r_{c} AS (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n "
                    f"FROM (SELECT {sql_value(c)} AS v FROM survey_train) WHERE v IS NOT NULL)")
    selects = []
    for stat in stats:
        cells = []
        for c in PROFILED:
            numeric = sql_is_numeric(c)
            if stat in fns:
                if stat == "count":
                    expr = fns[stat].format(v=sql_value(c) if numeric else q(c))
                    expr = f"(SELECT {expr} FROM survey_train)"
                elif numeric:
                    expr = f"(SELECT {fns[stat].format(v=sql_value(c))} FROM survey_train)"
                else:
                    expr = "NULL"
            else:
                p = {"25%": 0.25, "50%": 0.5, "75%": 0.75}[stat]
                expr = (f"(SELECT min(v) FROM r_{c} WHERE rn >= greatest(ceil({p} * n), 1))" if numeric else "NULL")
            cells.append(f"{sql_round2(expr)} AS {q(c)}")
        selects.append(f"SELECT '{stat}' AS summary, " + ", ".join(cells))
    with_clause = ("WITH " + ", ".join(ctes) + " ") if ctes else ""
    return with_clause + " UNION ALL ".join(selects)


def describe_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, rounded to 2 places."""
    return profile.describe_summary(_train(spark, folder), PROFILED)


DESCRIBE_SUMMARY_SQL = _summary_sql(False)


def quartile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The describe summary with observed 25%, 50% and 75% quartiles."""
    return profile.quartile_summary(_train(spark, folder), PROFILED)


QUARTILE_SUMMARY_SQL = _summary_sql(True)


def _extreme_sql(fn: str) -> str:
    parts = []
    for c in PROFILED:
        if sql_is_numeric(c):
            parts.append(f"SELECT '{c}' AS column_name, {fn}({sql_value(c)}) AS num_value, "
                         f"CAST(NULL AS VARCHAR) AS str_value FROM survey_train")
        elif c in STRING_COLUMNS:
            parts.append(f"SELECT '{c}', CAST(NULL AS DOUBLE), {fn}({q(c)}) FROM survey_train")
        else:
            parts.append(f"SELECT '{c}', CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR)")
    return " UNION ALL ".join(parts)


def column_min(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest value per column; text by code point."""
    return profile.column_min(_train(spark, folder), PROFILED)


COLUMN_MIN_SQL = _extreme_sql("min")


def column_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest value per column; text by code point."""
    return profile.column_max(_train(spark, folder), PROFILED)


COLUMN_MAX_SQL = _extreme_sql("max")


def _numeric_stat_sql(fn: str) -> str:
    return " UNION ALL ".join(
        (f"SELECT '{c}' AS column_name, CAST({fn}({sql_value(c)}) AS DOUBLE) AS value FROM survey_train"
         if sql_is_numeric(c) else f"SELECT '{c}', CAST(NULL AS DOUBLE)") for c in PROFILED)


def column_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-missing values of each numeric column."""
    return profile.column_mean(_train(spark, folder), PROFILED)


COLUMN_MEAN_SQL = _numeric_stat_sql("avg")


def column_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of each numeric column."""
    return profile.column_median(_train(spark, folder), PROFILED)


COLUMN_MEDIAN_SQL = _numeric_stat_sql("median")


def approx_column_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of each numeric column, one pass."""
    return profile.approx_column_median(_train(spark, folder), PROFILED)


def column_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of each string column and its count."""
    return profile.column_mode(_train(spark, folder), STRING_COLUMNS)


COLUMN_MODE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT {q(c)} FROM survey_train WHERE {q(c)} IS NOT NULL "
    f"GROUP BY {q(c)} ORDER BY count(*) DESC, {q(c)} LIMIT 1) AS mode_value, "
    f"coalesce((SELECT count(*) FROM survey_train WHERE {q(c)} IS NOT NULL GROUP BY {q(c)} "
    f"ORDER BY count(*) DESC, {q(c)} LIMIT 1), 0) AS frequency" for c in STRING_COLUMNS)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct transport answers, NULL first."""
    return profile.distinct_values(_train(spark, folder), "MTRANS")


DISTINCT_VALUES_SQL = ("SELECT row_number() OVER (ORDER BY value ASC NULLS FIRST) AS rank, value "
                       "FROM (SELECT DISTINCT MTRANS AS value FROM survey_train)")


def label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct labels and the task they call for."""
    return profile.label_check(_train(spark, folder), LABEL)


LABEL_CHECK_SQL = ("SELECT n AS n_classes, CASE WHEN n = 2 THEN 'binary' ELSE 'multiclass' END AS task "
                   "FROM (SELECT count(DISTINCT NObeyesdad) AS n FROM survey_train) WHERE n >= 2")


def low_cardinality_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with at most one distinct non-null value."""
    return quality.low_cardinality_columns(_train(spark, folder), exclude=[KEY], k=1)


LOW_CARDINALITY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {q(c)}) AS distinct_count, "
    f"count(DISTINCT {q(c)}) <= 1 AS flagged FROM survey_train" for c in PROFILED)


def high_cardinality_columns(spark: SparkSession, folder: str) -> DataFrame:
    """ID-like columns: distinct non-null values reaching 95% of rows."""
    return quality.high_cardinality_columns(_train(spark, folder), p=0.95)


HIGH_CARDINALITY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {q(c)}) AS DOUBLE) / nullif(count(*), 0) AS ratio, "
    f"coalesce(CAST(count(DISTINCT {q(c)}) AS DOUBLE) / nullif(count(*), 0) >= 0.95, false) AS flagged "
    f"FROM survey_train" for c in TRAIN_COLUMNS)


def high_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of any type with at least half their values missing."""
    return quality.high_null_columns(_train(spark, folder), exclude=[KEY], p=0.5)


HIGH_NULL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {sql_missing(c)}) AS DOUBLE) / nullif(count(*), 0) "
    f"AS missing_share, coalesce(CAST(count(*) FILTER (WHERE {sql_missing(c)}) AS DOUBLE) / nullif(count(*), 0) "
    f">= 0.5, false) AS flagged FROM survey_train" for c in PROFILED)


def zero_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Zeros per numeric column; NULL for other types."""
    return quality.zero_counts(_train(spark, folder), PROFILED)


ZERO_COUNTS_SQL = " UNION ALL ".join(
    (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {sql_value(c)} = 0) AS zero_count FROM survey_train"
     if sql_is_numeric(c) else f"SELECT '{c}', CAST(NULL AS BIGINT)") for c in PROFILED)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per column."""
    return quality.null_counts(_train(spark, folder), PROFILED)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {sql_missing(c)}) AS null_count FROM survey_train"
    for c in PROFILED)


def profile_survey_table(spark: SparkSession, folder: str) -> DataFrame:
    """The profiling run: type, distinct, missing, zero counts, min, mean,
    exact median, max and outlier count per column, row number dropped."""
    df = _train(spark, folder).drop(KEY)
    return profile.profile_table(df)


def _profile_sql() -> str:
    parts = []
    for c in PROFILED:
        dtype = "double" if c in DOUBLE_COLUMNS else "bigint" if c == "site_id" else \
            "timestamp" if c == "submitted_at" else "string"
        base = (f"'{c}' AS column_name, '{dtype}' AS data_type, "
                f"CAST(count(DISTINCT {q(c)}) + max(CASE WHEN {q(c)} IS NULL THEN 1 ELSE 0 END) AS BIGINT) "
                f"AS distinct_count, count(*) FILTER (WHERE {sql_missing(c)}) AS missing_count")
        if sql_is_numeric(c):
            v = sql_value(c)
            parts.append(
                f"SELECT {base}, count(*) FILTER (WHERE {v} = 0) AS zero_count, min({v}) AS min_value, "
                f"avg({v}) AS mean_value, median({v}) AS median_value, max({v}) AS max_value, "
                f"(SELECT count(*) FROM (SELECT coalesce({v}, (SELECT avg({v}) FROM survey_train)) AS f "
                f"FROM survey_train), (SELECT quantile_cont(f2, 0.25) AS q1, quantile_cont(f2, 0.75) AS q3 "
                f"FROM (SELECT coalesce({v}, (SELECT avg({v}) FROM survey_train)) AS f2 FROM survey_train)) "
                f"WHERE f < q1 - 3 * (q3 - q1) OR f > q3 + 3 * (q3 - q1)) AS outlier_count FROM survey_train")
        else:
            parts.append(f"SELECT {base}, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), "
                         f"CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT) FROM survey_train")
    return " UNION ALL ".join(parts)


PROFILE_SURVEY_TABLE_SQL = _profile_sql()
