"""Cleaning and outlier jobs over the training file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwise.operators import clean, outliers
from tabwise.jobs.survey import (
    DOUBLE_ANSWERS, KEY, STRING_ANSWERS, TRAIN, TRAIN_COLUMNS, load, q, sql_value,
)

K = 3.0


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, TRAIN)


def zeros_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Zero and NaN become NULL in Age, Height and site_id, all as double."""
    return clean.zeros_to_null(_train(spark, folder), ["Age", "Height", "site_id"])


ZEROS_TO_NULL_SQL = "SELECT " + ", ".join(
    f"CAST(nullif({sql_value(c)}, 0) AS DOUBLE) AS {q(c)}" if c in ("Age", "Height", "site_id") else q(c)
    for c in TRAIN_COLUMNS) + " FROM survey_train"

_FILLED = list(DOUBLE_ANSWERS) + ["site_id"]


def _impute(spark, folder, strategy):
    return clean.impute(_train(spark, folder), _FILLED, strategy)


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numeric answers and site ids filled with the column mean."""
    return _impute(spark, folder, "mean")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numeric answers and site ids filled with the exact median."""
    return _impute(spark, folder, "median")


def impute_min_mean_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numeric answers filled with the smaller of mean and median."""
    return _impute(spark, folder, "min_mean_median")


def impute_max_mean_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numeric answers filled with the larger of mean and median."""
    return _impute(spark, folder, "max_mean_median")


def _impute_sql(fill: str) -> str:
    cells = []
    for c in TRAIN_COLUMNS:
        if c in _FILLED:
            v = sql_value(c)
            cells.append(f"coalesce({v}, (SELECT {fill.format(v=v)} FROM survey_train)) AS {q(c)}")
        else:
            cells.append(q(c))
    return "SELECT " + ", ".join(cells) + " FROM survey_train"


IMPUTE_MEAN_SQL = _impute_sql("avg({v})")
IMPUTE_MEDIAN_SQL = _impute_sql("median({v})")
IMPUTE_MIN_MEAN_MEDIAN_SQL = _impute_sql("least(avg({v}), median({v}))")
IMPUTE_MAX_MEAN_MEDIAN_SQL = _impute_sql("greatest(avg({v}), median({v}))")


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing categorical answers filled with the column's most frequent value."""
    return clean.impute(_train(spark, folder), list(STRING_ANSWERS), "mode")


IMPUTE_MODE_SQL = "SELECT " + ", ".join(
    (f"coalesce({q(c)}, (SELECT {q(c)} FROM survey_train WHERE {q(c)} IS NOT NULL GROUP BY {q(c)} "
     f"ORDER BY count(*) DESC, {q(c)} LIMIT 1)) AS {q(c)}") if c in STRING_ANSWERS else q(c)
    for c in TRAIN_COLUMNS) + " FROM survey_train"


def outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile fences at k = 3 for the eight numeric answers."""
    return outliers.outlier_fences(_train(spark, folder), list(DOUBLE_ANSWERS), K)


OUTLIER_FENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, q1, q3, q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM "
    f"(SELECT quantile_cont({sql_value(c)}, 0.25) AS q1, quantile_cont({sql_value(c)}, 0.75) AS q3 "
    f"FROM survey_train)" for c in DOUBLE_ANSWERS)


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Fences at k = 3 from one-pass approximate quartiles."""
    return outliers.approx_outlier_fences(_train(spark, folder), list(DOUBLE_ANSWERS), K)


def _filled(c: str) -> str:
    v = sql_value(c)
    return f"coalesce({v}, (SELECT avg({v}) FROM survey_train))"


def _fenced(c: str, k: float, select: str) -> str:
    f = _filled(c)
    return (f"SELECT {select} FROM (SELECT *, {f} AS f FROM survey_train), "
            f"(SELECT quantile_cont({f}, 0.25) AS q1, quantile_cont({f}, 0.75) AS q3 FROM survey_train) "
            f"WHERE f < q1 - {k} * (q3 - q1) OR f > q3 + {k} * (q3 - q1)")


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Outlying values per numeric answer at k = 3, after mean-filling gaps."""
    return outliers.outlier_counts(_train(spark, folder), list(DOUBLE_ANSWERS), K, fill_mean=True)


OUTLIER_COUNTS_SQL = " UNION ALL ".join(
    _fenced(c, 3, f"'{c}' AS column_name, count(*) AS outlier_count") for c in DOUBLE_ANSWERS)


def outlier_counts_all_k(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier counts per numeric answer for k in 1.5, 2, 2.5 and 3."""
    return outliers.outlier_counts_by_multiplier(_train(spark, folder), list(DOUBLE_ANSWERS),
                                                 outliers.STANDARD_MULTIPLIERS, fill_mean=True)


OUTLIER_COUNTS_ALL_K_SQL = " UNION ALL ".join(
    _fenced(c, k, f"'{c}' AS column_name, CAST({k} AS DOUBLE) AS k, count(*) AS outlier_count")
    for c in DOUBLE_ANSWERS for k in (1.5, 2.0, 2.5, 3.0))


def outlier_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Row numbers holding an outlying value, per numeric answer."""
    return outliers.outlier_keys(_train(spark, folder), KEY, list(DOUBLE_ANSWERS), K, fill_mean=True)


OUTLIER_KEYS_SQL = " UNION ALL ".join(_fenced(c, 3, f"'{c}' AS column_name, _c0") for c in DOUBLE_ANSWERS)


def outlier_values(spark: SparkSession, folder: str) -> DataFrame:
    """The outlying values per numeric answer, duplicates kept."""
    return outliers.outlier_values(_train(spark, folder), list(DOUBLE_ANSWERS), K, fill_mean=True)


OUTLIER_VALUES_SQL = " UNION ALL ".join(_fenced(c, 3, f"'{c}' AS column_name, f AS value") for c in DOUBLE_ANSWERS)


def cap_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric answers clamped to their k = 3 fences; every row and gap kept."""
    return outliers.cap_outliers(_train(spark, folder), list(DOUBLE_ANSWERS), K)


def _cap_sql() -> str:
    ctes = ", ".join(
        f"f_{c} AS (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM "
        f"(SELECT quantile_cont({sql_value(c)}, 0.25) AS q1, quantile_cont({sql_value(c)}, 0.75) AS q3 "
        f"FROM survey_train))" for c in DOUBLE_ANSWERS)
    cells = []
    for c in TRAIN_COLUMNS:
        if c in DOUBLE_ANSWERS:
            cells.append(f"CASE WHEN {q(c)} < (SELECT lo FROM f_{c}) THEN (SELECT lo FROM f_{c}) "
                         f"WHEN {q(c)} > (SELECT hi FROM f_{c}) AND NOT isnan({q(c)}) THEN (SELECT hi FROM f_{c}) "
                         f"ELSE {q(c)} END AS {q(c)}")
        else:
            cells.append(q(c))
    return f"WITH {ctes} SELECT " + ", ".join(cells) + " FROM survey_train"


CAP_OUTLIERS_SQL = _cap_sql()
