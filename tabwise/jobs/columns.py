"""Projection jobs: drop, rename, select, cast, missing cells, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwise.operators import columns as C
from tabwise.jobs.survey import KEY, LABEL, TRAIN, TRAIN_COLUMNS, load, q, sql_missing

_ALL = ", ".join(q(c) for c in TRAIN_COLUMNS)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The training file without its row number and submission time; an
    absent ``predict`` column in the list is ignored."""
    return C.drop_columns(load(spark, folder, TRAIN), ["_c0", "submitted_at", "predict"])


DROP_COLUMNS_SQL = "SELECT " + ", ".join(q(c) for c in TRAIN_COLUMNS if c not in ("_c0", "submitted_at")) + \
    " FROM survey_train"


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The training file with the target renamed to ``label``."""
    return C.rename_columns(load(spark, folder, TRAIN), {LABEL: "label"})


RENAME_COLUMNS_SQL = "SELECT " + ", ".join(q(c) for c in TRAIN_COLUMNS if c != LABEL) + \
    ", NObeyesdad AS label FROM survey_train"


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 answers: every column but the row number, site, time and label."""
    return C.select_columns(load(spark, folder, TRAIN), exclude=["_c0", "site_id", "submitted_at", LABEL])


SELECT_COLUMNS_SQL = "SELECT " + ", ".join(
    q(c) for c in TRAIN_COLUMNS if c not in ("_c0", "site_id", "submitted_at", LABEL)) + " FROM survey_train"


def cast_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """``site_id`` and ``Gender`` cast to double in place; text that is not a
    number becomes NULL."""
    return C.cast_to_double(load(spark, folder, TRAIN), ["site_id", "Gender"])


CAST_TO_DOUBLE_SQL = "SELECT " + ", ".join(
    f"TRY_CAST(trim({q(c)}) AS DOUBLE) AS {q(c)}" if c == "Gender" else
    f"CAST({q(c)} AS DOUBLE) AS {q(c)}" if c == "site_id" else q(c) for c in TRAIN_COLUMNS) + " FROM survey_train"


def flag_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing cell of the answers, submission time and label."""
    cols = [c for c in TRAIN_COLUMNS if c not in ("_c0", "site_id")]
    return C.flag_missing(load(spark, folder, TRAIN), KEY, cols)


FLAG_MISSING_SQL = " UNION ALL ".join(
    f"SELECT _c0, '{c}' AS column_name FROM survey_train WHERE {sql_missing(c)}"
    for c in TRAIN_COLUMNS if c not in ("_c0", "site_id"))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the smallest row number."""
    return C.preview_rows(load(spark, folder, TRAIN), KEY, 5)


PREVIEW_ROWS_SQL = f"SELECT {_ALL} FROM survey_train ORDER BY _c0 LIMIT 5"
