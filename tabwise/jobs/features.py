"""Encoding, scaling, splitting and feature-vector jobs."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.functions import col
from tabwise.operators import features as FE
from tabwise.operators.outliers import OutlierCapper, OutlierCapperModel
from tabwise.plans.preparation import PreparationModel, fit_preparation
from tabwise.jobs.survey import (
    DOUBLE_ANSWERS, KEY, LABEL, NEW, SPLIT_SEED, SQL_TRAIN_ROW, STRING_ANSWERS, TRAIN, TRAIN_COLUMNS,
    answers_of, finish, finished, load, q, sql_value, state_dir,
)

ENCODED = list(STRING_ANSWERS) + [LABEL]
#: Rows of the training file in one part, beyond which it is dealt out.
PART_ROWS = 250_000
ANSWERS = [c for c in TRAIN_COLUMNS if c not in ("_c0", "site_id", "submitted_at", LABEL)]


def fit_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary of every string column: category to index, most frequent first."""
    return FE.category_index(load(spark, folder, TRAIN), ENCODED)


FIT_CATEGORY_INDEX_SQL = (
    "SELECT column_name, category, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1 "
    "AS BIGINT) AS idx, n FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {q(c)} AS category, count(*) AS n FROM survey_train "
        f"WHERE {q(c)} IS NOT NULL GROUP BY {q(c)}" for c in ENCODED) + ")")


def _encoder(spark: SparkSession, folder: str):
    return FE.CategoryEncoder(inputCols=ENCODED).fit(load(spark, folder, TRAIN))


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """String columns mode-filled and replaced by their dictionary index."""
    return _encoder(spark, folder).transform(load(spark, folder, TRAIN))


def _mode_sql(c: str, where: str = "") -> str:
    cond = f"{q(c)} IS NOT NULL" + (f" AND {where}" if where else "")
    return f"(SELECT {q(c)} FROM survey_train WHERE {cond} GROUP BY {q(c)} ORDER BY count(*) DESC, {q(c)} LIMIT 1)"


def _dict_ctes(where: str = "", label_where: str = "") -> str:
    ctes = []
    for c in ENCODED:
        w = label_where if c == LABEL else where
        filled = f"coalesce({q(c)}, {_mode_sql(c, w)})"
        cond = f" WHERE {w}" if w else ""
        ctes.append(f"d_{c} AS (SELECT v, CAST(row_number() OVER (ORDER BY n DESC, v) - 1 AS DOUBLE) AS idx, "
                    f"count(*) OVER () AS size FROM (SELECT {filled} AS v, count(*) AS n FROM survey_train{cond} "
                    f"GROUP BY 1) WHERE v IS NOT NULL)")
    return ", ".join(ctes)


def _encoded(c: str, table: str, fill: bool, where: str = "") -> str:
    v = f"coalesce({table}.{q(c)}, {_mode_sql(c, where)})" if fill else f"{table}.{q(c)}"
    return (f"CASE WHEN {v} IS NULL THEN NULL ELSE coalesce((SELECT idx FROM d_{c} WHERE d_{c}.v = {v}), "
            f"(SELECT CAST(count(*) AS DOUBLE) FROM d_{c})) END")


ENCODE_CATEGORIES_SQL = ("WITH " + _dict_ctes() + " SELECT " + ", ".join(
    f"{_encoded(c, 't', True)} AS {q(c)}" if c in ENCODED else f"t.{q(c)}" for c in TRAIN_COLUMNS)
    + " FROM survey_train t")

NEW_COLUMNS = ("_c0", "site_id", "submitted_at", "received_at", "Gender", "Age", "Weight", "Height",
               "family_history_with_overweight", "FAVC", "FCVC", "NCP", "CAEC", "SMOKE", "CH2O", "SCC", "FAF",
               "TUE", "CALC", "MTRANS", "NObeyesdad")


def encode_new_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The new batch encoded with the modes and dictionaries of the training
    file; unseen values get the extra index and a missing label stays NULL."""
    model = _encoder(spark, folder).without_fill([LABEL])
    return model.transform(load(spark, folder, NEW))


ENCODE_NEW_BATCH_SQL = ("WITH " + _dict_ctes() + " SELECT " + ", ".join(
    f"{_encoded(c, 'n', c != LABEL)} AS {q(c)}" if c in ENCODED else f"n.{q(c)}" for c in NEW_COLUMNS)
    + " FROM survey_new n")


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric answers rescaled with the table's own min and max."""
    return FE.minmax_scale(load(spark, folder, TRAIN), list(DOUBLE_ANSWERS))


def _scale_sql(shift: str, divisor: str, source: str = "survey_train", stats_from: str = "survey_train",
               columns=TRAIN_COLUMNS) -> str:
    cells = []
    for c in columns:
        if c in DOUBLE_ANSWERS:
            v = sql_value(c)
            s = shift.format(v=v)
            d = divisor.format(v=v)
            cells.append(f"({v} - (SELECT {s} FROM {stats_from})) / nullif((SELECT {d} FROM {stats_from}), 0) "
                         f"AS {q(c)}")
        else:
            cells.append(q(c))
    return "SELECT " + ", ".join(cells) + f" FROM {source}"


MINMAX_SCALE_SQL = _scale_sql("min({v})", "max({v}) - min({v})")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric answers standardized by mean and sample standard deviation."""
    return FE.standard_scale(load(spark, folder, TRAIN), list(DOUBLE_ANSWERS))


STANDARD_SCALE_SQL = _scale_sql("avg({v})", "stddev_samp({v})")


def scale_with_training_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The new batch's numeric answers min-max scaled with ranges fitted on
    the training file's training rows."""
    train = FE.add_split(load(spark, folder, TRAIN), KEY, seed=SPLIT_SEED)
    scaler = FE.ColumnScaler(inputCols=list(DOUBLE_ANSWERS), method="minmax").fit(
        train.where(F.col("split") == "train"))
    return scaler.transform(load(spark, folder, NEW)).select(KEY, *DOUBLE_ANSWERS)


SCALE_WITH_TRAINING_RANGES_SQL = _scale_sql(
    "min({v})", "max({v}) - min({v})", source="survey_new",
    stats_from=f"(SELECT * FROM survey_train WHERE {SQL_TRAIN_ROW})", columns=("_c0",) + DOUBLE_ANSWERS)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with ``split`` = 'train' or 'test' from the keyed hash."""
    return FE.add_split(load(spark, folder, TRAIN), KEY, seed=SPLIT_SEED)


TRAIN_TEST_SPLIT_SQL = ("SELECT *, CASE WHEN " + SQL_TRAIN_ROW + " THEN 'train' ELSE 'test' END AS split "
                        "FROM survey_train")


def fitted_preparation(spark: SparkSession, folder: str) -> PreparationModel:
    """The preparation fitted on the training file's training rows.

    It is saved under the work folder, keyed by the input files, and
    reloaded while they are unchanged.
    """
    path = state_dir(spark, folder, "preparation")
    if finished(spark, path):
        return PreparationModel.load(path)
    data = split_training_file(spark, folder)
    prep = fit_preparation(data, key=KEY, answers=answers_of(data), label=LABEL,
                           train=F.col("split") == "train")
    prep.write().overwrite().save(path)
    finish(spark, path)
    return prep


def fit_clamped(data: DataFrame, prep: PreparationModel | None = None) -> tuple[OutlierCapperModel, PreparationModel]:
    """Fences and preparation learned from the training rows of ``data``, which has a ``split`` column.

    Clamping changes numbers alone, so the dictionaries of ``prep``, fitted on the same rows without it, are kept.
    """
    train = data.where(F.col("split") == "train")
    fences = OutlierCapper(inputCols=DOUBLE_ANSWERS, k=3.0).fit(train)
    if prep is not None:
        return fences, prep.with_means_of(fences.transform(train))
    return fences, fit_preparation(fences.transform(data), key=KEY, answers=answers_of(data), label=LABEL,
                                   train=F.col("split") == "train")


def clamped_preparation(spark: SparkSession, folder: str) -> tuple[OutlierCapperModel, PreparationModel]:
    """Fences (k = 3) for the numeric answers from the training rows, and the
    preparation fitted after clamping to them; saved like ``fitted_preparation``."""
    path = state_dir(spark, folder, "clamped")
    if finished(spark, path):
        return OutlierCapperModel.load(f"{path}/fences"), PreparationModel.load(f"{path}/preparation")
    fences, prep = fit_clamped(split_training_file(spark, folder), fitted_preparation(spark, folder))
    fences.write().overwrite().save(f"{path}/fences")
    prep.write().overwrite().save(f"{path}/preparation")
    finish(spark, path)
    return fences, prep


def split_training_file(spark: SparkSession, folder: str) -> DataFrame:
    """The training file with ``split``, in parts of about equal size, as the models read it.

    A Parquet file is read by at most one task per row group, so a large file
    with few of them would leave most cores idle in each of the many passes
    that models take. It is dealt out once, to a copy that is kept under the
    work folder while the file is unchanged; no later pass hashes the keys again.
    """
    table = FE.add_split(load(spark, folder, TRAIN), KEY, seed=SPLIT_SEED)
    parts = math.ceil(table.count() / PART_ROWS)
    if parts <= 1:
        return table
    path = state_dir(spark, folder, "split_training_file")
    if not finished(spark, path):
        parts = max(parts, 2 * spark.sparkContext.defaultParallelism)
        table.repartition(parts, KEY).write.mode("overwrite").parquet(f"{path}/rows")
        finish(spark, path)
    return spark.read.schema(table.schema).parquet(f"{path}/rows")


def prepare_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric model input: row number, split, the 16 answers as doubles
    (fills and dictionaries from training rows) and the label's index."""
    prep = fitted_preparation(spark, folder)
    out = prep.transform(split_training_file(spark, folder))
    return out.select(KEY, "split", *prep.feature_names(), "label")


def _prepared_sql() -> str:
    train = SQL_TRAIN_ROW
    cells = []
    for c in ANSWERS:
        if c in STRING_ANSWERS:
            cells.append(f"{_encoded(c, 't', True, train)} AS {q(c)}")
        else:
            v = sql_value(c).replace(q(c), f"t.{q(c)}")
            cells.append(f"coalesce({v}, (SELECT avg({sql_value(c)}) FROM survey_train WHERE {train})) AS {q(c)}")
    label = (f"(SELECT idx FROM d_{LABEL} WHERE d_{LABEL}.v = t.{LABEL}) AS label")
    return ("WITH " + _dict_ctes(train, "") + f" SELECT t._c0, CASE WHEN {SQL_TRAIN_ROW.replace('_c0', 't._c0')} "
            "THEN 'train' ELSE 'test' END AS split, " + ", ".join(cells) + f", {label} FROM survey_train t")


PREPARE_TRAINING_TABLE_SQL = _prepared_sql()


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 prepared answers of each row packed into one vector (shown as
    an array of doubles) in the training file's column order."""
    prepared = prepare_training_table(spark, folder)
    prep = fitted_preparation(spark, folder)
    vec = FE.assembler(prep.feature_names()).transform(prepared)
    return vec.select(KEY, vector_to_array(col("features")).alias("features"), "label")


ASSEMBLE_FEATURES_SQL = ("SELECT _c0, [" + ", ".join(q(c) for c in ANSWERS) + "] AS features, label FROM ("
                         + PREPARE_TRAINING_TABLE_SQL + ")")


def feature_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feature-vector width, checked on every row."""
    prep = fitted_preparation(spark, folder)
    vec = FE.assembler(prep.feature_names()).transform(prepare_training_table(spark, folder))
    return FE.feature_width_counts(vec)


FEATURE_PROPERTIES_SQL = "SELECT CAST(16 AS INTEGER) AS width, count(*) AS row_count FROM survey_train"


def feature_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors of the five smallest row numbers, one element per row."""
    return FE.feature_preview(assemble_features(spark, folder), KEY, 5)


FEATURE_PREVIEW_SQL = ("SELECT _c0, CAST(pos - 1 AS INTEGER) AS pos, features[pos] AS value FROM "
                       "(SELECT DISTINCT _c0, features FROM (" + ASSEMBLE_FEATURES_SQL + ") ORDER BY _c0 LIMIT 5), "
                       "range(1, 17) r(pos)")
