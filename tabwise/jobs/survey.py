"""Names, column roles and helpers shared by the questionnaire jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.functions import col
from tabwise.session import work_dir
from tabwise.sources.tables import read_table, table_path

TRAIN, NEW, UPLOADS, SITES, DELIVERIES = "survey_train", "survey_new", "survey_uploads", "survey_sites", "survey_deliveries"
KEY = "_c0"
LABEL = "NObeyesdad"
SPLIT_SEED = 707
#: Columns that describe a response but never feed a model.
NOT_ANSWERS = ("_c0", "site_id", "submitted_at", "received_at", "NObeyesdad")
#: The eight numeric answers, in training-file order.
DOUBLE_ANSWERS = ("Age", "Height", "Weight", "FCVC", "NCP", "CH2O", "FAF", "TUE")
#: The eight categorical answers, in training-file order.
STRING_ANSWERS = ("Gender", "family_history_with_overweight", "FAVC", "CAEC", "SMOKE", "SCC", "CALC", "MTRANS")
#: The training file's columns, in order.
TRAIN_COLUMNS = ("_c0", "site_id", "submitted_at", "Gender", "Age", "Height", "Weight",
                 "family_history_with_overweight", "FAVC", "FCVC", "NCP", "CAEC", "SMOKE", "CH2O",
                 "SCC", "FAF", "TUE", "CALC", "MTRANS", "NObeyesdad")
DOUBLE_COLUMNS = ("Age", "Height", "Weight", "FCVC", "NCP", "CH2O", "FAF", "TUE")
BIGINT_COLUMNS = ("_c0", "site_id")
TIMESTAMP_COLUMNS = ("submitted_at", "received_at")

#: Stand-in classifier from body weight in kg: upper bounds of each class.
WEIGHT_BANDS = ((50, "Insufficient_Weight"), (65, "Normal_Weight"), (75, "Overweight_Level_I"),
                (85, "Overweight_Level_II"), (100, "Obesity_Type_I"), (115, "Obesity_Type_II"))
TOP_WEIGHT_CLASS = "Obesity_Type_III"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def answers_of(df: DataFrame) -> list[str]:
    """Answer columns of a survey table, in its own column order."""
    return [c for c in df.columns if c not in NOT_ANSWERS and c != "split"]


def weight_band(weight: Column) -> Column:
    """The stand-in class for a weight; NULL when the weight is missing."""
    expr = None
    for bound, name in WEIGHT_BANDS:
        expr = (F.when(weight < F.lit(float(bound)), F.lit(name)) if expr is None
                else expr.when(weight < F.lit(float(bound)), F.lit(name)))
    return F.when(weight.isNotNull() & ~F.isnan(weight), expr.otherwise(F.lit(TOP_WEIGHT_CLASS)))


def with_weight_predictions(df: DataFrame) -> DataFrame:
    """``(label, predict)`` for rows with a weight: the stand-in predictions."""
    w = col("Weight")
    return (df.where(w.isNotNull() & ~F.isnan(w))
              .select(col(LABEL).alias("label"), weight_band(w).alias("predict")))


def is_obese(label: Column) -> Column:
    return label.startswith("Obesity")


#: How fitted state is made; a change here makes saved state of before unused.
SETTINGS = "logistic regression alone clamps answers at k = 3; logistic models see centred answers; trees see numeric answers in 64 ranges"


def fingerprint(spark: SparkSession, folder: str, names=(TRAIN,)) -> str:
    """Identity of all input files (path, size and modification time) and settings.

    Fitted state saved under this name is reused only while the inputs are
    unchanged.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [SETTINGS]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def state_dir(spark: SparkSession, folder: str, what: str, names=(TRAIN,)) -> str:
    """Folder for fitted state derived from the tables in ``folder``."""
    return f"{work_dir(spark)}/state/{fingerprint(spark, folder, names)}/{what}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def finish(spark: SparkSession, path: str) -> None:
    """Marks a saved state as complete; written last, so a broken-off save has no mark."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_DONE")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def finished(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_DONE")


# -- SQL text helpers for the DuckDB statements next to each job ------------

def q(name: str) -> str:
    """A double-quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def sql_value(name: str) -> str:
    """A numeric column with NaN as NULL, as a double."""
    if name in DOUBLE_COLUMNS:
        return f"CASE WHEN isnan({q(name)}) THEN NULL ELSE {q(name)} END"
    return f"CAST({q(name)} AS DOUBLE)"


def sql_missing(name: str) -> str:
    if name in DOUBLE_COLUMNS:
        return f"({q(name)} IS NULL OR isnan({q(name)}))"
    return f"{q(name)} IS NULL"


def sql_is_numeric(name: str) -> bool:
    return name in DOUBLE_COLUMNS or name in BIGINT_COLUMNS


def sql_round2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), 2) AS DOUBLE)"


SQL_TRAIN_ROW = "(CAST(('0x' || substr(md5('707:' || CAST(_c0 AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 8000)"

SQL_WEIGHT_BAND = ("CASE WHEN Weight < 50 THEN 'Insufficient_Weight' WHEN Weight < 65 THEN 'Normal_Weight' "
                   "WHEN Weight < 75 THEN 'Overweight_Level_I' WHEN Weight < 85 THEN 'Overweight_Level_II' "
                   "WHEN Weight < 100 THEN 'Obesity_Type_I' WHEN Weight < 115 THEN 'Obesity_Type_II' "
                   "ELSE 'Obesity_Type_III' END")
