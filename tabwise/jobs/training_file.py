"""Keeping the training file: cleaning it, and adding uploaded surveys to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.functions import col
from tabwise.jobs.survey import DOUBLE_ANSWERS, KEY, LABEL, SITES, STRING_ANSWERS, TRAIN, TRAIN_COLUMNS, UPLOADS, load
from tabwise.jobs.uploads import UPLOAD_COLUMNS, ingest_survey_uploads
from tabwise.operators.clean import impute, zeros_to_null
from tabwise.operators.outliers import cap_outliers
from tabwise.operators.profile import value_counts
from tabwise.operators.ranking import global_rank
from tabwise.session import new_run_dir


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_spelling(df: DataFrame, cols: list[str], work: str) -> DataFrame:
    """``cols`` without outer spaces, and values that differ only in case in their most frequent spelling.

    Only spellings that change are joined; ``work`` is a new folder for their table.
    """
    df = df.withColumns({c: F.trim(col(c)) for c in cols})
    spellings = value_counts(df, cols).groupBy("column_name", F.lower("value").alias("folded")).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "value"))["value"].alias("usual"), F.collect_set("value").alias("value"))
    changed = _saved(spellings.select("column_name", "usual", F.explode("value").alias("value")).where("value != usual"), work)

    def respelled(rows: DataFrame, c: str) -> DataFrame:
        own = changed.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("usual").alias("_usual"))
        return rows.join(own, col(c) == F.col("_value"), "left").withColumn(c, F.coalesce("_usual", col(c))).drop("_value", "_usual")

    return reduce(respelled, cols, df).select(*[col(c) for c in df.columns])


def clean_survey_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training file without repeats, spelling variants, impossible zeros, outliers and gaps.

    Each step learns from the table as the step before left it. Rows are
    written once after the joins, as the later steps read them several times.
    """
    run = new_run_dir(spark, "clean_survey_table")
    rows = load(spark, folder, TRAIN).select(*TRAIN_COLUMNS).dropDuplicates([KEY])
    numbers = {c: F.nanvl(col(c), F.lit(None).cast("double")) for c in DOUBLE_ANSWERS}
    rows = _saved(one_spelling(rows, list(STRING_ANSWERS), f"{run}/spellings").withColumns(numbers), f"{run}/rows")
    rows = cap_outliers(zeros_to_null(rows, ["Age", "Height", "Weight"]), DOUBLE_ANSWERS, k=3.0)
    return impute(impute(rows, DOUBLE_ANSWERS, "mean"), STRING_ANSWERS, "mode")


def first_uploads(lines: DataFrame) -> DataFrame:
    """The ``upload_id`` of each upload that no earlier one equals in file name and lines.

    Lines are compared by the sums of two 64-bit hashes, so that an upload of
    any length is one small row.
    """
    one = F.struct("line_no", "line")
    hashes = lines.select("upload_id", "file_name", F.xxhash64(one).alias("a"), F.xxhash64(F.lit(1), one).alias("b")).distinct()
    contents = hashes.groupBy("upload_id", "file_name").agg(
        F.count("*").alias("lines"), *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in "ab"])
    return contents.groupBy("file_name", "lines", "a", "b").agg(F.min("upload_id").alias("upload_id")).select("upload_id")


def extend_training_file(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded answers as new training rows, with a site and row numbers that follow the training file's.

    Files sent again are left out. The training file with the new rows is
    written to ``training`` in a new run folder, and rows without a site or a
    label to ``rejected``, with the reason.
    """
    run = new_run_dir(spark, "extend_training_file")
    train = load(spark, folder, TRAIN)
    sites = load(spark, folder, SITES).groupBy("site_code").agg(F.min("site_id").alias("site_id"))
    code = F.regexp_extract("file_name", r"^site-([0-9]{4})/", 1)
    rows = (ingest_survey_uploads(spark, folder).join(first_uploads(load(spark, folder, UPLOADS)), "upload_id", "left_semi")
            .withColumn("site_code", F.concat(F.lit("ST-"), code)).join(sites, "site_code", "left"))
    reason = F.when(F.col("site_id").isNull(), "no site").when(col(LABEL).isNull(), "no label")
    rows = _saved(rows.select("upload_id", "line_no", "site_id", *UPLOAD_COLUMNS, reason.alias("reason")), f"{run}/rows")
    rows.where("reason IS NOT NULL").write.parquet(f"{run}/rejected")
    last = train.agg(F.coalesce(F.max(KEY), F.lit(-1))).first()[0]
    added = global_rank(rows.where("reason IS NULL"), [F.col("upload_id"), F.col("line_no")]).select(
        "upload_id", "line_no", (F.col("rank") + last).alias(KEY), "site_id", *UPLOAD_COLUMNS)
    added = _saved(added, f"{run}/added")
    train.unionByName(added.drop("upload_id", "line_no"), allowMissingColumns=True).write.parquet(f"{run}/training")
    return added
