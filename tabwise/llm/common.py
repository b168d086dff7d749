"""Small helpers shared by the text operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.session import new_run_dir, work_dir


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_col: str, text_col: str) -> Column:
    """Identifies a row by its identifier and text, NULLs included.

    It depends on values only, so recomputing a lost partition gives the same
    key. Rows share a key only if they are repeated rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                    F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then see the same rows in the same order, also when an
    executor is lost, and don't repeat the work before it.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_file(spark: SparkSession, content: bytes, kind: str) -> str:
    """Sends a file to all executors, by way of the shared work folder; returns its name."""
    name = f"{kind}-{uuid.uuid4().hex}"
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/tokens/{name}")
    files = path.getFileSystem(context._jsc.hadoopConfiguration())
    stream = files.create(path)
    stream.write(content)
    stream.close()
    context.addFile(files.makeQualified(path).toString())
    return name
