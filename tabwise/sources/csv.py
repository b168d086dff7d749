"""Comma-separated files with a header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, paths: str | Sequence[str], *, schema: T.StructType | str | None = None,
             infer_schema: bool = True, comment: str | None = "#",
             null_value: str = "NA") -> DataFrame:
    """Read CSV files that have the same columns, in any order, each with a header line.

    Columns are matched by the header of their own file, and header lines that
    are repeated further down are left out. Without ``schema`` the types are
    inferred from the content, which costs one extra pass over the files;
    production reads should pass the schema. Quoted fields may contain commas,
    and ``""`` inside quotes is a quote.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)

    def reader(header: bool):
        options = {"header": str(header).lower(), "sep": ",", "quote": '"', "escape": '"', "nullValue": null_value,
                   "mode": "PERMISSIVE", "ignoreTrailingWhiteSpace": "true"} | ({"comment": comment} if comment else {})
        return spark.read.options(**options)

    named = reader(True).csv(paths)
    in_files = reader(True).option("recursiveFileLookup", "true").csv(paths).columns  # each read lists all files
    folders = [c for c in named.columns if c not in in_files]
    names = [c for c in named.columns if c not in folders]
    width = T.StructType([T.StructField(f"_f{i}", T.StringType()) for i in range(len(names))])
    rows = reader(False).schema(width).csv(paths).select(
        *folders, F.col("_metadata.file_path").alias("_file"), F.array(*[F.col(f.name) for f in width]).alias("_fields"))

    # An unnamed column is empty in the header, and may carry the file's byte-order mark.
    titles = F.transform("_fields", lambda f, i: F.coalesce(
        F.nullif(F.replace(f, F.lit("﻿"), F.lit("")), F.lit("")), F.concat(F.lit("_c"), i.cast("string"))))
    wanted = F.array(*[F.lit(n.replace("﻿", "") or "_c0") for n in names])
    marked = rows.withColumn("_titles", titles).withColumn("_header", F.array_sort("_titles") == F.array_sort(wanted))
    heads = marked.where("_header").groupBy("_file").agg(F.first("_titles").alias("_head"))
    data = marked.where("not _header").join(heads, "_file", "left").withColumn("_head", F.coalesce("_head", wanted))
    clean = [n.replace("﻿", "") or "_c0" for n in names]
    strings = data.select(*folders, *[F.get("_fields", (F.array_position("_head", n) - 1).cast("int")).alias(n) for n in clean])
    if schema is not None:
        fields = (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).fields
        return strings.select(*folders, *[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in fields])
    return _typed(strings, clean) if infer_schema else strings


#: How the values of each type are written; the first type that takes all values of a column wins.
_WRITTEN = {
    "int": r"^\s*[+-]?[0-9]+\s*$",
    "bigint": r"^\s*[+-]?[0-9]+\s*$",
    "double": r"[0-9]|^\s*(NaN|[+-]?Inf)\s*$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?$",
    "boolean": "(?i)^(true|false)$",
}


def _typed(strings: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each column in the first type of ``_WRITTEN`` that takes all of its values, or else as text.

    Dates among timestamps are timestamps, whole numbers among others are
    doubles, and any other mixture is text, as is a column without values.
    """
    def fits(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        return F.count_if(value.rlike(_WRITTEN[kind]) & value.try_cast(kind).isNotNull())

    found = strings.agg(*[x for i, n in enumerate(names) for x in (
        F.count(f"`{n}`").alias(f"n{i}"), *[fits(n, k).alias(f"{k}{i}") for k in _WRITTEN])]).first()
    kinds = {n: next((k for k in _WRITTEN if 0 < found[f"n{i}"] == found[f"{k}{i}"]), "string") for i, n in enumerate(names)}
    return strings.select(*[F.col(f"`{c}`").cast(kinds[c]).alias(c) if c in kinds else F.col(f"`{c}`") for c in strings.columns])
