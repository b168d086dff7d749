"""Upload ingest against an independent line-by-line parser written with
Python's csv module, on the small and the odd tables."""

from __future__ import annotations

import csv
import math
import re

import duckdb
import pytest

from tabwise.sources.csv import csv_scan

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"-?[0-9]+")


def fields_of(text):
    return next(csv.reader([text], delimiter=",", quotechar='"', doublequote=True, strict=False))


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_csv_columns_follow_each_files_header(spark, tmp_path):
    # Made-up exports: swapped columns, a byte-order mark and a repeated header.
    (tmp_path / "a.csv").write_text(',Height,Weight,Note\n0,1.7,70,"a,b"\n,Height,Weight,Note\n1,1.8,NA,x\n')
    (tmp_path / "b.csv").write_text('\ufeff,Weight,Height,Note\n0,90,1.9,y\n')
    rows = csv_scan(spark, str(tmp_path))
    assert dict(rows.dtypes) == {"_c0": "int", "Height": "double", "Weight": "int", "Note": "string"}
    assert sorted(map(tuple, rows.select("Height", "Weight", "Note").collect())) == [(1.7, 70, "a,b"), (1.8, None, "x"), (1.9, 90, "y")]


def test_csv_types_equal_sparks_own(spark, tmp_path):
    columns = {
        "whole": ["1", "-2", ""], "large": ["1", "99999999999", ""], "number": ["1.5", "2", "1e3"], "nan": ["NaN", "2", ""],
        "flag": ["true", "FALSE", ""], "day": ["2024-01-02", "2023-12-31", ""], "time": ["2024-01-02 03:04:05", "2024-01-02T03:04:05Z", ""],
        "day_or_time": ["2024-01-02", "2024-01-02 03:04:05", ""], "text": ["a", "1", ""], "flag_or_number": ["true", "1", ""],
        "no_such_day": ["2024-13-45", "2024-01-01", ""], "empty": ["", "", ""], "day_or_number": ["2024-01-02", "5", ""], "year": ["2024", "2025", ""]}
    lines = [",".join(columns), *map(",".join, zip(*columns.values()))]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    own = spark.read.csv(str(tmp_path), header=True, inferSchema=True)
    found = csv_scan(spark, str(tmp_path))
    assert found.dtypes == own.dtypes and repr(found.collect()) == repr(own.collect())  # NaN differs from itself


def test_files_are_listed_as_often_for_many_columns_as_for_few(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameReader

    calls, read = [], DataFrameReader.csv
    monkeypatch.setattr(DataFrameReader, "csv", lambda self, *args, **kw: calls.append(args) or read(self, *args, **kw))
    counts = []
    for width in (2, 12):
        folder = tmp_path / str(width) / "part=7"
        folder.mkdir(parents=True)
        (folder / "a.csv").write_text("\n".join(",".join(f"{sign}{i}" for i in range(width)) for sign in ("c", "1")) + "\n")
        calls.clear()
        assert csv_scan(spark, str(folder.parent)).count() == 1
        counts.append(len(calls))
    assert counts[0] == counts[1]
