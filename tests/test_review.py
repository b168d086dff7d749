"""Suspect labels, confidence thresholds and the review of new scores."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabwise.jobs import deliveries, habits


def test_lists_beside_the_delivery_report(spark):
    log = spark.createDataFrame([(1, 10, 1), (1, 10, 2), (1, 11, 1), (2, 10, 3), (2, 12, 3)], "delivery_id long, response_id long, delivered_at long")
    matched = deliveries.match_deliveries(log, spark.createDataFrame([(10,), (10,), (13,)], "_c0 long"))
    assert sorted(map(tuple, matched.where("not arrived").select("delivery_id", "response_id").collect())) == [(1, 11), (2, 12)]
    assert [r["response_id"] for r in matched.where("held_by = 0").collect()] == [13]
    assert sorted(map(tuple, deliveries.delivery_report(matched).fillna(0).collect())) == [(0, 0, 0, 1, 0, 0), (1, 2, 2, 1, 1, 1), (2, 3, 2, 1, 1, 1)]


def test_risk_without_comparison_is_null(spark):
    rows = spark.createDataFrame([("x", "m", True), ("x", "m", False), (None, "m", True)], "v string, s string, case boolean")
    found = habits.risk_by_value(rows, {"v": F.col("v")}, [F.col("s")], F.col("case")).collect()
    assert [tuple(r) for r in found] == [("v", "x", 2, 0.5, None)]
