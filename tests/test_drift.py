"""Predictions by group: counts and shares must add up to the whole batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabwise.jobs import drift, modeling


def test_drift_by_site(spark, small_dir):
    rows = drift.score_drift_by_site(spark, small_dir).cache()
    train = spark.read.parquet(f"{small_dir}/survey_train.parquet")
    new = spark.read.parquet(f"{small_dir}/survey_new.parquet")
    sites = train.select("site_id").union(new.select("site_id")).distinct().count()
    assert rows.count() == sites * train.select("NObeyesdad").distinct().count()
    per_site = rows.groupBy("site_id").agg(F.sum("new_share").alias("s"), F.sum("drift").alias("d"), F.max("train_rows").alias("t"),
                                           F.max("new_rows").alias("n")).collect()
    assert sum(r["t"] for r in per_site) == train.count() and sum(r["n"] for r in per_site) == new.count()
    assert all(r["s"] == pytest.approx(1) for r in per_site if r["n"])
    assert all(r["d"] == pytest.approx(0, abs=1e-9) if r["n"] and r["t"] else r["d"] is None for r in per_site)


def test_accuracy_by_group(spark, small_dir):
    rows = drift.accuracy_by_group(spark, small_dir).collect()
    labelled = modeling.score_new_batch(spark, small_dir).where("label IS NOT NULL")
    n, hits = labelled.count(), labelled.where("predict = label").count()
    for grouping in ("region", "channel", "gender"):
        own = [r for r in rows if r["grouping"] == grouping]
        assert sum(r["row_count"] for r in own) == n
        assert sum(r["row_count"] * r["accuracy"] for r in own) == pytest.approx(hits)
