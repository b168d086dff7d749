"""Model jobs on the mid-sized tables: accuracy floors, selection, saved
pipelines, row-by-row scoring and a closed-form check of naive Bayes."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from tabwise.jobs import modeling
from tabwise.jobs.features import prepare_training_table, split_training_file
from tabwise.plans.selection import load_model, preparation_of, score


def hit_rate(df):
    return df.agg(F.avg((F.col("label") == F.col("predict")).cast("double"))).first()[0]


@pytest.mark.parametrize("name,floor", [("naive_bayes", 0.2), ("decision_tree", 0.5), ("random_forest", 0.3),
                                        ("logistic_regression", 0.75), ("one_vs_rest", 0.8),
                                        ("gradient_boosted_trees", 0.85), ("linear_svc", 0.75)])
def test_single_model_floors(spark, mid_dir, name, floor):
    df = getattr(modeling, name)(spark, mid_dir)
    assert df.columns == ["_c0", "label", "predict"]
    assert hit_rate(df) >= floor
    test_rows = split_training_file(spark, mid_dir).where("split = 'test'").count()
    assert df.count() == test_rows


@pytest.mark.parametrize("scaling", [None, "minmax", "standard"])
def test_comparisons(spark, mid_dir, scaling):
    board = {r["model"]: r for r in modeling.leaderboard(spark, mid_dir, scaling).collect()}
    assert board["logistic_regression"]["test_score"] >= 0.75
    for r in board.values():
        assert 0.0 <= r["train_score"] <= 1.0 and 0.0 <= r["test_score"] <= 1.0
    first = "naive_bayes_gaussian" if scaling == "standard" else "naive_bayes"
    assert sorted(board, key=lambda m: board[m]["position"])[0] == first


def test_logistic_regression_reads_dense_answers(spark, mid_dir):
    rows = modeling.logistic_model(spark, mid_dir).transform(spark.read.parquet(f"{mid_dir}/survey_train.parquet").limit(200))
    assert {type(r["features"]) for r in rows.select("features").collect()} == {DenseVector}


def test_best_model_is_a_leaderboard_row(spark, mid_dir):
    best = modeling.select_best_model(spark, mid_dir).first()
    rows = modeling.compare_models(spark, mid_dir).collect()
    top = max(rows, key=lambda r: (r["test_score"], -r["position"]))
    assert (best["position"], best["model"], best["test_score"]) == (top["position"], top["model"], top["test_score"])


def test_binary_branch(spark, mid_dir):
    board = {r["model"]: r for r in modeling.binary_obesity_compare(spark, mid_dir).collect()}
    assert list(board) == ["one_vs_rest", "gradient_boosted_trees", "linear_svc"]
    assert board["gradient_boosted_trees"]["test_auc"] >= 0.85


def test_saved_winner_scores_rows_independently_and_repeatably(spark, mid_dir):
    model = load_model(modeling.winner_path(spark, mid_dir))
    new = spark.read.parquet(f"{mid_dir}/survey_new.parquet")
    whole = {r["_c0"]: r["predict"] for r in score(model, new).select("_c0", "predict").collect()}
    part = new.where(F.col("_c0") % 5 == 0)
    alone = {r["_c0"]: r["predict"] for r in score(model, part).select("_c0", "predict").collect()}
    assert alone and all(whole[k] == v for k, v in alone.items())
    twice = score(model, score(model, part)).select("_c0", "predict").collect()
    assert {r["_c0"]: r["predict"] for r in twice} == alone


def test_score_new_batch(spark, mid_dir):
    rows = modeling.score_new_batch(spark, mid_dir)
    assert rows.columns == ["_c0", "predict", "label"]
    assert rows.count() == spark.read.parquet(f"{mid_dir}/survey_new.parquet").count()
    assert hit_rate(rows.where("label IS NOT NULL")) >= 0.7
    labels = set(preparation_of(load_model(modeling.winner_path(spark, mid_dir))).label_names())
    assert {r[0] for r in rows.select("predict").distinct().collect()} <= labels


def test_naive_bayes_matches_closed_form(spark, mid_dir):
    model = modeling._fit_one(spark, mid_dir, "naive_bayes")
    data = split_training_file(spark, mid_dir)
    train = prepare_training_table(spark, mid_dir).where("split = 'train'").toPandas()
    x = np.maximum(train.drop(columns=["_c0", "split", "label"]).to_numpy(float), 0)
    y = train["label"].to_numpy().astype(int)
    k, d = int(y.max()) + 1, x.shape[1]
    n = len(y)
    log_prior = np.array([math.log((np.sum(y == c) + 1.0) / (n + k)) for c in range(k)])
    sums = np.array([x[y == c].sum(axis=0) for c in range(k)])
    log_theta = np.log((sums + 1.0) / (sums.sum(axis=1, keepdims=True) + d))
    test = model.transform(data.where("split = 'test'")).select(
        vector_to_array("features").alias("x"), "predict").toPandas()
    xt = np.vstack(test["x"].to_numpy())
    expected = np.argmax(log_prior + xt @ log_theta.T, axis=1)
    assert (expected == test["predict"].to_numpy().astype(int)).mean() > 0.999


def test_a_training_file_in_one_row_group_is_dealt_to_all_tasks(spark, mid_dir, tmp_path, monkeypatch):
    from tabwise.jobs import features

    spark.read.parquet(f"{mid_dir}/survey_train.parquet").coalesce(1).write.parquet(f"{tmp_path}/survey_train.parquet")
    monkeypatch.setattr(features, "PART_ROWS", 500, raising=False)
    rows = split_training_file(spark, str(tmp_path))
    given = spark.read.parquet(f"{tmp_path}/survey_train.parquet")
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= sum(sizes) / 3
    assert rows.drop("split").columns == given.columns
    assert rows.drop("split").exceptAll(given).isEmpty() and rows.count() == given.count()


def test_clamping_leaves_the_dictionaries_as_they_are(spark, mid_dir, monkeypatch):
    from tabwise.jobs import features
    from tabwise.jobs.features import fit_clamped, fitted_preparation

    data, prep = split_training_file(spark, mid_dir), fitted_preparation(spark, mid_dir)
    fences, fresh = fit_clamped(data)
    monkeypatch.setattr(features, "fit_preparation", None)  # nothing is counted again
    again, kept = fit_clamped(data, prep)
    assert again.get("fences") == fences.get("fences")
    for name in ("modes", "dictionaries", "labels", "answers"):
        assert kept.get(name) == fresh.get(name)
    assert kept.get("means") == pytest.approx(fresh.get("means")) != prep.get("means")
