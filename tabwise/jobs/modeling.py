"""Model jobs: single classifiers, comparisons, selection and scoring.

All models share the preparation fitted on the training file's training
rows (see :func:`tabwise.jobs.features.fitted_preparation`). A comparison
saves its leaderboard, the winning pipeline and the winner's test reports
under the work folder, keyed by the input files; later jobs reuse them
instead of training again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.operators import models as M
from tabwise.operators.metrics import accuracy as accuracy_of
from tabwise.operators.metrics import confusion_matrix, report_from_confusion
from tabwise.operators.profile import task_for_labels
from tabwise.plans.preparation import label_name
from tabwise.plans.selection import (
    Comparison, compare_models as compare, fit_classifier, input_kind, load_model, preparation_of, save_model, score,
    winner_reports,
)
from tabwise.jobs.features import clamped_preparation, fitted_preparation, split_training_file
from tabwise.jobs.survey import KEY, LABEL, NEW, TRAIN, finish, finished, is_obese, load, path_exists, state_dir

MULTICLASS = list(M.MULTICLASS_CANDIDATES)
BINARY = list(M.BINARY_CANDIDATES)


def _obese_label(prep):
    return is_obese(label_name(prep, "label")).cast("double")


def _fit_one(spark: SparkSession, folder: str, name: str, *, binary: bool = False) -> PipelineModel:
    """Fit one candidate on the training rows; the pipeline includes the preparation."""
    first = clamped_preparation(spark, folder) if input_kind(name) == "clamped" else [fitted_preparation(spark, folder)]
    train = split_training_file(spark, folder).where(F.col("split") == "train")
    return fit_classifier(first, train, name, label_fn=_obese_label(first[-1]) if binary else None)


def _test_predictions(spark: SparkSession, folder: str, name: str, *, binary: bool = False) -> DataFrame:
    model = _fit_one(spark, folder, name, binary=binary)
    prep = preparation_of(model)
    test = split_training_file(spark, folder).where(F.col("split") == "test")
    scored = model.transform(test)
    label = _obese_label(prep) if binary else F.col("label")
    return scored.select(KEY, label.alias("label"), F.col("predict").cast("double"))


def naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes (negatives raised to 0): test-row predictions."""
    return _test_predictions(spark, folder, "naive_bayes")


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-5 Gini tree, answers as categories: test-row predictions."""
    return _test_predictions(spark, folder, "decision_tree")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """20-tree random forest: test-row predictions."""
    return _test_predictions(spark, folder, "random_forest")


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Unregularized multinomial logistic regression on clamped answers: test-row predictions."""
    return _test_predictions(spark, folder, "logistic_regression")


def one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """One logistic model per class of obese-or-not: test-row predictions."""
    return _test_predictions(spark, folder, "one_vs_rest", binary=True)


def gradient_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees on obese-or-not: test-row predictions."""
    return _test_predictions(spark, folder, "gradient_boosted_trees", binary=True)


def linear_svc(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVM on obese-or-not: test-row predictions."""
    return _test_predictions(spark, folder, "linear_svc", binary=True)


def logistic_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved logistic-regression pipeline, fitted once per input."""
    path = state_dir(spark, folder, "models/logistic_regression")
    if finished(spark, path):
        return load_model(path)
    model = _fit_one(spark, folder, "logistic_regression")
    save_model(model, path)
    finish(spark, path)
    return model


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """The new batch scored by the saved logistic-regression pipeline: the
    predicted label index per row."""
    model = logistic_model(spark, folder)
    return score(model, load(spark, folder, NEW)).select(KEY, F.col("predict").cast("double"))


# -- comparisons ------------------------------------------------------------

_BOARD = "position int, model string, metric string, train_score double, test_score double"


def comparison(spark: SparkSession, folder: str, scaling: str | None = None, *, binary: bool = False) -> str:
    """Run (or reuse) a comparison; returns its state folder.

    The folder holds ``leaderboard`` (Parquet), ``winner`` (the fitted
    pipeline), and the winner's test-row ``confusion`` and ``report``.
    """
    tag = "binary" if binary else (scaling or "unscaled")
    path = state_dir(spark, folder, f"comparisons/{tag}")
    if path_exists(spark, f"{path}/_COMPLETE"):
        return path
    prep = fitted_preparation(spark, folder)
    data = split_training_file(spark, folder)
    if binary:
        result = compare(prep, data, BINARY, metric="auc", label_fn=_obese_label(prep))
    elif task_for_labels(data, LABEL) == "binary":
        # Two labels call for the two-class candidates, ranked by AUC.
        result = compare(prep, data, BINARY, scaling=scaling, metric="auc")
    else:
        cands = MULTICLASS if scaling != "standard" else ["naive_bayes_gaussian"] + MULTICLASS[1:]
        result = compare(prep, data, cands, scaling=scaling, clamped=clamped_preparation(spark, folder))
    _save_comparison(spark, path, prep, result, data, binary)
    return path


def _save_comparison(spark, path, prep, result: Comparison, data, binary):
    result.frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/leaderboard")
    best = result.best()
    winner = result.models[best[1]]
    save_model(winner, f"{path}/winner")
    if not binary:
        cm, report = winner_reports(prep, winner, data)
        cm.coalesce(1).write.mode("overwrite").parquet(f"{path}/confusion")
        report.coalesce(1).write.mode("overwrite").parquet(f"{path}/report")
        cm.unpersist()
    spark.createDataFrame([(best[1],)], "winner string").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/_COMPLETE")


def leaderboard(spark: SparkSession, folder: str, scaling: str | None = None, *, binary: bool = False) -> DataFrame:
    path = comparison(spark, folder, scaling, binary=binary)
    return spark.read.schema(_BOARD).parquet(f"{path}/leaderboard")


def _accuracy_board(spark, folder, scaling):
    return leaderboard(spark, folder, scaling).orderBy("position").select(
        "position", "model", F.col("train_score").alias("train_accuracy"),
        F.col("test_score").alias("test_accuracy"))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """The four default classifiers on unscaled prepared answers: training and
    test accuracy of each."""
    return leaderboard(spark, folder, None).orderBy("position")


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison's winner: highest test score, earliest on a tie. The
    test rows also chose it, so its test score is optimistic."""
    board = leaderboard(spark, folder, None)
    return (board.orderBy(F.desc("test_score"), "position").limit(1)
                 .select("position", "model", "train_score", "test_score"))


def train_minmax_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 1: min-max scaled features, four classifiers compared."""
    return _accuracy_board(spark, folder, "minmax")


def train_standard_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 2: standardized features, gaussian naive Bayes first."""
    return _accuracy_board(spark, folder, "standard")


def train_unscaled_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 3: unscaled features; the winner is kept for scoring."""
    return _accuracy_board(spark, folder, None)


def binary_obesity_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Obese against not obese: one-vs-rest, boosted trees and linear SVM
    ranked by area under ROC."""
    return leaderboard(spark, folder, binary=True).orderBy("position").select(
        "position", "model", F.col("train_score").alias("train_auc"), F.col("test_score").alias("test_auc"))


def winner_path(spark: SparkSession, folder: str) -> str:
    """Saved pipeline of the unscaled comparison's winner."""
    return f"{comparison(spark, folder, None)}/winner"


def winner_reports_frames(spark: SparkSession, folder: str, scaling: str | None = None):
    """The saved confusion matrix and classification report of a comparison's
    winner on test rows, with class names."""
    path = comparison(spark, folder, scaling)
    return spark.read.parquet(f"{path}/confusion"), spark.read.parquet(f"{path}/report")


def score_new_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The new batch scored by the saved pass-3 winner.

    Features are found by name; nothing is refitted on the new rows. The
    scored rows are written to a table, and accuracy, the confusion matrix
    and the classification report of the labelled rows are written beside it.
    """
    model = load_model(winner_path(spark, folder))
    prep = preparation_of(model)
    new = load(spark, folder, NEW)
    scored = score(model, new).select(KEY, label_name(prep, "predict").alias("predict"),
                                      F.col(LABEL).alias("label"))
    out_dir = state_dir(spark, folder, "scored_new", names=(TRAIN, NEW))
    scored.write.mode("overwrite").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    labelled = rows.where(F.col("label").isNotNull())
    accuracy_of(labelled).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    matrix = confusion_matrix(labelled)
    matrix.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/confusion")
    report_from_confusion(matrix).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report")
    return rows
