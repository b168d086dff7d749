"""Classifier factories with the library's defaults.

Every estimator that takes a seed gets one, so results do not change between
processes. Trees that see nominal features need at least as many bins as
the largest category count; ``max_bins`` is raised accordingly.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, NaiveBayes, OneVsRest,
    RandomForestClassifier,
)

SEED = 707
#: Fewest bins of a tree model.
MIN_BINS = 32


def _grouped_freely(max_bins: int) -> int:
    """The most categories of which a tree over several classes tries every grouping."""
    return int(math.log2(max(MIN_BINS, max_bins) // 2 + 1) + 1)


def ordered_category_count(count: int, max_bins: int) -> int:
    """The number of values to declare for a nominal feature that has ``count``.

    With more bins, Spark's trees try every grouping of features with more
    categories, and each row is counted in all of them: up to as many as
    there are bins. One feature with many categories would so slow down all
    others. Features that are not tried this way with the fewest bins declare
    enough unused values to have their categories put in order instead.
    """
    return count if count <= _grouped_freely(MIN_BINS) else max(count, _grouped_freely(max_bins) + 1)


def naive_bayes(model_type: str = "multinomial", **kw) -> NaiveBayes:
    """Naive Bayes with additive smoothing 1; multinomial needs inputs >= 0."""
    return NaiveBayes(modelType=model_type, smoothing=1.0, **kw)


def decision_tree(max_bins: int = MIN_BINS, **kw) -> DecisionTreeClassifier:
    """One Gini tree, depth 5."""
    return DecisionTreeClassifier(maxDepth=5, maxBins=max(MIN_BINS, max_bins), impurity="gini", seed=SEED, **kw)


def random_forest(max_bins: int = MIN_BINS, **kw) -> RandomForestClassifier:
    """20 Gini trees of depth 5, square root of the features tried per split."""
    return RandomForestClassifier(numTrees=20, maxDepth=5, maxBins=max(MIN_BINS, max_bins), impurity="gini",
                                  featureSubsetStrategy="sqrt", seed=SEED, **kw)


def logistic_regression(**kw) -> LogisticRegression:
    """Unregularized logistic regression with an intercept; multinomial above two classes."""
    return LogisticRegression(maxIter=100, regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                              family="auto", **kw)


def one_vs_rest(**kw) -> OneVsRest:
    """One unregularized binary logistic model per class; the highest score wins."""
    return OneVsRest(classifier=LogisticRegression(maxIter=100, regParam=0.0), **kw)


def gradient_boosted_trees(max_bins: int = MIN_BINS, **kw) -> GBTClassifier:
    """20 boosting rounds of depth-5 trees, step 0.1; two classes only."""
    return GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1, maxBins=max(MIN_BINS, max_bins), seed=SEED, **kw)


def linear_svc(**kw) -> LinearSVC:
    """Linear SVM with no regularization, at most 100 iterations; two classes only."""
    return LinearSVC(maxIter=100, regParam=0.0, **kw)


#: Candidates in comparison order for each task.
MULTICLASS_CANDIDATES = ("naive_bayes", "decision_tree", "random_forest", "logistic_regression")
BINARY_CANDIDATES = ("one_vs_rest", "gradient_boosted_trees", "linear_svc")

FACTORIES = {
    "naive_bayes": naive_bayes, "naive_bayes_gaussian": lambda **kw: naive_bayes("gaussian", **kw),
    "decision_tree": decision_tree, "random_forest": random_forest,
    "logistic_regression": logistic_regression, "one_vs_rest": one_vs_rest,
    "gradient_boosted_trees": gradient_boosted_trees, "linear_svc": linear_svc,
}

TREE_MODELS = {"decision_tree", "random_forest", "gradient_boosted_trees"}


def build(name: str, *, max_bins: int = MIN_BINS, features: str = "features", label: str = "label",
          prediction: str = "predict"):
    """The named classifier reading ``features`` and ``label`` and writing ``prediction``."""
    if name not in FACTORIES:
        raise ValueError(f"unknown model: {name!r}")
    kw = {"featuresCol": features, "labelCol": label, "predictionCol": prediction}
    if name in TREE_MODELS:
        return FACTORIES[name](max_bins=max_bins, **kw)
    return FACTORIES[name](**kw)
