"""Compare candidate classifiers on one keyed split and keep the winner.

The prepared, assembled rows are persisted once and reused by every fit and
evaluation, then released. Each candidate is scored on both splits in one
aggregation grouped by split. The leaderboard is tiny and collected before
the cache is released.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.operators import models as M
from tabwise.operators.features import ColumnScaler, QuantileBinner, assembler
from tabwise.operators.metrics import auc_value, confusion_matrix, report_from_confusion
from tabwise.plans.preparation import NonNegativeFeatures, PreparationModel, label_name

#: Prefix of prepared answers inside scoring pipelines, which keep raw columns.
FEATURE_PREFIX = "_f_"

LEADERBOARD_SCHEMA = "position int, model string, metric string, train_score double, test_score double"


@dataclass
class Comparison:
    """Result of :func:`compare_models`."""

    leaderboard: list[tuple]
    models: dict[str, PipelineModel] = field(default_factory=dict)
    metric: str = "accuracy"

    def frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.leaderboard, LEADERBOARD_SCHEMA)

    def best(self) -> tuple:
        """Highest test score; the earliest position wins a tie."""
        return min(self.leaderboard, key=lambda r: (-(r[4] if r[4] is not None else -1.0), r[0]))


#: Candidates that see clamped answers. Entry slips (a height in centimetres, a
#: weight typed ten times over) steer an unregularized model over several classes.
CLAMPED = ("logistic_regression",)

#: Candidates that read all rows again and again to fit weights. The most frequent
#: category of an answer is 0, so most rows would be kept as sparse vectors, which take
#: twice as long to multiply. Centred answers are dense and have the same best weights.
CENTRED = ("logistic_regression", "one_vs_rest")


def input_kind(name: str) -> str:
    """Which answers a candidate sees: ``clamped`` (and centred), ``centred``, ``binned`` or ``plain``."""
    return "binned" if name in M.TREE_MODELS else "clamped" if name in CLAMPED else "centred" if name in CENTRED else "plain"


def feature_stages(prep: PreparationModel, prepared_train: DataFrame, scaling: str | None, *, binned: bool = False,
                   centred: bool = False):
    """Stages fitted on training rows: the optional scalers and binner, and the assembler."""
    cols = prep.feature_names()
    stages = []
    if scaling is not None:
        stages.append(ColumnScaler(inputCols=cols, method=scaling, constantValue=0.0).fit(prepared_train))
    if centred and scaling != "standard":
        stages.append(ColumnScaler(inputCols=cols, method="standard", constantValue=0.0).fit(PipelineModel(stages).transform(prepared_train)))
    if binned:
        numbers = [c for c in cols if c not in prep.categorical_names()]
        stages.append(QuantileBinner(inputCols=numbers).fit(PipelineModel(stages).transform(prepared_train)))
    stages.append(assembler(cols))
    return stages


def _assembled(first: list, data: DataFrame, scaling: str | None, label_fn, kinds: Sequence[str]) -> dict[str, tuple[list, DataFrame]]:
    """For each kind of input, all stages up to the feature vector and the persisted vectors of ``data``.

    ``first`` ends with the preparation.
    """
    prep = first[-1]
    prepared = PipelineModel(first).transform(data)
    if label_fn is not None:
        prepared = prepared.withColumn("label", label_fn)
    # The prepared rows feed the scaler and the assembly: keep the needed
    # columns once instead of preparing the raw table each time.
    prepared = prepared.select(prep.get("key"), "split", *prep.feature_names(), "label").persist(StorageLevel.MEMORY_AND_DISK)
    made = {}
    try:
        for kind in kinds:
            stages = feature_stages(prep, prepared.where(F.col("split") == "train"), scaling, binned=kind == "binned",
                                    centred=kind in ("centred", "clamped"))
            features = PipelineModel(stages).transform(prepared).select(
                prep.get("key"), "split", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
            features.count()
            made[kind] = first + stages, features
    finally:
        prepared.unpersist()
    return made


def fit_classifier(first: Sequence, train: DataFrame, name: str, *, label_fn=None) -> PipelineModel:
    """Fit one candidate on the raw rows of ``train``.

    ``first`` holds the fitted stages up to the preparation; they become part
    of the pipeline, which therefore scores raw rows.
    """
    prep = first[-1].with_prefix(FEATURE_PREFIX)
    first = [*first[:-1], prep]
    prepared = PipelineModel(first).transform(train)
    if label_fn is not None:
        prepared = prepared.withColumn("label", label_fn)
    # Binning and fitting read the prepared answers again and again.
    prepared = prepared.select(*prep.feature_names(), "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stages = feature_stages(prep, prepared, None, binned=input_kind(name) == "binned", centred=name in CENTRED)
        if name == "naive_bayes":
            stages.append(NonNegativeFeatures())
        features = PipelineModel(stages).transform(prepared).select("features", "label")
        model = M.build(name, max_bins=prep.max_category_count()).fit(features)
    finally:
        prepared.unpersist()
    return PipelineModel([*first, *stages, model])


def compare_models(prep: PreparationModel, data: DataFrame, candidates: Sequence[str], *,
                   scaling: str | None = None, metric: str = "accuracy",
                   label_fn=None, clamped: Sequence = (), parallelism: int = 4) -> Comparison:
    """Fit each candidate on the training rows of ``data`` and score both splits.

    ``data`` is the raw table with a ``split`` column. ``label_fn`` may
    replace the prepared label (for example by a two-class label). With
    ``metric='auc'`` candidates are ranked by the area under ROC of their
    class-1 score; otherwise by accuracy. ``clamped`` holds the two fitted
    stages, clamping and preparation, that the candidates in CLAMPED start with. Up to ``parallelism`` candidates
    are fitted at the same time.
    """
    kinds = {name: "centred" if input_kind(name) == "clamped" and not clamped else input_kind(name) for name in candidates}
    starts = [([prep.with_prefix(FEATURE_PREFIX)], sorted(set(kinds.values()) - {"clamped"}))]
    if "clamped" in kinds.values():
        starts.append(([clamped[0], clamped[1].with_prefix(FEATURE_PREFIX)], ["clamped"]))
    # Each takes many short passes with planning in between, so they are made side by side.
    with ThreadPoolExecutor(max_workers=len(starts)) as pool:
        made = list(pool.map(lambda start: _assembled(start[0], data, scaling, label_fn, start[1]), starts))
    inputs = {kind: found for part in made for kind, found in part.items()}
    max_bins = prep.max_category_count()

    def fit_and_score(pos: int, name: str):
        stages, features = inputs[kinds[name]]
        train = features.where(F.col("split") == "train")
        est = M.build(name, max_bins=max_bins)
        extra = [NonNegativeFeatures()] if name == "naive_bayes" else []
        model = est.fit(extra[0].transform(train) if extra else train)
        scored = PipelineModel(extra + [model]).transform(features)
        if metric == "auc":
            tr = auc_value(scored.where(F.col("split") == "train"), "label", "rawPrediction")
            te = auc_value(scored.where(F.col("split") == "test"), "label", "rawPrediction")
        else:
            got = {r["split"]: r["acc"] for r in scored.groupBy("split").agg(
                F.avg((F.col("label") == F.col("predict")).cast("double")).alias("acc")).collect()}
            tr, te = got.get("train"), got.get("test")
        return (pos, name, metric, tr, te), PipelineModel(stages + extra + [model])

    try:
        # Candidates are independent; fitting them side by side keeps cores
        # busy while each iterative fit waits on its own small jobs.
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(candidates)))) as pool:
            done = list(pool.map(lambda args: fit_and_score(*args), enumerate(candidates, start=1)))
    finally:
        for _, features in inputs.values():
            features.unpersist()
    board = [row for row, _ in done]
    fitted = {row[1]: model for row, model in done}
    return Comparison(board, fitted, metric)


def winner_reports(prep: PreparationModel, model: PipelineModel, data: DataFrame):
    """Confusion matrix and classification report of ``model`` on test rows,
    with class names. The matrix is cached; release it after use."""
    scored = model.transform(data.where(F.col("split") == "test"))
    named = scored.select(label_name(prep, "label").alias("label"), label_name(prep, "predict").alias("predict"))
    cm = confusion_matrix(named).cache()
    return cm, report_from_confusion(cm)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def preparation_of(model: PipelineModel) -> PreparationModel:
    for stage in model.stages:
        if isinstance(stage, PreparationModel):
            return stage
    raise ValueError("the model holds no preparation stage")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a saved preparation and classifier; the result is ``predict``.

    Score columns already present are replaced, so scoring a scored table
    again gives the same result.
    """
    from tabwise.plans.preparation import SCORE_COLUMNS
    clean = df.drop(*[c for c in SCORE_COLUMNS if c in df.columns])
    return model.transform(clean)
