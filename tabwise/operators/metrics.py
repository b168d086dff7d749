"""Classification metrics from one distributed count of (label, predict) pairs.

Nothing proportional to the row count reaches the driver: accuracy is an
average, the confusion matrix is at most classes x classes rows, and the
report is derived from the matrix.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions import col
from tabwise.session import work_dir


def accuracy(df: DataFrame, label: str = "label", predict: str = "predict") -> DataFrame:
    """``(accuracy, row_count)``: share of rows whose prediction equals the
    label; NULL accuracy on no rows."""
    hit = (col(label) == col(predict)).cast("double")
    return df.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("row_count"))


def accuracy_value(df: DataFrame, label: str = "label", predict: str = "predict") -> float | None:
    return accuracy(df, label, predict).first()["accuracy"]


def class_support(df: DataFrame, label: str = "label") -> DataFrame:
    """``(label, support)``: rows per non-null label."""
    return (df.where(col(label).isNotNull()).groupBy(col(label).alias("label"))
              .agg(F.count(F.lit(1)).alias("support")))


def pair_counts(df: DataFrame, label: str = "label", predict: str = "predict") -> DataFrame:
    return (df.groupBy(col(label).alias("label"), col(predict).alias("predict"))
              .agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(df: DataFrame, label: str = "label", predict: str = "predict") -> DataFrame:
    """``(label, predict, n)`` for every ordered pair of classes seen on
    either side, unseen pairs with 0; the cells sum to the row count."""
    work_dir(df.sparkSession)
    counts = pair_counts(df, label, predict).checkpoint()  # the rows are read once, here
    seen = counts.select("label").union(counts.select("predict")).distinct().collect()
    classes = sorted((r[0] for r in seen), key=lambda v: (v is None, v))
    spark = df.sparkSession
    dtype = counts.schema["label"].dataType.simpleString()
    # One row per class; the executors expand each into its matrix row.
    rows = spark.createDataFrame([(c,) for c in classes], f"label {dtype}")
    others = F.array(*[F.lit(c).cast(dtype) for c in classes])
    grid = rows.select("label", F.explode(others).alias("predict"))
    return (grid.join(F.broadcast(counts), ["label", "predict"], "left")
                .select("label", "predict", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def classification_report(df: DataFrame, label: str = "label", predict: str = "predict") -> DataFrame:
    """Precision, recall, F1 and support per class, then ``accuracy``,
    ``macro avg`` and ``weighted avg`` rows. A 0/0 ratio counts as 0."""
    return report_from_confusion(confusion_matrix(df, label, predict))


def report_from_confusion(cm: DataFrame) -> DataFrame:
    """The classification report of a dense ``(label, predict, n)`` matrix."""
    tp = cm.where(F.col("label") == F.col("predict")).select(F.col("label").alias("cls"), F.col("n").alias("tp"))
    actual = cm.groupBy(F.col("label").alias("cls")).agg(F.sum("n").alias("support"))
    guessed = cm.groupBy(F.col("predict").alias("cls")).agg(F.sum("n").alias("guessed"))
    per = (tp.join(actual, "cls").join(guessed, "cls")
             .select(F.col("cls").cast("string").alias("row_name"),
                     F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("guessed").cast("double")),
                                F.lit(0.0)).alias("precision"),
                     F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")),
                                F.lit(0.0)).alias("recall"),
                     F.col("support").cast("bigint").alias("support"), F.col("tp")))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    totals = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("hits"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                     F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
                     F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
                     F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"))
    total = F.col("total").cast("bigint")
    summary = totals.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 F.try_divide(F.col("hits").cast("double"), F.col("total").cast("double")).alias("f1"),
                 total.alias("support")),
        _report_row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), total),
        _report_row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf"), total))))
    return per.select("row_name", "precision", "recall", "f1", "support").unionByName(summary)


def _report_row(name, precision, recall, f1, support):
    return F.struct(F.lit(name).alias("row_name"), precision.alias("precision"), recall.alias("recall"),
                    f1.alias("f1"), support.alias("support"))


def binary_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``(auc, positives, negatives)``: probability that a random positive
    scores above a random negative, ties counting one half.

    Uses MLlib's exact ROC computation (a distributed sort by score, no
    binning); NULL when either class is absent.
    """
    base = df.select(col(label).cast("double").alias("label"), col(score).cast("double").alias("score"))
    counts = base.agg(F.count_if(F.col("label") == 1.0).alias("p"),
                      F.count_if(F.col("label") == 0.0).alias("q")).first()
    p, q = int(counts["p"]), int(counts["q"])
    auc = None
    if p > 0 and q > 0:
        ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                           metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(base))
    return df.sparkSession.createDataFrame([(auc, p, q)], "auc double, positives bigint, negatives bigint")


def auc_value(df: DataFrame, label: str, score_vector: str) -> float:
    """Area under ROC of a binary model's raw score vector (element 1)."""
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=score_vector,
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df))
