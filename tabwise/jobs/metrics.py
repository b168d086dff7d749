"""Metric jobs. They score fixed stand-in predictions from body weight, so
the metrics can be checked independently of any trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.functions import col
from tabwise.operators import metrics as ME
from tabwise.jobs.survey import LABEL, SQL_WEIGHT_BAND, TRAIN, is_obese, load, with_weight_predictions

_KEPT = ("SELECT NObeyesdad AS label, " + SQL_WEIGHT_BAND + " AS predict FROM survey_train "
         "WHERE Weight IS NOT NULL AND NOT isnan(Weight)")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows with a weight whose stand-in prediction equals the label."""
    return ME.accuracy(with_weight_predictions(load(spark, folder, TRAIN)))


ACCURACY_SQL = ("SELECT avg(CASE WHEN predict = label THEN 1e0 ELSE 0e0 END) AS accuracy, count(*) AS row_count "
                f"FROM ({_KEPT})")


def binary_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under ROC of body weight as a score for the obesity classes."""
    df = load(spark, folder, TRAIN)
    w = col("Weight")
    scored = df.where(w.isNotNull() & ~F.isnan(w)).select(
        is_obese(col(LABEL)).cast("double").alias("label"), w.alias("score"))
    return ME.binary_auc(scored, "label", "score")


BINARY_AUC_SQL = (
    "WITH s AS (SELECT CASE WHEN NObeyesdad LIKE 'Obesity%' THEN 1 ELSE 0 END AS y, Weight AS x FROM survey_train "
    "WHERE Weight IS NOT NULL AND NOT isnan(Weight)), "
    "r AS (SELECT y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2e0 AS rk FROM s) "
    "SELECT CASE WHEN p > 0 AND n > 0 THEN (sr - p * (p + 1) / 2e0) / (p * CAST(n AS DOUBLE)) END AS auc, "
    "p AS positives, n AS negatives FROM (SELECT sum(rk) FILTER (WHERE y = 1) AS sr, "
    "count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM r)")


def class_support(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label class."""
    return ME.class_support(load(spark, folder, TRAIN), LABEL)


CLASS_SUPPORT_SQL = ("SELECT NObeyesdad AS label, count(*) AS support FROM survey_train "
                     "WHERE NObeyesdad IS NOT NULL GROUP BY 1")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Dense true-by-predicted counts of the stand-in predictions."""
    return ME.confusion_matrix(with_weight_predictions(load(spark, folder, TRAIN)))


_CM = (f"WITH k AS ({_KEPT}), c AS (SELECT label AS v FROM k UNION SELECT predict FROM k) "
       "SELECT a.v AS label, b.v AS predict, (SELECT count(*) FROM k WHERE k.label = a.v AND k.predict = b.v) AS n "
       "FROM c a, c b")
CONFUSION_MATRIX_SQL = _CM


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support of the stand-in predictions."""
    return ME.classification_report(with_weight_predictions(load(spark, folder, TRAIN)))


CLASSIFICATION_REPORT_SQL = (
    f"WITH cm AS ({_CM}), per AS (SELECT c.label AS cls, "
    "(SELECT n FROM cm x WHERE x.label = c.label AND x.predict = c.label) AS tp, "
    "(SELECT sum(n) FROM cm x WHERE x.label = c.label) AS support, "
    "(SELECT sum(n) FROM cm x WHERE x.predict = c.label) AS guessed FROM (SELECT DISTINCT label FROM cm) c), "
    "m AS (SELECT cls, coalesce(tp / nullif(CAST(guessed AS DOUBLE), 0), 0) AS p, "
    "coalesce(tp / nullif(CAST(support AS DOUBLE), 0), 0) AS r, support, tp FROM per), "
    "f AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1 FROM m) "
    "SELECT cls AS row_name, p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support FROM f "
    "UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / CAST(sum(support) AS DOUBLE), CAST(sum(support) AS BIGINT) "
    "FROM f UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT) FROM f "
    "UNION ALL SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support), "
    "sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f")


def overweight_obese_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled respondents in an overweight or obesity class."""
    df = load(spark, folder, TRAIN).where(col(LABEL).isNotNull())
    hit = (col(LABEL).startswith("Overweight") | col(LABEL).startswith("Obesity")).cast("double")
    return df.agg(F.avg(hit).alias("share"), F.count(F.lit(1)).alias("rows"))


OVERWEIGHT_OBESE_SHARE_SQL = (
    "SELECT avg(CASE WHEN NObeyesdad LIKE 'Overweight%' OR NObeyesdad LIKE 'Obesity%' THEN 1e0 ELSE 0e0 END) "
    "AS share, count(*) AS rows FROM survey_train WHERE NObeyesdad IS NOT NULL")
