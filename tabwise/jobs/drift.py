"""How the saved winner's predictions for the new batch differ between groups of respondents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.jobs.modeling import winner_path
from tabwise.jobs.survey import LABEL, NEW, SITES, TRAIN, load
from tabwise.plans.preparation import label_name
from tabwise.plans.selection import load_model, preparation_of, score


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    """The new batch: site, gender, predicted class and label."""
    model = load_model(winner_path(spark, folder))
    return score(model, load(spark, folder, NEW)).select(
        "site_id", "Gender", label_name(preparation_of(model), "predict").alias("predict"), F.col(LABEL).alias("label"))


def score_drift_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and class, the share of predictions in the new batch against that of training labels.

    Counts by site and class are summed before anything else, so the large
    online panel is no hot spot. Every site gets every class of the training file.
    """
    train = load(spark, folder, TRAIN).groupBy("site_id", F.col(LABEL).alias("label")).agg(F.count("*").alias("t"))
    new = _scored(spark, folder).groupBy("site_id", F.col("predict").alias("label")).agg(F.count("*").alias("n"))
    classes = [r[0] for r in train.select("label").distinct().collect()]
    counts = train.withColumn("n", F.lit(0)).unionByName(new.withColumn("t", F.lit(0)))
    every = (counts.select("site_id").distinct()
                   .withColumn("label", F.explode(F.array(*[F.lit(c) for c in classes]).cast("array<string>")))
                   .select("*", F.lit(0).alias("t"), F.lit(0).alias("n")))
    site = Window.partitionBy("site_id")
    shares = (counts.unionByName(every).groupBy("site_id", "label").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
                    .withColumn("train_rows", F.sum("t").over(site)).withColumn("new_rows", F.sum("n").over(site))
                    .withColumn("train_share", F.try_divide("t", "train_rows"))
                    .withColumn("new_share", F.try_divide("n", "new_rows")))
    return shares.select("site_id", "label", "train_rows", "new_rows", "train_share", "new_share",
                         (F.col("new_share") - F.col("train_share")).alias("drift"))


def accuracy_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on the labelled new answers by region, by channel and by gender."""
    sites = load(spark, folder, SITES).select("site_id", "region", "channel")
    rows = _scored(spark, folder).where("label IS NOT NULL").join(sites, "site_id", "left")
    gender = F.nullif(F.lower(F.trim("Gender")), F.lit(""))
    groups = F.array(*[F.struct(F.lit(name).alias("grouping"), value.alias("group_value")) for name, value in
                       (("region", F.col("region")), ("channel", F.col("channel")), ("gender", gender))])
    return (rows.select(F.inline(groups), (F.col("predict") == F.col("label")).cast("double").alias("hit"))
                .groupBy("grouping", "group_value").agg(F.count("*").alias("row_count"), F.avg("hit").alias("accuracy")))
