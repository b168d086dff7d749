"""Checking the log of deliveries against the answers that arrived."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.jobs.survey import DELIVERIES, KEY, NEW, load, state_dir


def match_deliveries(log: DataFrame, answers: DataFrame, key: str = KEY) -> DataFrame:
    """One row per delivery and response, and one without a delivery per response that none logs.

    ``held_by`` is the number of deliveries that log the response and
    ``arrived`` whether ``answers`` has it. Repeated rows of either table change nothing.
    """
    entries = log.groupBy("delivery_id", "response_id").agg(F.max("delivered_at").alias("delivered_at"))
    responses = (entries.select("response_id", F.lit(1).alias("entry"), F.lit(False).alias("here"))
                        .unionByName(answers.select(F.col(key).alias("response_id"), F.lit(0).alias("entry"), F.lit(True).alias("here")))
                        .groupBy("response_id").agg(F.sum("entry").alias("held_by"), F.max("here").alias("arrived")))
    return responses.join(entries, "response_id", "left")


def delivery_report(matched: DataFrame) -> DataFrame:
    """Per delivery: responses logged, arrived, missing, and arrived ones that another delivery logs too."""
    return matched.groupBy("delivery_id").agg(
        F.max("delivered_at").alias("delivered_at"), F.count_if(F.col("held_by") > 0).alias("logged"),
        F.count_if("arrived").alias("arrived"), F.count_if(~F.col("arrived")).alias("missing"),
        F.count_if(F.col("arrived") & (F.col("held_by") > 1)).alias("shared"))


def reconcile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of new answers checked against what arrived.

    The row without a delivery counts responses that none logs. ``missing`` and
    ``unlogged``, written beside the report, name the responses to ask for
    again and those without a delivery.
    """
    out = state_dir(spark, folder, "deliveries", names=(NEW, DELIVERIES))
    matched = match_deliveries(load(spark, folder, DELIVERIES), load(spark, folder, NEW)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        delivery_report(matched).write.mode("overwrite").parquet(f"{out}/report")
        matched.where("not arrived").select("delivery_id", "delivered_at", "response_id").write.mode("overwrite").parquet(f"{out}/missing")
        matched.where("held_by = 0").select("response_id").write.mode("overwrite").parquet(f"{out}/unlogged")
    finally:
        matched.unpersist()
    return spark.read.parquet(f"{out}/report")


RECONCILE_DELIVERIES_SQL = """
WITH e AS (SELECT delivery_id, response_id, max(delivered_at) AS latest FROM survey_deliveries GROUP BY ALL),
n AS (SELECT DISTINCT _c0 FROM survey_new),
m AS (SELECT e.*, _c0 IS NOT NULL AS here, count(*) OVER (PARTITION BY response_id) AS held
      FROM e LEFT JOIN n ON _c0 = response_id)
SELECT delivery_id, max(latest) AS delivered_at, count(*) AS logged, count(*) FILTER (WHERE here) AS arrived,
       count(*) FILTER (WHERE NOT here) AS missing, count(*) FILTER (WHERE here AND held > 1) AS shared
FROM m GROUP BY delivery_id
UNION ALL
SELECT NULL, NULL, 0, count(*), 0, 0 FROM n WHERE _c0 NOT IN (SELECT response_id FROM e) HAVING count(*) > 0
"""
