"""Which habits go with being overweight, whatever the gender and age."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.functions import as_value, col, column_types, is_numeric
from tabwise.jobs.survey import DOUBLE_ANSWERS, KEY, LABEL, STRING_ANSWERS, TRAIN, load, q, sql_value

#: Body measures and the answers that respondents are grouped by are no habits.
HABITS = tuple(c for c in (*STRING_ANSWERS, *DOUBLE_ANSWERS) if c not in ("Gender", "Age", "Height", "Weight"))


def risk_by_value(rows: DataFrame, values: dict[str, Column], strata: Sequence[Column], case: Column) -> DataFrame:
    """Per column and value: respondents, their share of cases, and the odds ratio against the other values.

    The odds ratio is Mantel and Haenszel's: respondents are only compared
    within a stratum. Missing values (NULL) count for neither side. Rows are counted per value
    and stratum first; all else works on those counts.
    """
    keys = [f"s{i}" for i in range(len(strata))]
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), v.alias("value")) for name, v in values.items()])
    long = rows.select(*[s.alias(k) for s, k in zip(strata, keys)], case.alias("case"), F.inline(cells)).where("value is not null")
    counts = long.groupBy("column_name", "value", *keys).agg(F.count_if("case").alias("a"), F.count_if(~F.col("case")).alias("b"))
    stratum = Window.partitionBy("column_name", *keys)
    a, b = F.col("a"), F.col("b")
    tables = counts.select("*", (F.sum("a").over(stratum) - a).alias("c"), (F.sum("b").over(stratum) - b).alias("d"))
    n = a + b + F.col("c") + F.col("d")
    return tables.groupBy("column_name", "value").agg(
        F.sum(a + b).alias("respondents"), (F.sum("a") / F.sum(a + b)).alias("overweight_share"),
        F.try_divide(F.sum(a * F.col("d") / n), F.sum(b * F.col("c") / n)).alias("odds_ratio"))


def habit_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """The share of overweight and obese respondents per answer, and its odds ratio within gender and decade of age."""
    rows = load(spark, folder, TRAIN)
    types = column_types(rows)

    def text(c: str) -> Column:
        if is_numeric(types[c]):
            return F.round(as_value(c, types[c])).cast("bigint").cast("string")
        return F.nullif(F.lower(F.trim(col(c))), F.lit(""))

    strata = [text("Gender"), F.floor(as_value("Age", types["Age"]) / 10)]
    known = rows.dropDuplicates([KEY]).where(strata[0].isNotNull() & strata[1].isNotNull())
    return risk_by_value(known, {c: text(c) for c in HABITS}, strata, col(LABEL).rlike("^(Overweight|Obesity)"))


def _value_sql(c: str) -> str:
    return (f"CAST(CAST(round({sql_value(c)}) AS BIGINT) AS VARCHAR)" if c in DOUBLE_ANSWERS else f"nullif(lower(trim({q(c)})), '')")


HABIT_RISK_REPORT_SQL = (
    f"WITH r AS (SELECT DISTINCT ON (_c0) *, {_value_sql('Gender')} AS g, floor(({sql_value('Age')}) / 10) AS decade, "
    "starts_with(NObeyesdad, 'Overweight') OR starts_with(NObeyesdad, 'Obesity') AS over FROM survey_train), l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {_value_sql(c)} AS value, g, decade, over FROM r" for c in HABITS)
    + """), k AS (SELECT column_name, value, g, decade, count(*) FILTER (WHERE over) AS a, count(*) FILTER (WHERE NOT over) AS b
FROM l WHERE value IS NOT NULL AND g IS NOT NULL AND decade IS NOT NULL GROUP BY ALL),
t AS (SELECT column_name, g, decade, sum(a) AS ta, sum(b) AS tb FROM k GROUP BY ALL)
SELECT column_name, value, CAST(sum(a + b) AS BIGINT) AS respondents, sum(a) / sum(a + b) AS overweight_share,
sum(a * (tb - b) / (ta + tb)) / nullif(sum(b * (ta - a) / (ta + tb)), 0) AS odds_ratio
FROM k JOIN t USING (column_name, g, decade) GROUP BY column_name, value""")
