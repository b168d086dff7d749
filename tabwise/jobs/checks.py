"""Consistency checks between the training file, the new batch and the sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.functions import as_value, col, column_types, missing, simple_type
from tabwise.operators.features import add_split
from tabwise.operators.profile import value_counts
from tabwise.jobs.survey import (
    DOUBLE_ANSWERS, KEY, LABEL, NEW, SITES, SPLIT_SEED, SQL_TRAIN_ROW, STRING_ANSWERS, TRAIN, TRAIN_COLUMNS,
    answers_of, load, q, sql_missing, sql_value,
)

#: Largest dimension table joined by broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000


def split_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Leakage between the splits: test rows whose answers and label also
    occur among training rows.

    One aggregation keyed by the whole profile counts training and test rows
    per profile; no join, and a profile shared by many rows is combined
    map-side.
    """
    df = add_split(load(spark, folder, TRAIN), KEY, seed=SPLIT_SEED)
    profile_cols = answers_of(df) + [LABEL]
    profile_cols = [c for c in profile_cols if c != "split"]
    per = df.groupBy(*[col(c) for c in profile_cols]).agg(
        F.count_if(F.col("split") == "train").alias("tr"), F.count_if(F.col("split") == "test").alias("te"))
    return per.agg(F.sum("tr").cast("bigint").alias("train_rows"), F.sum("te").cast("bigint").alias("test_rows"),
                   F.coalesce(F.sum(F.when(F.col("tr") > 0, F.col("te"))), F.lit(0)).cast("bigint")
                   .alias("test_rows_seen"),
                   F.count_if((F.col("tr") > 0) & (F.col("te") > 0)).cast("bigint").alias("shared_profiles"))


_PROFILE = ", ".join(q(c) for c in TRAIN_COLUMNS if c not in ("_c0", "site_id", "submitted_at"))
SPLIT_OVERLAP_CHECK_SQL = (
    f"WITH g AS (SELECT count(*) FILTER (WHERE {SQL_TRAIN_ROW}) AS tr, count(*) FILTER (WHERE NOT {SQL_TRAIN_ROW}) "
    f"AS te FROM survey_train GROUP BY {_PROFILE}) SELECT CAST(sum(tr) AS BIGINT) AS train_rows, "
    "CAST(sum(te) AS BIGINT) AS test_rows, CAST(coalesce(sum(te) FILTER (WHERE tr > 0), 0) AS BIGINT) "
    "AS test_rows_seen, count(*) FILTER (WHERE tr > 0 AND te > 0) AS shared_profiles FROM g")

_CATEGORICAL = list(STRING_ANSWERS) + [LABEL]


def unseen_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the new batch's string columns that the training file never has.

    Both sides are reduced to distinct ``(column, value)`` first, so the
    anti-join moves only distinct values.
    """
    new = value_counts(load(spark, folder, NEW), _CATEGORICAL)
    seen = value_counts(load(spark, folder, TRAIN), _CATEGORICAL).select("column_name", "value")
    return (new.join(seen, ["column_name", "value"], "left_anti")
               .select("column_name", "value", F.col("n").cast("bigint").alias("new_rows")))


def _long_sql(table: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {q(c)} AS value FROM {table} "
                              f"WHERE {q(c)} IS NOT NULL" for c in _CATEGORICAL)


UNSEEN_CATEGORY_VALUES_SQL = (
    f"SELECT column_name, value, count(*) AS new_rows FROM ({_long_sql('survey_new')}) n "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({_long_sql('survey_train')}) t WHERE t.column_name = n.column_name "
    "AND t.value = n.value) GROUP BY column_name, value")


def new_batch_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the new batch against the training file, matched by name
    without regard to case: same, type_differs, missing_in_new, extra_in_new."""
    train, new = load(spark, folder, TRAIN), load(spark, folder, NEW)
    tt = {f.name: simple_type(f.dataType) for f in train.schema.fields}
    nt = {f.name: simple_type(f.dataType) for f in new.schema.fields}
    by_lower = {n.lower(): n for n in nt}
    rows, matched = [], set()
    for name, ty in tt.items():
        other = by_lower.get(name.lower())
        if other is None:
            rows.append((name, ty, None, "missing_in_new"))
        else:
            matched.add(other)
            rows.append((name, ty, nt[other], "same" if nt[other] == ty else "type_differs"))
    for name, ty in nt.items():
        if name not in matched:
            rows.append((name, None, ty, "extra_in_new"))
    return spark.createDataFrame(rows, "column_name string, train_type string, new_type string, status string")


_TYPES = ("CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
          "WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' "
          "WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END")
NEW_BATCH_SCHEMA_CHECK_SQL = (
    f"WITH t AS (SELECT column_name AS name, {_TYPES} AS ty FROM information_schema.columns "
    f"WHERE table_name = 'survey_train'), n AS (SELECT column_name AS name, {_TYPES} AS ty "
    "FROM information_schema.columns WHERE table_name = 'survey_new') "
    "SELECT coalesce(t.name, n.name) AS column_name, t.ty AS train_type, n.ty AS new_type, "
    "CASE WHEN t.name IS NULL THEN 'extra_in_new' WHEN n.name IS NULL THEN 'missing_in_new' "
    "WHEN t.ty = n.ty THEN 'same' ELSE 'type_differs' END AS status "
    "FROM t FULL OUTER JOIN n ON lower(t.name) = lower(n.name)")


def class_share_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Label distribution within each collection site.

    Rows are counted per ``(site, label)`` first (map-side combined, so the
    large online panel is no hot spot), then joined to the sites table,
    broadcast when its size is within bounds.
    """
    train = load(spark, folder, TRAIN)
    counts = (train.where(col(LABEL).isNotNull())
                   .groupBy("site_id", col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("rows")))
    sites = load(spark, folder, SITES).select("site_id", "site_code")
    small = sites.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    joined = counts.join(F.broadcast(sites) if small else sites, "site_id", "left")
    per_site = Window.partitionBy("site_id")
    return joined.select("site_id", "site_code", "label", F.col("rows").cast("bigint"),
                         (F.col("rows") / F.sum("rows").over(per_site)).alias("share"))


CLASS_SHARE_BY_SITE_SQL = (
    "SELECT c.site_id, s.site_code, c.label, c.rows, c.rows / CAST(sum(c.rows) OVER (PARTITION BY c.site_id) "
    "AS DOUBLE) AS share FROM (SELECT site_id, NObeyesdad AS label, count(*) AS rows FROM survey_train "
    "WHERE NObeyesdad IS NOT NULL GROUP BY 1, 2) c LEFT JOIN survey_sites s ON c.site_id = s.site_id")


def profile_drift_train_new(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and missing share of each numeric answer in both tables."""
    out = None
    for name, tag in ((TRAIN, "train"), (NEW, "new")):
        df = load(spark, folder, name)
        types = column_types(df)
        stats = df.agg(F.count(F.lit(1)).alias("rows"),
                       *[F.avg(as_value(c, types[c])).alias(f"m_{c}") for c in DOUBLE_ANSWERS],
                       *[F.count_if(missing(c, types[c])).alias(f"x_{c}") for c in DOUBLE_ANSWERS])
        long = stats.select(F.inline(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"m_{c}").alias(f"{tag}_mean"),
            F.try_divide(F.col(f"x_{c}").cast("double"), F.col("rows").cast("double")).alias(f"{tag}_missing_share"))
            for c in DOUBLE_ANSWERS])))
        out = long if out is None else out.join(long, "column_name")
    return out.select("column_name", "train_mean", "new_mean", "train_missing_share", "new_missing_share")


PROFILE_DRIFT_TRAIN_NEW_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT avg({sql_value(c)}) FROM survey_train) AS train_mean, "
    f"(SELECT avg({sql_value(c)}) FROM survey_new) AS new_mean, "
    f"(SELECT count(*) FILTER (WHERE {sql_missing(c)}) / nullif(CAST(count(*) AS DOUBLE), 0) FROM survey_train) "
    f"AS train_missing_share, (SELECT count(*) FILTER (WHERE {sql_missing(c)}) / nullif(CAST(count(*) AS DOUBLE), 0) "
    f"FROM survey_new) AS new_missing_share" for c in DOUBLE_ANSWERS)


#: Body-mass-index bands behind the weight classes: upper bounds in kg/m².
BMI_BANDS = ((18.5, "Insufficient_Weight"), (25.0, "Normal_Weight"), (27.0, "Overweight_Level_I"),
             (30.0, "Overweight_Level_II"), (35.0, "Obesity_Type_I"), (40.0, "Obesity_Type_II"))
TOP_BMI_CLASS = "Obesity_Type_III"
#: Heights (m) and weights (kg) outside these open ranges are entry slips.
PLAUSIBLE_HEIGHT = (0.0, 3.0)
PLAUSIBLE_WEIGHT = (0.0, 400.0)


def bmi_band(bmi):
    expr = None
    for bound, name in BMI_BANDS:
        cond = bmi < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(TOP_BMI_CLASS))


def label_bmi_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: rows with a plausible height and weight, how many of them
    carry the class their body-mass index implies, and that share.

    A label audit: the weight classes follow BMI bands, so rows that
    disagree point at mislabelled answers or entry slips.
    """
    df = load(spark, folder, TRAIN)
    h, w = as_value("Height", column_types(df)["Height"]), as_value("Weight", column_types(df)["Weight"])
    usable = (h > PLAUSIBLE_HEIGHT[0]) & (h < PLAUSIBLE_HEIGHT[1]) & (w > PLAUSIBLE_WEIGHT[0]) & \
             (w < PLAUSIBLE_WEIGHT[1]) & col(LABEL).isNotNull()
    rows = df.where(usable).select(col(LABEL).alias("label"), bmi_band(w / (h * h)).alias("band"))
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(F.col("band") == F.col("label")).alias("agreeing")) \
               .select("label", "rows", "agreeing",
                       (F.col("agreeing") / F.col("rows")).alias("share"))


LABEL_BMI_AGREEMENT_SQL = (
    "SELECT label, count(*) AS rows, count(*) FILTER (WHERE band = label) AS agreeing, "
    "count(*) FILTER (WHERE band = label) / CAST(count(*) AS DOUBLE) AS share FROM ("
    "SELECT NObeyesdad AS label, CASE WHEN bmi < 18.5 THEN 'Insufficient_Weight' WHEN bmi < 25 THEN 'Normal_Weight' "
    "WHEN bmi < 27 THEN 'Overweight_Level_I' WHEN bmi < 30 THEN 'Overweight_Level_II' "
    "WHEN bmi < 35 THEN 'Obesity_Type_I' WHEN bmi < 40 THEN 'Obesity_Type_II' ELSE 'Obesity_Type_III' END AS band "
    "FROM (SELECT NObeyesdad, Weight / (Height * Height) AS bmi FROM survey_train WHERE Height > 0 AND Height < 3 "
    "AND Weight > 0 AND Weight < 400 AND NOT isnan(Height) AND NOT isnan(Weight) AND NObeyesdad IS NOT NULL)) "
    "GROUP BY label")
