"""Small hand-built cases for the generic operators, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabwise.operators import clean, columns, features, metrics, outliers, profile, quality
from tabwise.operators.quantiles import exact_quantiles


def frame(spark, values, dtype="double", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"`{name}` {dtype}")


def values(df, name="x"):
    return [r[0] for r in df.select(name).collect()]


def test_discrete_and_interpolated_quartiles(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 10.0])
    e = {"x": F.col("x")}
    assert exact_quantiles(df, e, [0.25, 0.5, 0.75], method="lower")["x"] == [1.0, 2.0, 3.0]
    assert exact_quantiles(df, e, [0.25, 0.5, 0.75])["x"] == [1.75, 2.5, 4.75]


@pytest.mark.parametrize("limit", [1, 7, 10_000])
def test_exact_quantiles_match_sorting_whatever_the_bracket_limit(spark, limit):
    # A skewed column: one value holds a third of the rows.
    data = [float(i % 97) for i in range(3000)] + [42.0] * 1500 + [float(i) / 7 for i in range(500)]
    df = frame(spark, data).repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, {"x": F.col("x")}, probs, exact_limit=limit, accuracy=100)["x"]
    s = sorted(data)
    n = len(s)
    for p, g in zip(probs, got):
        h = (n - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        assert g == pytest.approx(s[lo] + (s[hi] - s[lo]) * (h - lo))
    lower = exact_quantiles(df, {"x": F.col("x")}, probs, method="lower", exact_limit=limit, accuracy=100)["x"]
    for p, g in zip(probs, lower):
        assert g == s[max(math.ceil(p * n) - 1, 0)]


def test_places_among_many_bounds_match_bisection(spark):
    from tabwise.operators.quantiles import _place

    bounds = sorted((float(x), above) for x in range(0, 300, 3) for above in (False, True))
    values = [-math.inf, -0.0, 0.0, 0.5, 3.0, 149.9, 150.0, 297.0, 298.0, math.inf]
    got = frame(spark, values).select("x", _place(F.col("x"), bounds).alias("place")).collect()
    assert all(r["place"] == sum(r["x"] > x if above else r["x"] >= x for x, above in bounds) for r in got)


def test_many_bounds_are_looked_up_with_special_values(spark):
    from tabwise.operators.quantiles import _placed

    bounds = sorted((x, above) for x in (-math.inf, -5e-324, 0.0, 5e-324, 0.5, 1.0, 2.0, 3.0, 4.0, math.inf) for above in (False, True))
    values = [None, -math.inf, -5e-324, -0.0, 0.0, 5e-324, 0.7, 1.0, 3.5, 4.0, 9.0, math.inf, math.nan]
    placed = _placed(frame(spark, values), {"x": F.col("x")}, {"x": bounds})
    got = placed.collect()
    assert len(got) == len(values) - 1
    for r in got:
        assert r["place"] == (len(bounds) if math.isnan(r["v"]) else sum(r["v"] > x if above else r["v"] >= x for x, above in bounds))


def test_values_are_placed_in_compiled_code(spark):
    from tabwise.operators.quantiles import _placed

    placed = _placed(frame(spark, [1.0, None, 3.0]), {"x": F.col("x")}, {"x": [(2.0, False)]})
    assert "lambda" not in placed._jdf.queryExecution().executedPlan().toString()  # Spark only interprets these
    assert sorted(tuple(r) for r in placed.collect()) == [(0, 0, 1.0), (0, 1, 3.0)]


def test_many_quantiles_of_several_columns_are_exact(spark):
    data = [(float(i * 7919 % 5000) / 3, float(i % 11)) for i in range(5000)]
    df = spark.createDataFrame(data, "x double, y double").repartition(5)
    probs = [i / 64 for i in range(1, 64)] + [0.5001, 0.5003]
    got = exact_quantiles(df, {"x": F.col("x"), "y": F.col("y")}, probs, method="lower", exact_limit=100, accuracy=1000)
    for i, c in enumerate("xy"):
        s = sorted(r[i] for r in data)
        assert got[c] == [s[max(math.ceil(p * len(s)) - 1, 0)] for p in probs]


def test_fences_and_strict_outliers(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 4.0, 100.0])
    f = outliers.outlier_fences(df, ["x"], 3).first()
    assert (f["lo"], f["hi"]) == (-4.0, 10.0)
    assert outliers.outlier_counts(df, ["x"], 3, fill_mean=False).first()["outlier_count"] == 1
    assert values(outliers.cap_outliers(df, ["x"], 3)) == [1.0, 2.0, 3.0, 4.0, 10.0]
    on_fence = frame(spark, [1.0, 2.0, 3.0, 4.0, 10.0])
    assert outliers.outlier_counts(on_fence, ["x"], 3, fill_mean=False).first()["outlier_count"] == 0


def test_capping_keeps_rows_nulls_and_nan(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None, float("nan")])
    out = values(outliers.cap_outliers(df, ["x"], 3))
    assert len(out) == 7 and out[5] is None and math.isnan(out[6]) and out[4] == 10.0


def test_bad_multiplier_is_rejected(spark):
    with pytest.raises(ValueError):
        outliers.outlier_fences(frame(spark, [1.0]), ["x"], 0)


def test_fill_values(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])
    fills = {s: clean.fit_fill_values(df, ["x"], s)["x"] for s in clean.STRATEGIES if s != "mode"}
    assert fills == {"mean": 22.0, "median": 3.0, "min_mean_median": 3.0, "max_mean_median": 22.0}
    means = outliers.column_means(df, ["x"])
    q = exact_quantiles(df, {"x": F.coalesce(F.col("x"), F.lit(means["x"]))}, [0.25, 0.75])["x"]
    assert q == [2.25, 17.5]


def test_integer_mean_fill_is_not_truncated(spark):
    df = frame(spark, [1, 2, None], "int")
    assert values(clean.impute(df, ["x"], "mean")) == [1.0, 2.0, 1.5]


def test_nan_counts_as_missing(spark):
    df = frame(spark, [1.0, 2.0, float("nan"), None])
    assert quality.null_counts(df).first()["null_count"] == 2
    assert values(clean.impute(df, ["x"], "mean")) == [1.0, 2.0, 1.5, 1.5]


def test_all_missing_column_keeps_nulls(spark):
    df = frame(spark, [None, None])
    assert values(clean.impute(df, ["x"], "median")) == [None, None]
    assert profile.column_median(df).first()["value"] is None


def test_strings_mode_dictionary_and_distinct(spark):
    df = frame(spark, ["b", "a", "z", "z", None], "string", "c")
    assert profile.column_mode(df, ["c"]).first()["mode_value"] == "z"
    idx = {r["category"]: r["idx"] for r in features.category_index(df, ["c"]).collect()}
    assert idx == {"z": 0, "a": 1, "b": 2}
    assert profile.distinct_counts(df).first()["distinct_count"] == 4
    assert quality.low_cardinality_columns(df, k=3).first()["distinct_count"] == 3
    assert [r["value"] for r in profile.distinct_values(df, "c").orderBy("rank").collect()] == [None, "a", "b", "z"]


def test_encoder_unseen_values_and_metadata(spark):
    train = frame(spark, ["b", "a", "z", "z", None], "string", "c")
    model = features.CategoryEncoder(inputCols=["c"]).fit(train)
    new = frame(spark, ["z", "Z", None], "string", "c")
    out = model.transform(new)
    assert values(out, "c") == [0.0, 3.0, 0.0]
    assert out.schema["c"].metadata["ml_attr"]["num_vals"] == 4


def test_metrics_small_case(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1), (1, 3)]
    df = spark.createDataFrame(pairs, "label int, predict int")
    assert metrics.accuracy(df).first()["accuracy"] == pytest.approx(3 / 7)
    cm = metrics.confusion_matrix(df)
    assert cm.count() == 16 and cm.agg(F.sum("n")).first()[0] == 7
    rep = {r["row_name"]: r for r in metrics.classification_report(df).collect()}
    assert [rep[c]["f1"] for c in "0123"] == pytest.approx([2 / 3, 1 / 3, 0.0, 0.0])
    assert [rep[c]["support"] for c in "0123"] == [3, 3, 1, 0]
    assert rep["macro avg"]["f1"] == pytest.approx(0.25)
    assert rep["weighted avg"]["f1"] == pytest.approx(3 / 7)
    assert rep["accuracy"]["f1"] == pytest.approx(3 / 7)


def test_auc_from_scores_and_from_hard_predictions(spark):
    rows = [(1.0, 0.9, 1.0), (1.0, 0.4, 0.0), (0.0, 0.3, 0.0), (0.0, 0.1, 0.0)]
    df = spark.createDataFrame(rows, "label double, score double, predict double")
    assert metrics.binary_auc(df, "label", "score").first()["auc"] == pytest.approx(1.0)
    assert metrics.binary_auc(df, "label", "predict").first()["auc"] == pytest.approx(0.75)
    one_class = df.where("label = 1")
    assert metrics.binary_auc(one_class, "label", "score").first()["auc"] is None


def test_empty_table(spark):
    df = spark.createDataFrame([], "x double, s string")
    assert profile.table_shape(df).first()["row_count"] == 0
    assert quality.high_null_columns(df).first()["missing_share"] is None
    assert quality.high_cardinality_columns(df).first()["flagged"] is False
    assert profile.column_median(df, ["x"]).first()["value"] is None


def test_names_with_dots_and_blanks(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 4.0), (3.0, 100.0)], "`a.b` double, `a b` double")
    assert {r["column_name"] for r in quality.null_counts(df).collect()} == {"a.b", "a b"}
    assert clean.impute(df, ["a.b", "a b"], "median").columns == ["a.b", "a b"]
    assert outliers.outlier_fences(df).count() == 2
    assert columns.drop_columns(df, ["a.b", "missing"]).columns == ["a b"]


def test_scalers(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0), (5.0, 5.0)], "x double, k double")
    mm = features.minmax_scale(df, ["x", "k"])
    assert values(mm, "x") == [0.0, 0.5, None, 1.0]
    assert values(mm, "k") == [None, None, None, None]
    z = features.standard_scale(df, ["x"]).agg(F.avg("x"), F.stddev_samp("x")).first()
    assert z[0] == pytest.approx(0.0) and z[1] == pytest.approx(1.0)


def test_keyed_split_is_stable_and_complete(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = features.add_split(df, "k")
    b = features.add_split(df.repartition(13), "k")
    ja = {r["k"]: r["split"] for r in a.collect()}
    jb = {r["k"]: r["split"] for r in b.collect()}
    assert ja == jb and set(ja.values()) == {"train", "test"}
    share = sum(v == "train" for v in ja.values()) / len(ja)
    assert 0.77 < share < 0.83


def test_global_rank_is_dense_and_ordered(spark):
    from tabwise.operators.ranking import global_rank
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("v")).repartition(9)
    ranked = global_rank(df, [F.col("v")], num_partitions=5).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 2001))
    assert [r["v"] for r in ranked] == sorted(r["v"] for r in ranked)


def test_profile_job_count_does_not_grow_with_width(spark):
    narrow = spark.range(0, 300).select((F.col("id") % 7).cast("double").alias("c0"))
    wide = narrow.select(*[(F.col("c0") + i).alias(f"c{i}") for i in range(12)])
    tracker = spark.sparkContext.statusTracker()

    def jobs(df):
        group = f"g{id(df)}"
        spark.sparkContext.setJobGroup(group, "count")
        profile.profile_table(df).collect()
        spark.sparkContext.setJobGroup("", "")
        return len(tracker.getJobIdsForGroup(group))

    assert jobs(wide) <= jobs(narrow) + 1


def test_tail_dictionaries_encode_exactly_like_literals(spark, small_dir):
    train = spark.read.parquet(f"{small_dir}/survey_train.parquet")
    new = spark.read.parquet(f"{small_dir}/survey_new.parquet")
    cols = ["Gender", "CAEC", "MTRANS", "NObeyesdad"]
    literal = features.CategoryEncoder(inputCols=cols).fit(train)
    split = features.CategoryEncoder(inputCols=cols, headSize=2).fit(train)
    assert set(split.get("tails")) == set(cols) and not literal.get("tails")
    for df in (train, new):
        a = literal.transform(df).select("_c0", *cols).orderBy("_c0").collect()
        b = split.transform(df).select("_c0", *cols).orderBy("_c0").collect()
        assert a == b


def test_preparation_with_tail_dictionaries_matches(spark, small_dir):
    from tabwise.plans.preparation import fit_preparation
    data = features.add_split(spark.read.parquet(f"{small_dir}/survey_train.parquet"), "_c0")
    answers = [c for c in data.columns if c not in ("_c0", "site_id", "submitted_at", "NObeyesdad", "split")]
    train = F.col("split") == "train"
    full = fit_preparation(data, key="_c0", answers=answers, label="NObeyesdad", train=train)
    tiny = fit_preparation(data, key="_c0", answers=answers, label="NObeyesdad", train=train, head_size=3)
    assert tiny.get("tails") and tiny.max_category_count() == full.max_category_count()
    a = full.transform(data).orderBy("_c0", "split").collect()
    b = tiny.transform(data).orderBy("_c0", "split").collect()
    assert a == b
    new = spark.read.parquet(f"{small_dir}/survey_new.parquet")
    a = full.with_prefix("_f_").transform(new).orderBy("_c0").collect()
    b = tiny.with_prefix("_f_").transform(new).orderBy("_c0").collect()
    assert a == b


def test_smallest_keys_with_heavily_repeated_keys(spark):
    # Key 0 repeats 500 times, so the first top-k window holds one key only.
    rows = [(0,)] * 500 + [(k,) for k in range(1, 50)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "k long")
    assert features.smallest_keys(df, "k", 5) == [0, 1, 2, 3, 4]
    assert features.smallest_keys(df.where("k = 0"), "k", 5) == [0]


def test_saved_dictionary_can_be_moved(spark, tmp_path):
    rows = spark.range(2000).select(F.concat(F.lit("c"), F.col("id") % 1000).alias("c"))
    model = features.CategoryEncoder(inputCols=["c"]).fit(rows)
    assert model.get("tails")
    model.write().save(str(tmp_path / "old"))
    (tmp_path / "old").rename(tmp_path / "new")
    moved = features.CategoryEncoderModel.load(str(tmp_path / "new"))
    assert str(tmp_path / "new") in moved.get("tails")["c"]["path"]
    found = moved.transform(rows).groupBy("c").count().collect()
    assert {(r["c"], r["count"]) for r in found} == {(float(i), 2) for i in range(1000)}


def test_only_rows_with_a_rare_value_are_shuffled(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("c"), F.col("id") % 5))
                                    .otherwise(F.concat(F.lit("r"), F.col("id") % 900)).alias("c"))
    model = features.CategoryEncoder(inputCols=["c"], headSize=5).fit(rows)
    whole = features.CategoryEncoder(inputCols=["c"], headSize=1000).fit(rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = model.transform(rows)
        plan = found._jdf.queryExecution().sparkPlan()
        assert plan.nodeName() == "Union" or plan.children().apply(0).nodeName() == "Union"
        union = plan if plan.nodeName() == "Union" else plan.children().apply(0)
        joins = ["Join" in union.children().apply(i).toString() for i in range(2)]
        assert joins == [False, True]
        assert found.orderBy("id").collect() == whole.transform(rows).orderBy("id").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found.schema["c"].metadata["ml_attr"]["num_vals"] == 306


def test_binned_answers_keep_their_order(spark):
    values = [float(i % 500) ** 2 for i in range(5000)]
    rows = spark.createDataFrame([(v, 1.0) for v in values], "x double, same double")
    model = features.QuantileBinner(inputCols=["x", "same"], bins=10).fit(rows)
    found = model.transform(rows.withColumn("raw", F.col("x"))).orderBy("raw").collect()
    assert [r["x"] for r in found] == sorted(r["x"] for r in found) and {r["x"] for r in found} == set(range(10))
    assert all(400 <= sum(r["x"] == b for r in found) <= 600 for b in range(10))
    assert len({r["same"] for r in found}) == 1
    new = model.transform(spark.createDataFrame([(-5.0, 0.0), (1e9, 2.0)], "x double, same double")).collect()
    assert [r["x"] for r in new] == [0, 9]


def test_more_categories_do_not_mean_more_splits_of_numbers(spark):
    from pyspark.ml import PipelineModel

    from tabwise.plans.preparation import fit_preparation
    from tabwise.plans.selection import fit_classifier

    rows = spark.range(3000).select("id", (F.col("id") * 7919 % 3000 / 7).alias("x"), F.concat(F.lit("c"), F.col("id") % 700).alias("c"))
    rows = rows.withColumn("label_text", F.when(F.col("x") > 200, "high").otherwise("low")).withColumn("split", F.lit("train"))
    prep = fit_preparation(rows, key="id", answers=["x", "c"], label="label_text")
    model = fit_classifier([prep], rows, "decision_tree")
    seen = PipelineModel(model.stages[:-1]).transform(rows).select("_f_x").distinct().count()
    assert seen <= 64 and prep.max_category_count() > 700
    assert model.transform(rows).where("label = predict").count() > 2900


def test_one_answer_with_many_categories_leaves_the_others_ordered(spark):
    from tabwise.plans.preparation import fit_preparation

    rows = spark.range(3000).select("id", *[F.concat(F.lit("c"), F.col("id") % n).alias(f"c{n}") for n in (3, 8, 700)],
                                    (F.col("id") % 3).cast("string").alias("label_text"))
    prep = fit_preparation(rows, key="id", answers=["c3", "c8", "c700"], label="label_text")
    declared = {f.name: f.metadata["ml_attr"]["num_vals"] for f in prep.transform(rows).schema if "ml_attr" in f.metadata}
    # Trees over several classes try every grouping if that takes no more bins than there are.
    assert 2 * (2 ** (declared["c8"] - 1) - 1) > prep.max_category_count() >= declared["c8"]
    assert (declared["c3"], declared["c700"]) == (4, 701)


def test_fitting_prepares_the_raw_rows_once(spark):
    from tabwise.plans.preparation import fit_preparation
    from tabwise.plans.selection import fit_classifier

    rows = spark.range(1000).select("id", F.col("id").cast("double").alias("x"), F.when(F.col("id") > 400, "b").otherwise("a").alias("label_text"))
    prep = fit_preparation(rows, key="id", answers=["x"], label="label_text")
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        read.add(1)
        return x

    fit_classifier([prep], rows.withColumn("x", counted("x")), "decision_tree")
    assert read.value == 1000


def test_preview_rows(spark):
    from tabwise.operators.columns import preview_rows
    rows = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (1, "a")], "k int, v string")
    assert [tuple(r) for r in preview_rows(rows, "k", 3).collect()] == [(1, "a"), (1, "a"), (2, "b")]
