"""The one-pass approximate jobs against exact answers computed in DuckDB,
within the error each promises."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabwise.jobs import cleaning, profiling
from tabwise.jobs.survey import DOUBLE_ANSWERS
from tabwise.operators.quantiles import exact_quantiles
from tests.compare import duck

NUMERIC = ["site_id", *DOUBLE_ANSWERS]


def _values(con, c):
    v = f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END' if c in DOUBLE_ANSWERS else f'CAST("{c}" AS DOUBLE)'
    return [r[0] for r in con.execute(f"SELECT {v} AS v FROM survey_train WHERE {v} IS NOT NULL ORDER BY v").fetchall()]


def _rank_window(sorted_values, x):
    lo = sum(1 for v in sorted_values if v < x)
    hi = sum(1 for v in sorted_values if v <= x)
    return lo, hi


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_approx_distinct_within_ten_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    got = {r["column_name"]: r["distinct_estimate"] for r in profiling.approx_distinct_counts(spark, path).collect()}
    for c, est in got.items():
        exact = con.execute(f'SELECT count(DISTINCT "{c}") FROM survey_train').fetchone()[0]
        assert abs(est - exact) <= 0.1 * exact, (c, est, exact)


def test_approx_median_rank(spark, mid_dir):
    con = duck(mid_dir)
    got = {r["column_name"]: r["value"] for r in profiling.approx_column_median(spark, mid_dir).collect()}
    for c in NUMERIC:
        vals = _values(con, c)
        n = len(vals)
        lo, hi = _rank_window(vals, got[c])
        assert got[c] in vals
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n, c
    assert got["Gender"] is None and got["submitted_at"] is None


def test_approx_fences_rank(spark, mid_dir):
    con = duck(mid_dir)
    for r in cleaning.approx_outlier_fences(spark, mid_dir).collect():
        vals = _values(con, r["column_name"])
        n = len(vals)
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            lo, hi = _rank_window(vals, q)
            assert lo - 0.001 * n <= p * n <= hi + 0.001 * n, (r["column_name"], p)
        assert r["lo"] == pytest.approx(r["q1"] - 3 * (r["q3"] - r["q1"]))
        assert r["hi"] == pytest.approx(r["q3"] + 3 * (r["q3"] - r["q1"]))


def test_exact_quantiles_beside_a_very_frequent_value(spark):
    # Two thirds of all rows are 5, and the quartiles lie among or right beside them.
    values = [5.0] * 4000 + [i / 1000 for i in range(1000)] + [6 + i / 1000 for i in range(1000)] + [math.inf, -math.inf]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 1 / 6, 0.167, 0.5, 5 / 6, 0.84, 1.0]
    ordered = sorted(values)
    found = exact_quantiles(df, {"x": F.col("x")}, probs, method="lower", exact_limit=20, accuracy=50)["x"]
    assert found == [ordered[max(math.ceil(p * len(ordered)) - 1, 0)] for p in probs]
