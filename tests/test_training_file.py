"""The cleaned training file against pandas, and uploads added to it against their own lines."""

from __future__ import annotations

import pandas as pd
import pytest

from tabwise.jobs import training_file
from tabwise.jobs.survey import DOUBLE_ANSWERS, STRING_ANSWERS


def usual(values: pd.Series) -> str:
    counts = values.value_counts()
    return min(counts[counts == counts.max()].index)


@pytest.mark.parametrize("table_dir", ["small_dir", "odd_dir"])
def test_cleaned_table(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    found = training_file.clean_survey_table(spark, folder).toPandas()
    raw = spark.read.parquet(f"{folder}/survey_train.parquet").dropDuplicates(["_c0"]).toPandas()
    both = raw.merge(found, on="_c0", how="outer", suffixes=("", "_found"))
    assert len(found) == len(raw) == len(both)
    for c in STRING_ANSWERS:
        text = both[c].str.strip(" ")
        text = text.groupby(text.str.lower()).transform(usual)
        assert (text.fillna(usual(text.dropna())) == both[f"{c}_found"]).all()
    for c in DOUBLE_ANSWERS:
        value = both[c].where(both[c] != 0) if c in ("Age", "Height", "Weight") else both[c]
        low, high = value.quantile(.25), value.quantile(.75)
        value = value.clip(low - 3 * (high - low), high + 3 * (high - low))
        assert both[f"{c}_found"].to_numpy() == pytest.approx(value.fillna(value.mean()).to_numpy())
