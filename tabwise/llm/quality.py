"""A quality classifier for texts: an additive model over features of the writing.

The features are shares and averages of characters, words and lines, so they
hold for any language written with spaces. The model (see ``additive``) is
learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.additive import AdditiveModel, fitted
from tabwise.sources.tables import read_table

#: Labelled rows to learn from at most; more are thinned out by a hash of their identifier.
MAX_TRAINING_ROWS = 20_000

#: Classes of ASCII characters whose shares of a text are features.
CHARACTERS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "calls": b"!?",
    "signs": b"#$%&*+/<=>@[\\]^_`{|}~",
    "bars": b"|",
    "brackets": b"()\"'-",
    "spaces": b" \t",
}


def text_features(text: bytes) -> list[float]:
    """The features of a text in UTF-8; an empty text has those of nothing."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(len(text), 1)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, m = max(len(words), 1), max(len(lines), 1)
    distinct = len(set(words))
    return [
        *(counts[list(c)].sum() / size for c in CHARACTERS.values()),
        counts[128:].sum() / size,
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        distinct / n,
        distinct / np.sqrt(n),
        sum(map(bytes.isupper, words)) / n,
        sum(map(bytes.isalpha, words)) / n,
        np.log1p(len(lines)),
        n / m,
        len(set(lines)) / m,
        sum(line.rstrip()[-1:] in b".!?" for line in lines) / m,
        max(map(len, words), default=0),
    ]


def _features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(t) for t in texts])

    return measured(F.coalesce(text, F.lit("")).cast("binary"))


def train(rows: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Learns from the texts in ``rows`` that ``labels`` marks with 0 or 1.

    Rows without an identifier or a label are left out. Only the features of
    ``max_rows`` texts or about as many reach the driver. Without labelled texts,
    every text gets 0.5.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).dropna()
    share = min(1.0, max_rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("_id"), F.lit(2**62)) < int(share * 2**62))
    found = (rows.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                 .join(F.broadcast(sample), "_id").select(_features(F.col("_text")).alias("f"), "_label").collect())
    return fitted(np.array([r["f"] for r in found]), np.array([r["_label"] for r in found]))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text is good; NULL counts as empty."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = np.array([text_features(t) for t in texts])
            yield pd.Series(model.probabilities(features) if len(texts) else [], dtype="float64")

    return scored(F.coalesce(text, F.lit("")).cast("binary"))


def held_out(id_col: str) -> Column:
    """A third of all identifiers, whose labels are never learned from; NULL is not among them."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def drop_poor(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose text is rather good than not, with all their columns."""
    model = train(rows, labels.where(~held_out("doc_id")))
    return rows.where(quality_score(F.col("text"), model) >= 0.5)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quality of all ``documents``, learned from two thirds of ``labels``.

    Each row gets its score, repeated rows the same one, empty texts too.
    """
    rows = read_table(spark, table_dir, "documents")
    model = train(rows, read_table(spark, table_dir, "labels").where(~held_out("doc_id")))
    return (rows.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(F.col("text"), model).alias("score"))
                .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
