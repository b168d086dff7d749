"""Turn a raw labelled table into numeric model input.

The preparation is fitted on training rows only: each string answer's mode
and its dictionary after NULLs become the mode, each numeric answer's mean.
The label dictionary is fitted on every labelled row, so a rare class keeps
its index in both splits. Applying the fitted :class:`PreparationModel` is
one projection, plus a join for answers with very many categories, and a row's output depends on that row
alone, which is what makes batch and stream scoring agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions import as_value, col, column_types, is_numeric, is_string
from tabwise.operators.features import (
    HEAD_SIZE, DictionaryModel, encode_columns, fit_modes_and_dictionaries, nominal_metadata,
)
from tabwise.operators.models import ordered_category_count
from tabwise.operators.stateful import param

#: Columns written by scoring; removed before a model is applied again.
SCORE_COLUMNS = ("features", "rawPrediction", "probability", "predict", "prediction")


class PreparationModel(DictionaryModel):
    """Fitted fills and dictionaries for a fixed list of answer columns.

    Output columns: the key, ``split`` when present in the input, the
    answers in fitted order as doubles, ``label`` (the label's index, NULL
    when missing or unknown), then any other input columns unchanged.
    """

    key = param("key", "row key column")
    answers = param("answers", "answer columns in feature order")
    stringAnswers = param("stringAnswers", "answers that are encoded categories")
    modes = param("modes", "string answer to mode")
    dictionaries = param("dictionaries", "string answer to categories in index order")
    means = param("means", "numeric answer to mean")
    labelCol = param("labelCol", "label column of the raw table")
    labels = param("labels", "label categories in index order")
    outputPrefix = param("outputPrefix", "prefix of prepared answer columns; empty replaces them in place")
    _defaults = {"outputPrefix": "", "tails": {}}

    def __init__(self, **kwargs):
        super().__init__(**kwargs)

    def with_prefix(self, prefix: str) -> "PreparationModel":
        """The same state writing prepared answers to ``prefix + name`` and
        keeping the raw columns, as scoring pipelines need."""
        return self._with(outputPrefix=prefix)

    def with_means_of(self, train: DataFrame) -> "PreparationModel":
        """The same dictionaries, with the numeric means of ``train``: training
        rows whose numbers alone have changed since the preparation was fitted."""
        strings = set(self.get("stringAnswers"))
        return self._with(means=_means(train, [c for c in self.get("answers") if c not in strings]))

    def _with(self, **changed) -> "PreparationModel":
        return PreparationModel(**{p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)} | changed)

    def feature_names(self) -> list[str]:
        """Names of the prepared answer columns in feature order."""
        prefix = self.get("outputPrefix")
        return [prefix + c for c in self.get("answers")]

    def answer_names(self) -> list[str]:
        return list(self.get("answers"))

    def categorical_names(self) -> list[str]:
        prefix = self.get("outputPrefix")
        return [prefix + c for c in self.get("stringAnswers")]

    def label_names(self) -> list[str]:
        return list(self.get("labels"))

    def dictionary_size(self, name: str) -> int:
        tails = self.get("tails")
        return tails[name]["size"] if name in tails else len(self.get("dictionaries")[name])

    def max_category_count(self) -> int:
        return max([self.dictionary_size(c) + 1 for c in self.get("stringAnswers")] or [2])

    def declared_categories(self, name: str) -> int:
        """The number of values a tree model is told that an encoded answer has.

        It is the dictionary's size and one for unseen values, or more where
        trees would otherwise try every grouping of the values.
        """
        return ordered_category_count(self.dictionary_size(name) + 1, self.max_category_count())

    def _transform(self, df: DataFrame) -> DataFrame:
        key, label = self.get("key"), self.get("labelCol")
        answers, strings = self.get("answers"), set(self.get("stringAnswers"))
        modes, dicts, means = self.get("modes"), self.get("dictionaries"), self.get("means")
        tails = self.get("tails")
        prefix = self.get("outputPrefix")
        types = column_types(df)
        for c in answers:
            if c not in types:
                raise ValueError(f"input lacks the answer column {c!r}")
        prepared = []
        for c in answers:
            if c in strings:
                v = col(c).cast("string")
                if modes.get(c) is not None:
                    v = F.coalesce(v, F.lit(modes[c]))
            else:
                v = as_value(c, types[c]) if is_numeric(types[c]) else col(c).try_cast("double")
                if means.get(c) is not None:
                    v = F.coalesce(v, F.lit(float(means[c])))
            prepared.append(v.alias(prefix + c))
        raw_label = col(label).cast("string") if label in types else F.lit(None).cast("string")
        prepared.append(raw_label.alias("label"))
        if prefix:
            produced = {prefix + c for c in answers} | {"label", *SCORE_COLUMNS}
            staged = df.select(*[col(c) for c in df.columns if c not in produced], *prepared)
        else:
            head = [col(key)] + ([col("split")] if "split" in types else [])
            taken = {key, "split", label, "label", *answers, *SCORE_COLUMNS}
            staged = df.select(*head, *prepared, *[col(c) for c in df.columns if c not in taken])
        names = {prefix + c: c for c in answers if c in strings}
        values = {n: col(n) for n in names}
        values["label"] = col("label")
        heads = {n: dicts[c] for n, c in names.items()}
        heads["label"] = self.get("labels")
        tail_of = {n: tails[c] for n, c in names.items() if c in tails}
        meta = {n: nominal_metadata(n, self.declared_categories(c)) for n, c in names.items()}
        return encode_columns(staged, values, heads, tail_of, unseen={"label": "null"}, metadata=meta)


def fit_preparation(df: DataFrame, *, key: str, answers: Sequence[str], label: str,
                    train=None, head_size: int = HEAD_SIZE) -> PreparationModel:
    """Fit the preparation in two passes over ``df``.

    ``df`` holds every labelled row (for the label dictionary); ``train`` is
    a boolean column selecting the training rows that the fills and answer
    dictionaries are learned from (default: all rows). One pass counts
    category values (the dictionaries must reach the driver anyway), the
    other averages the numeric answers.
    """
    types = column_types(df)
    strings = [c for c in answers if is_string(types[c])]
    numbers = [c for c in answers if c not in strings]
    modes, dicts, tails = fit_modes_and_dictionaries(df, strings + [label], fill=strings, where=train,
                                                     always=[label], head_size=head_size)
    labels = dicts.pop(label)
    modes.pop(label)
    means = _means(df if train is None else df.where(train), numbers)
    return PreparationModel(key=key, answers=list(answers), stringAnswers=strings, modes=modes,
                            dictionaries=dicts, means=means, labelCol=label, labels=labels, tails=tails)


def _means(rows: DataFrame, numbers: Sequence[str]) -> dict[str, float | None]:
    if not numbers:
        return {}
    types = column_types(rows)
    row = rows.agg(*[F.avg(as_value(c, types[c]) if is_numeric(types[c]) else col(c).try_cast("double"))
                     .alias(f"m{i}") for i, c in enumerate(numbers)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(numbers)}


class NonNegativeFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Raises negative elements of the ``features`` vector to 0.

    Placed before multinomial naive Bayes, which rejects negative inputs; a
    test or new row below the training minimum scales to a negative value.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        from tabwise.operators.features import clip_negative
        return df.withColumn("features", clip_negative("features"))


def label_name(prep: PreparationModel, index_col: str):
    """The class name for a label index column, from the fitted dictionary."""
    names = F.array(*[F.lit(v) for v in prep.label_names()])
    return F.when(col(index_col).isNotNull(), F.try_element_at(names, col(index_col).cast("int") + 1))
