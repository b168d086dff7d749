"""Base classes for estimators whose fitted state is a few statistics.

The state is stored as ``pyspark.ml`` Params, so fitted models save and
load with any ``Pipeline``/``PipelineModel`` through the default writers.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class StatEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """An estimator configured by keyword params."""

    def __init__(self, **kwargs):
        super().__init__()
        self._init_params(**kwargs)

    def _init_params(self, **kwargs):
        defaults = getattr(self, "_defaults", {})
        self._setDefault(**defaults)
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def get(self, name: str):
        return self.getOrDefault(self.getParam(name))


class StatModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model whose state is plain JSON-friendly params."""

    def __init__(self, **kwargs):
        super().__init__()
        defaults = getattr(self, "_defaults", {})
        self._setDefault(**defaults)
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def get(self, name: str):
        return self.getOrDefault(self.getParam(name))
