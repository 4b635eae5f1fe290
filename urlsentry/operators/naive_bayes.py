"""Gaussian naive Bayes with variance smoothing, as a persistable ML stage.

Fit is one aggregate: per class and feature the mean and population
variance, the class counts, and every feature's overall population variance.
Each variance is raised by ``smoothing`` times the largest overall variance.
Prediction compares the two joint log-likelihoods in a column expression
(ties go to class 0), so scoring stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class _NBParams(Params):
    featureCols = Param(Params._dummy(), "featureCols", "feature columns",
                        typeConverter=TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column",
                          typeConverter=TypeConverters.toString)
    smoothing = Param(Params._dummy(), "smoothing", "variance smoothing", typeConverter=TypeConverters.toFloat)


class GaussianNB(Estimator, _NBParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, featureCols=None, labelCol="label", predictionCol="prediction", smoothing=1e-9):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction", smoothing=1e-9)
        self._set(**self._input_kwargs)

    def moments(self, df: DataFrame) -> dict:
        cols = self.getOrDefault(self.featureCols)
        y = F.col(self.getOrDefault(self.labelCol))
        aggs = [F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1")]
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            for k in (0, 1):
                aggs += [F.avg(F.when(y == k, x)).alias(f"m{k}_{i}"),
                         F.var_pop(F.when(y == k, x)).alias(f"v{k}_{i}")]
            aggs.append(F.var_pop(x).alias(f"v_{i}"))
        return df.agg(*aggs).first().asDict()

    def model_from_moments(self, r: dict, smoothing: float | None = None) -> "GaussianNBModel":
        cols = self.getOrDefault(self.featureCols)
        s = self.getOrDefault(self.smoothing) if smoothing is None else smoothing
        eps = s * max([r[f"v_{i}"] or 0.0 for i in range(len(cols))] or [0.0])
        n0, n1 = r["n0"], r["n1"]
        n = n0 + n1
        return GaussianNBModel(
            featureCols=cols, predictionCol=self.getOrDefault(self.predictionCol),
            theta0=[r[f"m0_{i}"] or 0.0 for i in range(len(cols))],
            theta1=[r[f"m1_{i}"] or 0.0 for i in range(len(cols))],
            var0=[(r[f"v0_{i}"] or 0.0) + eps for i in range(len(cols))],
            var1=[(r[f"v1_{i}"] or 0.0) + eps for i in range(len(cols))],
            prior0=n0 / n if n else 0.5, prior1=n1 / n if n else 0.5)

    def _fit(self, df: DataFrame) -> "GaussianNBModel":
        return self.model_from_moments(self.moments(df))


class GaussianNBModel(Model, _NBParams, DefaultParamsReadable, DefaultParamsWritable):
    theta0 = Param(Params._dummy(), "theta0", "class-0 means", typeConverter=TypeConverters.toListFloat)
    theta1 = Param(Params._dummy(), "theta1", "class-1 means", typeConverter=TypeConverters.toListFloat)
    var0 = Param(Params._dummy(), "var0", "class-0 variances", typeConverter=TypeConverters.toListFloat)
    var1 = Param(Params._dummy(), "var1", "class-1 variances", typeConverter=TypeConverters.toListFloat)
    prior0 = Param(Params._dummy(), "prior0", "class-0 prior", typeConverter=TypeConverters.toFloat)
    prior1 = Param(Params._dummy(), "prior1", "class-1 prior", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featureCols=None, predictionCol="prediction", theta0=None, theta1=None,
                 var0=None, var1=None, prior0=None, prior1=None):
        super().__init__()
        self._setDefault(predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _log_likelihood(self, k: int) -> Column:
        g = self.getOrDefault
        theta, var = (g(self.theta0), g(self.var0)) if k == 0 else (g(self.theta1), g(self.var1))
        prior = g(self.prior0) if k == 0 else g(self.prior1)
        total = F.lit(math.log(prior) if prior > 0 else -math.inf)
        for c, m, v in zip(g(self.featureCols), theta, var):
            if v <= 0:
                continue
            x = F.col(c).cast("double")
            total = total - F.lit(0.5 * math.log(2 * math.pi * v)) - (x - F.lit(m)) * (x - F.lit(m)) / F.lit(2 * v)
        return total

    def _transform(self, df: DataFrame) -> DataFrame:
        pred = F.when(self._log_likelihood(1) > self._log_likelihood(0), 1).otherwise(0).cast("int")
        return df.withColumn(self.getOrDefault(self.predictionCol), pred)
