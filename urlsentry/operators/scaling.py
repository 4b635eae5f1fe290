"""Interquartile clamping and min-max scaling as persistable ML stages.

Each fit is a single aggregate that returns a handful of numbers to the
driver; each transform embeds them as literals in null-preserving column
expressions, so scoring stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _Cols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to transform",
                      typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "output columns (default: in place)",
                       typeConverter=TypeConverters.toListString)

    def _outputs(self) -> list[str]:
        if self.isSet(self.outputCols):
            return self.getOrDefault(self.outputCols)
        return self.getOrDefault(self.inputCols)


class IQRClamp(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fit interquartile fences ``[Q1 - w*IQR, Q3 + w*IQR]`` per column.

    ``relativeError`` 0 uses exact linearly interpolated quartiles
    (``percentile``, which keeps each distinct value in memory: right for
    lengths); a positive value uses ``percentile_approx`` with that error.
    """

    whisker = Param(Params._dummy(), "whisker", "IQR multiple", typeConverter=TypeConverters.toFloat)
    relativeError = Param(Params._dummy(), "relativeError", "0 for exact quartiles",
                          typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, whisker=1.5, relativeError=0.0):
        super().__init__()
        self._setDefault(whisker=1.5, relativeError=0.0)
        self._set(**self._input_kwargs)

    def quartiles(self, df: DataFrame) -> list[tuple[float, float]]:
        cols = self.getOrDefault(self.inputCols)
        err = self.getOrDefault(self.relativeError)
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            if err > 0:
                aggs.append(F.percentile_approx(x, [0.25, 0.75], int(round(1.0 / err))).alias(c))
            else:
                aggs.append(F.percentile(x, [0.25, 0.75]).alias(c))
        row = df.agg(*aggs).first()
        return [(row[c][0], row[c][1]) if row[c] is not None else (None, None) for c in cols]

    def _fit(self, df: DataFrame) -> "IQRClampModel":
        w = self.getOrDefault(self.whisker)
        q = self.quartiles(df)
        lower = [None if q1 is None else q1 - w * (q3 - q1) for q1, q3 in q]
        upper = [None if q1 is None else q3 + w * (q3 - q1) for q1, q3 in q]
        model = IQRClampModel(inputCols=self.getOrDefault(self.inputCols), outputCols=self._outputs(),
                              lower=[float("nan") if v is None else v for v in lower],
                              upper=[float("nan") if v is None else v for v in upper])
        return model


class IQRClampModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    lower = Param(Params._dummy(), "lower", "lower fences", typeConverter=TypeConverters.toListFloat)
    upper = Param(Params._dummy(), "upper", "upper fences", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, lower=None, upper=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def bounds(self) -> dict[str, tuple[float, float]]:
        return dict(zip(self.getOrDefault(self.inputCols),
                        zip(self.getOrDefault(self.lower), self.getOrDefault(self.upper))))

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for (c, (lo, hi)), o in zip(self.bounds().items(), self._outputs()):
            x = F.col(c).cast("double")
            out[o] = (F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi))
                      .otherwise(x))
        return df.withColumns(out)


class MinMaxScale(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fit per-column min and max; a constant column scales to 0."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MinMaxScaleModel":
        cols = self.getOrDefault(self.inputCols)
        aggs = []
        for c in cols:
            aggs += [F.min(F.col(c).cast("double")).alias(f"lo_{c}"),
                     F.max(F.col(c).cast("double")).alias(f"hi_{c}")]
        row = df.agg(*aggs).first()
        nan = float("nan")
        return MinMaxScaleModel(
            inputCols=cols, outputCols=self._outputs(),
            minimum=[nan if row[f"lo_{c}"] is None else row[f"lo_{c}"] for c in cols],
            maximum=[nan if row[f"hi_{c}"] is None else row[f"hi_{c}"] for c in cols])


class MinMaxScaleModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    minimum = Param(Params._dummy(), "minimum", "column minima", typeConverter=TypeConverters.toListFloat)
    maximum = Param(Params._dummy(), "maximum", "column maxima", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, minimum=None, maximum=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def ranges(self) -> dict[str, tuple[float, float]]:
        return dict(zip(self.getOrDefault(self.inputCols),
                        zip(self.getOrDefault(self.minimum), self.getOrDefault(self.maximum))))

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for (c, (lo, hi)), o in zip(self.ranges().items(), self._outputs()):
            span = hi - lo
            x = F.col(c).cast("double")
            out[o] = F.lit(0.0) * x if not span > 0 else (x - F.lit(lo)) / F.lit(span)
        return df.withColumns(out)
