"""Offensive-text score: a bag-of-words naive Bayes model trained on Spark.

Pipeline: ``RegexTokenizer`` (lower-cased letter/digit runs) ->
``CountVectorizer`` (vocabulary capped by size and minimum document
frequency, so the broadcast vocabulary has a fixed bound) -> multinomial
``NaiveBayes`` with add-one smoothing.  The score is the class-1 probability.
Text with no known token scores the class prior.  All three stages are
MLlib stages, so the fitted model saves and loads as a ``PipelineModel``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_COL = "_text"
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def text_pipeline(buckets: int = 1 << 14, smoothing: float = 0.1) -> Pipeline:
    """Tokens counted by hash bucket, so that every word counts however many there are.

    Smoothing is small, since it is added to each bucket of each class and would
    otherwise outweigh the rare class's own counts.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol=TEXT_COL, outputCol="_tokens", pattern=TOKEN_PATTERN,
                       gaps=True, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=buckets),
        NaiveBayes(featuresCol="_tf", labelCol="_y", modelType="multinomial", smoothing=smoothing,
                   probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred"),
    ])


def training_texts(text_labels: DataFrame) -> DataFrame:
    """Distinct labelled texts with non-null text, as (_text, _y)."""
    return (text_labels.dropDuplicates(["text_id"]).where(F.col("text").isNotNull())
            .select(F.col("text").alias(TEXT_COL), F.col("is_offensive").cast("double").alias("_y")))


def fit_text_model(text_labels: DataFrame, **params) -> PipelineModel:
    return text_pipeline(**params).fit(training_texts(text_labels))


def score_text(model: PipelineModel, df: DataFrame, text: str | Column, out: str) -> DataFrame:
    """Add ``out``, the class-1 probability of ``text`` (null text scores as '')."""
    src = F.col(text) if isinstance(text, str) else text
    prepared = df.withColumn(TEXT_COL, F.coalesce(src, F.lit("")))
    scored = model.transform(prepared)
    keep = [c for c in df.columns if c != out]
    return scored.select(*keep, vector_to_array("_prob")[1].alias(out))


def round_half_even(x: Column | str, decimals: int = 3) -> Column:
    """NumPy-style rounding: scale, round half to even on the binary value, unscale."""
    c = F.col(x) if isinstance(x, str) else x
    k = 10.0 ** decimals
    return F.rint(c * k) / k
