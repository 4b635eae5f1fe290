"""The eight page features and the fitted state that produces them.

``PageFeaturizer.fit`` learns, from training pages, the interquartile fences
and min-max ranges of the three lengths and the offensive-text model;
``PageFeaturizerModel.transform`` only applies them, so test and streamed
pages get exactly the training-time transforms.  The state saves to and loads
from one folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.functions.codes import gov_flag
from urlsentry.operators.scaling import IQRClamp, IQRClampModel, MinMaxScale, MinMaxScaleModel
from urlsentry.operators.text_model import fit_text_model, round_half_even, score_text
from urlsentry.operators.urls import with_url_words

LENGTH_COLUMNS = ["url_len", "js_len", "js_obf_len"]
SCALED_COLUMNS = [f"{c}_scaled" for c in LENGTH_COLUMNS]
FEATURE_COLUMNS = ["url_vect", "is_gov_tld", "who_is", "https", "profanity_score_prob",
                   "url_len_scaled", "js_len_scaled", "js_obf_len_scaled"]
FEATURE_SETS = {
    "FULL8": FEATURE_COLUMNS,
    "KBEST5": ["who_is", "https", "profanity_score_prob", "js_len_scaled", "js_obf_len_scaled"],
    "MANUAL3": ["url_vect", "is_gov_tld", "js_obf_len_scaled"],
}
FEATURE_TABLE_COLUMNS = ["row_id", *FEATURE_COLUMNS, "label"]


def fit_clamp_scale(pages: DataFrame, relative_error: float = 0.0) -> tuple[IQRClampModel, MinMaxScaleModel]:
    """Fences on ``pages``, then min-max ranges on the clamped values."""
    clamp = IQRClamp(inputCols=LENGTH_COLUMNS, outputCols=SCALED_COLUMNS,
                     relativeError=relative_error).fit(pages)
    scale = MinMaxScale(inputCols=SCALED_COLUMNS).fit(clamp.transform(pages))
    return clamp, scale


class PageFeaturizerModel:
    """Fitted clamp, scale and text model, plus the suffix rules for URL words."""

    def __init__(self, clamp: IQRClampModel, scale: MinMaxScaleModel, text_model: PipelineModel,
                 rules: DataFrame):
        self.clamp, self.scale, self.text_model, self.rules = clamp, scale, text_model, rules

    def transform(self, pages: DataFrame) -> DataFrame:
        """Valid distinct pages (0/1 codes) to ``row_id``, the eight features and label."""
        keep = ["row_id", "url", "tld", "who_is", "https", "content", *LENGTH_COLUMNS]
        if "label" in pages.columns:
            keep.append("label")
        df = with_url_words(pages.select(*keep), self.rules).select(*keep, "url_text")
        df = self.scale.transform(self.clamp.transform(df))
        df = df.withColumn("is_gov_tld", gov_flag("tld"))
        df = score_text(self.text_model, df, "content", "profanity_score_prob")
        df = score_text(self.text_model, df, "url_text", "url_vect")
        df = df.withColumn("url_vect", round_half_even("url_vect", 3))
        label = [F.col("label").cast("int")] if "label" in pages.columns else []
        return df.select("row_id", *[F.col(c) for c in FEATURE_COLUMNS], *label)

    def save(self, path: str) -> str:
        self.clamp.write().overwrite().save(f"{path}/clamp")
        self.scale.write().overwrite().save(f"{path}/scale")
        self.text_model.write().overwrite().save(f"{path}/text_model")
        self.rules.write.mode("overwrite").parquet(f"{path}/suffix_rules")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PageFeaturizerModel":
        return cls(IQRClampModel.load(f"{path}/clamp"), MinMaxScaleModel.load(f"{path}/scale"),
                   PipelineModel.load(f"{path}/text_model"), spark.read.parquet(f"{path}/suffix_rules"))


class PageFeaturizer:
    """Fit the page features on balanced training pages and labelled texts."""

    def __init__(self, relative_error: float = 0.0):
        self.relative_error = relative_error

    def fit(self, train_pages: DataFrame, text_labels: DataFrame, rules: DataFrame) -> PageFeaturizerModel:
        clamp, scale = fit_clamp_scale(train_pages, self.relative_error)
        text_model = fit_text_model(text_labels)
        return PageFeaturizerModel(clamp, scale, text_model, rules)


def feature_sets_long(features: DataFrame) -> DataFrame:
    """One row per page and named set with the set's values as array<double>."""
    cells = F.array(*[
        F.struct(F.lit(name).alias("feature_set"),
                 F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))
        for name, cols in FEATURE_SETS.items()])
    return features.select("row_id", F.inline(cells), F.col("label").cast("int").alias("label"))
