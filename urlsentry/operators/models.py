"""The eight tuned classifiers as one fitted, storable ensemble.

Each model adds its 0/1 prediction as a column of the scored DataFrame, so
the eight predictions and the votes come out of one pass over the pages
instead of eight joins.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.operators.features import FEATURE_SETS
from urlsentry.operators.knn import KNNModel
from urlsentry.operators.naive_bayes import GaussianNB, GaussianNBModel
from urlsentry.operators.trees import FOREST_PRESETS, TREE_PRESETS, fit_forest_model, fit_tree_model

# name -> (kind, feature set, parameters): the tuned setting of each of the eight models.
TUNED_MODELS = {
    "knn_full": ("knn", "FULL8", {"k": 190}),
    "nb_full": ("nb", "FULL8", {"smoothing": 1e-9}),
    "tree_full": ("tree", "FULL8", TREE_PRESETS["tuned_full"]),
    "forest_full": ("forest", "FULL8", FOREST_PRESETS["tuned_full"]),
    "knn_reduced": ("knn", "KBEST5", {"k": 195}),
    "nb_reduced": ("nb", "MANUAL3", {"smoothing": 1e-9}),
    "tree_reduced": ("tree", "MANUAL3", TREE_PRESETS["tuned_reduced"]),
    "forest_reduced": ("forest", "MANUAL3", FOREST_PRESETS["tuned_reduced"]),
}

# The untuned settings: k = 3, default smoothing, depth-3 trees, 100-tree forests.
BASELINE_MODELS = {
    "knn_full": ("knn", "FULL8", {"k": 3}),
    "nb_full": ("nb", "FULL8", {"smoothing": 1e-9}),
    "tree_full": ("tree", "FULL8", TREE_PRESETS["baseline"]),
    "forest_full": ("forest", "FULL8", FOREST_PRESETS["baseline"]),
    "knn_reduced": ("knn", "KBEST5", {"k": 3}),
    "nb_reduced": ("nb", "KBEST5", {"smoothing": 1e-9}),
    "tree_reduced": ("tree", "KBEST5", TREE_PRESETS["baseline"]),
    "forest_reduced": ("forest", "KBEST5", FOREST_PRESETS["baseline"]),
}


@dataclass
class FittedModel:
    name: str
    kind: str
    feature_set: str
    params: dict
    model: object = field(repr=False)

    @property
    def features(self) -> list[str]:
        return FEATURE_SETS[self.feature_set]

    def add_prediction(self, df: DataFrame, out: str | None = None) -> DataFrame:
        """``df`` plus an int column ``out`` (default: the model name)."""
        out = out or self.name
        if self.kind == "knn":
            preds = self.model.transform(df).select("row_id", F.col("prediction").alias(out))
            return df.join(preds, "row_id", "inner")
        if self.kind == "nb":
            return self.model.copy({self.model.predictionCol: out}).transform(df).withColumn(
                out, F.col(out).cast("int"))
        scored = self.model.transform(df)
        return scored.withColumn(out, F.col("_pred").cast("int")).drop(
            "_features", "_raw", "_prob", "_pred")

    def predict(self, df: DataFrame) -> DataFrame:
        """row_id, prediction and label."""
        lab = [F.col("label").cast("int").alias("label")] if "label" in df.columns else []
        return self.add_prediction(df, "prediction").select("row_id", "prediction", *lab)

    def save(self, path: str, spark: SparkSession) -> str:
        meta = json.dumps({"name": self.name, "kind": self.kind, "feature_set": self.feature_set,
                           "params": self.params})
        spark.createDataFrame([(meta,)], "meta string").write.mode("overwrite").json(f"{path}/meta")
        if self.kind == "knn":
            self.model.save(f"{path}/model")
        else:
            self.model.write().overwrite().save(f"{path}/model")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        kind = meta["kind"]
        if kind == "knn":
            model = KNNModel.load(spark, f"{path}/model")
        elif kind == "nb":
            model = GaussianNBModel.load(f"{path}/model")
        else:
            model = PipelineModel.load(f"{path}/model")
        return cls(meta["name"], kind, meta["feature_set"], meta["params"], model)


def fit_model(name: str, kind: str, feature_set: str, params: dict, train: DataFrame) -> FittedModel:
    features = FEATURE_SETS[feature_set]
    if kind == "knn":
        model = KNNModel(train, features, int(params["k"]))
    elif kind == "nb":
        model = GaussianNB(featureCols=features, smoothing=float(params.get("smoothing", 1e-9))).fit(train)
    elif kind == "tree":
        model = fit_tree_model(train, features, **params)
    elif kind == "forest":
        model = fit_forest_model(train, features, **params)
    else:
        raise ValueError(f"unknown model kind {kind}")
    return FittedModel(name, kind, feature_set, dict(params), model)


class Ensemble:
    """Named fitted models; scores pages with every model and votes."""

    def __init__(self, models: dict[str, FittedModel]):
        self.models = models

    @classmethod
    def fit(cls, train: DataFrame, specs: dict = TUNED_MODELS) -> "Ensemble":
        return cls({name: fit_model(name, kind, fs, params, train)
                    for name, (kind, fs, params) in specs.items()})

    def predict_all(self, df: DataFrame) -> DataFrame:
        """``df`` plus one 0/1 column per model.

        A neighbour search reads its rows several times, so it gets ``df``
        itself and not the rows with all predictions made before it.
        """
        out, searches = df, [m for m in self.models.values() if m.kind == "knn"]
        for m in self.models.values():
            if m.kind != "knn":
                out = m.add_prediction(out)
        for m in searches:
            found = m.model.transform(df).select("row_id", F.col("prediction").alias(m.name))
            out = out.join(found.hint("merge"), "row_id", "inner")  # a row for each page: too many to broadcast
        return out.select(*df.columns, *self.models)

    def save(self, path: str, spark: SparkSession) -> str:
        for name, m in self.models.items():
            m.save(f"{path}/{name}", spark)
        spark.createDataFrame([(n,) for n in self.models], "name string").write.mode(
            "overwrite").parquet(f"{path}/_models")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        names = [r["name"] for r in spark.read.parquet(f"{path}/_models").collect()]
        return cls({n: FittedModel.load(spark, f"{path}/{n}") for n in names})
