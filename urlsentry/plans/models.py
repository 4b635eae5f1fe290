"""Classifier queries: fit on the balanced training features, predict test pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.operators.ensemble import ALL_MODELS, vote_column
from urlsentry.operators.features import FEATURE_SETS, PageFeaturizerModel
from urlsentry.operators.models import TUNED_MODELS, Ensemble, fit_model
from urlsentry.operators.pages import split_valid
from urlsentry.operators.trees import FOREST_PRESETS, TREE_PRESETS, fit_tree_model, tree_nodes
from urlsentry.plans.context import feature_context
from urlsentry.plans.evaluation import compare_models
from urlsentry.session import new_work_dir
from urlsentry.sources.tables import read_pages

log = logging.getLogger(__name__)


def _fit_predict(spark: SparkSession, base_dir: str, kind: str, feature_set: str, params: dict) -> DataFrame:
    ctx = feature_context(spark, base_dir)
    model = fit_model(f"{kind}_{feature_set}", kind, feature_set, params, ctx.train)
    return model.predict(ctx.test)


def knn_classify(spark: SparkSession, base_dir: str, feature_set: str = "FULL8", k: int = 3) -> DataFrame:
    """Majority label of the k nearest training pages (exact Euclidean)."""
    return _fit_predict(spark, base_dir, "knn", feature_set, {"k": k})


def gaussian_nb(spark: SparkSession, base_dir: str, feature_set: str = "KBEST5",
                smoothing: float = 1e-9) -> DataFrame:
    """Gaussian naive Bayes with variance smoothing.

    The default set leaves out the ``gov`` flag: no bad page has that suffix,
    and a feature without variance in one class outweighs all others.
    """
    return _fit_predict(spark, base_dir, "nb", feature_set, {"smoothing": smoothing})


def decision_tree(spark: SparkSession, base_dir: str, feature_set: str = "FULL8",
                  preset: str = "tuned_full") -> DataFrame:
    """Binary classification tree with one of the tuned presets."""
    return _fit_predict(spark, base_dir, "tree", feature_set, TREE_PRESETS[preset])


def random_forest(spark: SparkSession, base_dir: str, feature_set: str = "FULL8",
                  preset: str = "baseline") -> DataFrame:
    """Random forest averaging its trees' class probabilities."""
    return _fit_predict(spark, base_dir, "forest", feature_set, FOREST_PRESETS[preset])


def tree_nodes_of(spark: SparkSession, base_dir: str, feature_set: str = "FULL8",
                  preset: str = "tuned_full") -> DataFrame:
    """Every node of a fitted decision tree, read back from its saved form."""
    ctx = feature_context(spark, base_dir)
    features = FEATURE_SETS[feature_set]
    model = fit_tree_model(ctx.train, features, **TREE_PRESETS[preset])
    path = f"{new_work_dir(spark, 'tree')}/tree"
    model.stages[-1].write().overwrite().save(path)
    return tree_nodes(spark, path, features)


def model_store_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the eight tuned models before saving and after reloading.

    Models and the fitted feature state are written to storage and reloaded
    in a fresh session (its own SQL state), which makes the features of the
    raw test pages again and scores them.
    """
    ctx = feature_context(spark, base_dir)
    root = new_work_dir(spark, "model_store")
    ensemble = Ensemble.fit(ctx.train)
    ensemble.save(f"{root}/models", spark)
    ctx.featurizer.save(f"{root}/features")
    ensemble.predict_all(ctx.test).select("row_id", *ALL_MODELS).write.mode("overwrite").parquet(
        f"{root}/before")

    fresh = spark.newSession()
    reloaded = Ensemble.load(fresh, f"{root}/models")
    valid, _ = split_valid(read_pages(fresh, base_dir, "test"))
    PageFeaturizerModel.load(fresh, f"{root}/features").transform(valid).write.parquet(f"{root}/test_features")
    reloaded.predict_all(fresh.read.parquet(f"{root}/test_features")).select("row_id", *ALL_MODELS).write.mode("overwrite").parquet(
        f"{root}/after")

    before = spark.read.parquet(f"{root}/before")
    after = spark.read.parquet(f"{root}/after")
    cells = lambda side: F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias(side))
                                   for m in ALL_MODELS])
    b = before.select("row_id", F.inline(cells("before")))
    a = after.select("row_id", F.inline(cells("after")))
    return b.join(a, ["row_id", "model"], "inner").select("model", "row_id", "before", "after")


def train_vote_evaluate(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Tune, fit, store and reload the eight models, vote, and report quality.

    k for both k-NN models comes from held-out training pages and naive Bayes
    smoothing from the three-fold search; trees and forests use the tuned
    presets.  Returns the model comparison table of the reloaded models and
    the three votes on the valid test pages.
    """
    from urlsentry.plans.tuning import best_k_per_set, best_nb_smoothing

    ctx = feature_context(spark, base_dir)
    specs = dict(TUNED_MODELS)
    best_k = best_k_per_set(ctx)
    specs["knn_full"] = ("knn", "FULL8", {"k": best_k["FULL8"]})
    specs["knn_reduced"] = ("knn", "KBEST5", {"k": best_k["KBEST5"]})
    smoothing = best_nb_smoothing(ctx, ["FULL8", "MANUAL3"])
    for name, fs in (("nb_full", "FULL8"), ("nb_reduced", "MANUAL3")):
        specs[name] = ("nb", fs, {"smoothing": smoothing[fs]})
    root = new_work_dir(spark, "ensemble")
    Ensemble.fit(ctx.train, specs).save(root, spark)
    ensemble = Ensemble.load(spark, root)
    scored = ensemble.predict_all(ctx.test).select("row_id", "label", *ALL_MODELS)
    log.info("ensemble stored in %s", root)
    return compare_models(scored, seed)


def ensemble_votes(ensemble: Ensemble, features: DataFrame, seed: int = 42) -> DataFrame:
    """row_id, label, the eight predictions and the final vote."""
    scored = ensemble.predict_all(features)
    return scored.withColumn("vote", vote_column(ALL_MODELS, seed))
