"""Shared, materialised training state for the model queries.

Building the feature table means validating and balancing pages, fitting the
clamp, scale and text model, and scoring every page's text: several jobs.
The result is written once per session and input files under the shared
checkpoint root, and later queries read the written tables (lineage cut),
instead of recomputing them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.operators.features import FEATURE_TABLE_COLUMNS, PageFeaturizer, PageFeaturizerModel
from urlsentry.operators.joins import checked_broadcast
from urlsentry.operators.pages import split_valid
from urlsentry.operators.sampling import balance_classes
from urlsentry.session import new_work_dir, shared_root
from urlsentry.sources.csv import write_csv
from urlsentry.sources.tables import read_pages, read_table

DEFAULT_SEED = 42


@dataclass
class FeatureContext:
    path: str
    featurizer: PageFeaturizerModel
    train: DataFrame      # balanced training feature table
    test: DataFrame       # valid distinct test pages, featurised with the training fit


def balanced_training_pages(spark: SparkSession, base_dir: str, out_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many good as bad valid training pages, written once since every fit reads them.

    Pages are chosen by key and label, so that texts are read and shuffled for the chosen ones only.
    """
    pages = read_pages(spark, base_dir, "train")
    keys = split_valid(pages)[0].select("row_id", "label")
    shared_root(spark)
    chosen = balance_classes(keys.checkpoint(), seed=seed).select("row_id")
    chosen = checked_broadcast(chosen, 1_000_000)  # numbers only
    split_valid(pages.join(chosen, "row_id", "left_semi"))[0].write.parquet(f"{out_dir}/balanced_pages")
    return spark.read.parquet(f"{out_dir}/balanced_pages")


def build_context(spark: SparkSession, base_dir: str, out_dir: str, seed: int = DEFAULT_SEED) -> FeatureContext:
    """Fit on balanced training pages, featurise train and test, write all of it."""
    balanced = balanced_training_pages(spark, base_dir, out_dir, seed)
    featurizer = PageFeaturizer().fit(balanced, read_table(spark, base_dir, "text_labels"),
                                      read_table(spark, base_dir, "suffix_rules"))
    featurizer.save(f"{out_dir}/state")
    train = featurizer.transform(balanced).select(*FEATURE_TABLE_COLUMNS)
    train.write.mode("overwrite").parquet(f"{out_dir}/train_features")
    train_back = spark.read.parquet(f"{out_dir}/train_features")
    write_csv(train_back.orderBy("row_id"), f"{out_dir}/train_features_csv")
    valid_test, _ = split_valid(read_pages(spark, base_dir, "test"))
    featurizer.transform(valid_test).select(*FEATURE_TABLE_COLUMNS).write.mode("overwrite").parquet(
        f"{out_dir}/test_features")
    return FeatureContext(out_dir, featurizer, train_back, spark.read.parquet(f"{out_dir}/test_features"))


_CONTEXTS: dict[tuple, FeatureContext] = {}


def input_version(spark: SparkSession, base_dir: str) -> tuple:
    """Changes whenever a file that the features are made from is replaced, added or removed."""
    details = [f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
    return tuple(read_table(spark, base_dir, table).select(F.xxhash64(*details).alias("file")).distinct()
                 .agg(F.bit_xor("file")).first()[0] for table in ("web_train", "web_test", "text_labels", "suffix_rules"))


def feature_context(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> FeatureContext:
    """The materialised feature state for ``base_dir``, built once per session and state of its files."""
    key = (spark.sparkContext.applicationId, os.path.abspath(base_dir), input_version(spark, base_dir), seed)
    ctx = _CONTEXTS.get(key)
    if ctx is None:
        ctx = build_context(spark, base_dir, new_work_dir(spark, "features"), seed)
        _CONTEXTS[key] = ctx
    return ctx


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("label").cast("int"))
