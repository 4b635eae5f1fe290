"""Declared schemas of the input tables and readers for them.

Every table is one Parquet file ``<base_dir>/<name>.parquet``.  Reading with a
declared schema keeps types fixed and lets the scan prune columns and push
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGES_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("url_len", T.LongType()),
    T.StructField("ip_add", T.StringType()),
    T.StructField("geo_loc", T.StringType()),
    T.StructField("tld", T.StringType()),
    T.StructField("who_is", T.StringType()),
    T.StructField("https", T.StringType()),
    T.StructField("js_len", T.DoubleType()),
    T.StructField("js_obf_len", T.DoubleType()),
    T.StructField("content", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

COMPANIES_SCHEMA = T.StructType([
    T.StructField("src_pos", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("domain", T.StringType()),
])

COUNTRIES_SCHEMA = T.StructType([T.StructField("name", T.StringType())])

COUNTRY_ALIASES_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("name", T.StringType()),
])

SUFFIX_RULES_SCHEMA = T.StructType([T.StructField("rule", T.StringType())])

TEXT_LABELS_SCHEMA = T.StructType([
    T.StructField("text_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_offensive", T.IntegerType()),
])

MODEL_COLUMNS = ["knn_full", "nb_full", "tree_full", "forest_full",
                 "knn_reduced", "nb_reduced", "tree_reduced", "forest_reduced"]
SCORE_COLUMNS = ["knn_full_score", "forest_full_score"]

MODEL_PREDICTIONS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("label", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in MODEL_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS]
)

SCHEMAS = {
    "web_train": PAGES_SCHEMA,
    "web_test": PAGES_SCHEMA,
    "companies": COMPANIES_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "country_aliases": COUNTRY_ALIASES_SCHEMA,
    "suffix_rules": SUFFIX_RULES_SCHEMA,
    "text_labels": TEXT_LABELS_SCHEMA,
    "model_predictions": MODEL_PREDICTIONS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Path for a file stream over one table, whether it is one file or a folder.

    File streams take folders; a glob matching exactly the table path (its
    last character written as a one-character class) works for both.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_pages(spark: SparkSession, base_dir: str, which: str = "train") -> DataFrame:
    """Raw crawled pages, ``which`` is ``train`` or ``test``."""
    return read_table(spark, base_dir, f"web_{which}")
