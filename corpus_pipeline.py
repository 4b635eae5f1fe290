"""Turns raw documents into packed training sequences.

``run`` applies ``STAGES`` in order.  Each stage takes the documents that the
one before it kept, writes its result to the shared work folder and hands the
written table on, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.llm.common import stored
from urlsentry.llm.language import fit_languages, identify_languages
from urlsentry.llm.packing import pack_documents
from urlsentry.llm.simhash import simhash_groups
from urlsentry.llm.toxicity import fit_toxicity, score_toxicity
from urlsentry.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters.

    Languages are learned from the labelled documents; where none is labelled,
    or all as undetermined, every text with a letter is kept.
    """
    model = fit_languages(docs.where("lang <> 'und'"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model, only_known=True).select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labelled ones, calls toxic: none without labels."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, only_clean=True).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, or any if no id is given.

    Rows are told apart by a number, as ids may be null or shared by different
    texts.  The numbered rows are written, so that each keeps its number.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash_groups(rows, width=4, distance=4, key="_row").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min_by("_row", F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all remaining documents in training sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
