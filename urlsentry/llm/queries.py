"""Corpus jobs over a folder of input tables, one Parquet table each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.llm.bit_sliced import top_inner_products
from urlsentry.llm.filter_audit import audit_text_filters
from urlsentry.llm.html_text import extract_main_text
from urlsentry.llm.language import fit_languages, identify_languages
from urlsentry.llm.lexical_search import search_documents
from urlsentry.llm.license_scan import scan_licenses
from urlsentry.llm.packing import pack_documents
from urlsentry.llm.piece_sampling import sample_segmentations
from urlsentry.llm.sharding import shard_documents
from urlsentry.llm.simhash import simhash_groups
from urlsentry.llm.token_counts import count_tokens
from urlsentry.llm.toxicity import fit_toxicity, score_toxicity
from urlsentry.llm.vector_graph import vector_duplicates
from urlsentry.sources.tables import read_table


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, dealt by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document: fingerprints of 4-word shingles within 4 bits."""
    return simhash_groups(read_table(spark, folder, "documents"), width=4, distance=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw one fold in four."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw one fold in five."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes."""
    return shard_documents(read_table(spark, folder, "documents"), shards=24)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products, among all vectors, of each vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of at least 0.9."""
    return vector_duplicates(read_table(spark, folder, "embeddings"), threshold=0.9)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document into vocabulary pieces."""
    return sample_segmentations(read_table(spark, folder, "documents"), samples=2)


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes per source, in every order of the filters."""
    return audit_text_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents")).drop("places")
