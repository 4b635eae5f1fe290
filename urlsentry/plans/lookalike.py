"""Look-alike queries: URL tokens of bad pages against company domain stems."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.operators.ensemble import REDUCED_MODELS, vote_column
from urlsentry.operators.lookalike import distinct_candidates, lookalike_pages, nearest_stems
from urlsentry.operators.models import TUNED_MODELS, Ensemble
from urlsentry.operators.pages import distinct_pages
from urlsentry.operators.urls import with_url_words
from urlsentry.plans.context import feature_context
from urlsentry.plans.pages import company_stems_of
from urlsentry.session import new_work_dir, shared_root
from urlsentry.sources.tables import read_pages, read_table

log = logging.getLogger(__name__)


def _bad_page_tokens(spark: SparkSession, base_dir: str, which: str) -> DataFrame:
    pages = distinct_pages(read_pages(spark, base_dir, which), ["url", "label"]).where(
        F.col("label") == "bad")
    words = with_url_words(pages.select("row_id", "url"), read_table(spark, base_dir, "suffix_rules"))
    return words.select("row_id", "token").where(F.col("token").isNotNull())


def _candidates(spark: SparkSession, base_dir: str, first_n: int | None = None) -> DataFrame:
    stems = company_stems_of(read_table(spark, base_dir, "companies"))
    if first_n is not None:
        stems = stems.orderBy("src_pos").limit(first_n)
    return distinct_candidates(stems)


def _write_report(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{new_work_dir(spark, name)}/report"
    df.write.mode("overwrite").parquet(path)
    log.info("%s written to %s", name, path)
    return spark.read.parquet(path)


def nearest_company_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest company stem of each distinct token of bad test pages, no cap."""
    tokens = _bad_page_tokens(spark, base_dir, "test")
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("pages"))
    nearest = nearest_stems(tokens, _candidates(spark, base_dir))
    return nearest.join(counts, "token", "inner").select(
        F.col("token").alias("risky_domain"), "edit_distance", "disguising_as", "pages")


def lookalike_domains(spark: SparkSession, base_dir: str, max_distance: int = 2,
                      min_distance: int = 0) -> DataFrame:
    """Bad test pages whose token lies within ``max_distance`` of a company stem."""
    report = lookalike_pages(_bad_page_tokens(spark, base_dir, "test"), _candidates(spark, base_dir),
                             max_distance, min_distance)
    return _write_report(spark, report, "lookalike_domains")


def lookalike_domains_capped(spark: SparkSession, base_dir: str, first_n: int = 30_000,
                             max_distance: int = 2) -> DataFrame:
    """The look-alike report against only the first ``first_n`` usable companies."""
    return lookalike_pages(_bad_page_tokens(spark, base_dir, "test"),
                           _candidates(spark, base_dir, first_n), max_distance)


def flag_bad_lookalikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest company stem of every bad training page's token, no cap."""
    report = lookalike_pages(_bad_page_tokens(spark, base_dir, "train"), _candidates(spark, base_dir))
    return _write_report(spark, report, "flag_bad_lookalikes")


def lookalike_report(spark: SparkSession, base_dir: str, max_distance: int = 2, seed: int = 42) -> DataFrame:
    """End to end: reduced-model vote on test pages, flagged URLs, look-alikes.

    The four reduced models are fitted on the balanced training features, the
    test pages they flag (majority vote, seeded coin on ties) are tokenised,
    and tokens within ``max_distance`` of a company stem are reported.
    """
    ctx = feature_context(spark, base_dir)
    specs = {name: TUNED_MODELS[name] for name in REDUCED_MODELS}
    scored = Ensemble.fit(ctx.train, specs).predict_all(ctx.test)
    flagged = scored.where(vote_column(REDUCED_MODELS, seed) == 1).select("row_id")
    pages = distinct_pages(read_pages(spark, base_dir, "test"), ["url"]).join(flagged.hint("merge"), "row_id", "left_semi")
    shared_root(spark)
    pages = pages.checkpoint()  # read several times below, and each time would score all pages again
    words = with_url_words(pages, read_table(spark, base_dir, "suffix_rules"))
    report = lookalike_pages(words.select("row_id", "token"), _candidates(spark, base_dir), max_distance)
    urls = pages.select("row_id", "url")
    return report.join(urls, "row_id", "inner").select(
        "row_id", "url", "risky_domain", "edit_distance", "disguising_as")
