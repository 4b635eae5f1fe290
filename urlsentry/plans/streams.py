"""Streaming queries over the test pages read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urlsentry.operators.models import Ensemble
from urlsentry.plans.context import feature_context
from urlsentry.session import new_work_dir
from urlsentry.sources.tables import stream_path
from urlsentry.streaming.pages_stream import run_daily_counts, run_scoring


def daily_page_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct test pages per crawl day and label, computed as a stream."""
    root = new_work_dir(spark, "daily_page_counts")
    return run_daily_counts(spark, stream_path(base_dir, "web_test"), f"{root}/counts", f"{root}/checkpoint")


def stream_score_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One eight-model decision per valid test page, scored as a stream.

    The training fit (features and the eight tuned models) is made once and
    stored; the stream only loads and applies it.
    """
    ctx = feature_context(spark, base_dir)
    root = new_work_dir(spark, "stream_score_pages")
    ctx.featurizer.save(f"{root}/state/features")
    Ensemble.fit(ctx.train).save(f"{root}/state/models", spark)
    return run_scoring(spark, stream_path(base_dir, "web_test"), f"{root}/state/features",
                       f"{root}/state/models", f"{root}/out", f"{root}/checkpoint")
