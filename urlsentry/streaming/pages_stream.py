"""Streaming jobs over crawled pages arriving with late rows.

Both jobs read pages as a file stream with a declared schema and drop repeated
deliveries.  Daily counts keep a 10-day event-time watermark on ``fetched_at``
and de-duplicate in streaming state (copies share ``row_id`` and
``fetched_at``, and the state is evicted once the watermark passes).  Scoring
accepts pages however late they come: what earlier batches wrote tells which
pages are done.
Progress and state live in a checkpoint folder, so a stopped job resumes
where it left off without losing or repeating pages.  Sinks are written per
micro-batch id with overwrite, so replaying a batch after a failure rewrites
the same files instead of appending twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.operators.ensemble import ALL_MODELS, vote_column
from urlsentry.operators.features import PageFeaturizerModel
from urlsentry.operators.models import Ensemble
from urlsentry.operators.pages import split_valid
from urlsentry.session import shared_root
from urlsentry.sources.tables import PAGES_SCHEMA

log = logging.getLogger(__name__)

LATENESS = "10 days"


def raw_page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pages as a stream, repeated deliveries included."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pages as a stream, de-duplicated within the lateness watermark."""
    pages = raw_page_stream(spark, path, max_files_per_trigger)
    return pages.withWatermark("fetched_at", LATENESS).dropDuplicates(["row_id", "fetched_at"])


def daily_counts(pages: DataFrame) -> DataFrame:
    """Distinct pages per UTC day of ``fetched_at`` and label."""
    return pages.groupBy(F.to_date("fetched_at").alias("day"), "label").agg(
        F.count(F.lit(1)).alias("pages"))


def run_daily_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily count stream until the available input is consumed.

    The aggregate is small (days x labels) and kept whole in state, so each
    micro-batch rewrites the complete table; a late row within 10 days still
    lands in its own day.
    """
    counts = daily_counts(page_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("day date, label string, pages bigint").parquet(output)


def score_batch(batch: DataFrame, featurizer: PageFeaturizerModel, ensemble: Ensemble,
                seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(decisions, quarantine) of one batch of raw pages.

    Decisions hold row_id, url and the eight-model vote of each valid page;
    the quarantine holds invalid pages with their reason.
    """
    valid, quarantine = split_valid(batch)
    shared_root(batch.sparkSession)
    features = featurizer.transform(valid.drop("label")).checkpoint()  # neighbour searches read them several times
    scored = ensemble.predict_all(features).select("row_id", vote_column(ALL_MODELS, seed).alias("vote"))
    decisions = valid.select("row_id", "url").join(scored, "row_id", "inner")
    return decisions, quarantine


def run_scoring(spark: SparkSession, source: str, featurizer_path: str, models_path: str,
                output: str, checkpoint: str, max_files_per_trigger: int | None = None,
                seed: int = 42) -> DataFrame:
    """Score a page stream with stored state; decisions and quarantine per batch.

    The featurizer and the eight models are loaded from storage once and only
    applied.  A page that an earlier batch decided on or quarantined is left
    out; the current batch's own files don't count, so a replay rewrites them.
    Returns the decisions table (row_id, url, vote).
    """
    featurizer = PageFeaturizerModel.load(spark, featurizer_path)
    ensemble = Ensemble.load(spark, models_path)

    done = "row_id bigint, batch bigint"
    tables = [f"{output}/decisions", f"{output}/quarantine"]
    for table in tables:  # there is a table to read before the first batch
        spark.createDataFrame([], done).write.mode("append").partitionBy("batch").parquet(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        for table in tables:
            earlier = batch.sparkSession.read.schema(done).parquet(table).where(F.col("batch") != batch_id)
            batch = batch.join(earlier, "row_id", "left_anti")
        batch = batch.persist()
        for table, rows in zip(tables, score_batch(batch, featurizer, ensemble, seed)):
            rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        batch.unpersist()

    query = (raw_page_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return decisions_table(spark, output)


def decisions_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("row_id bigint, url string, vote int, batch bigint").parquet(
        f"{output}/decisions").select("row_id", "url", "vote")
