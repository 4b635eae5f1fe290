"""Pages that arrive long after younger ones are scored, once, across restarts."""

from pyspark.sql import functions as F

from conftest import data_dir
from urlsentry.operators.ensemble import ALL_MODELS
from urlsentry.operators.models import Ensemble
from urlsentry.plans.context import feature_context
from urlsentry.sources.tables import read_pages
from urlsentry.streaming.pages_stream import run_scoring


def test_old_pages_after_new_ones_are_scored_once(spark, tmp_path):
    base = data_dir("sf0.01")
    ctx = feature_context(spark, base)
    ctx.featurizer.save(f"{tmp_path}/features")
    Ensemble.fit(ctx.train, {m: ("nb", "KBEST5", {}) for m in ALL_MODELS}).save(f"{tmp_path}/models", spark)
    pages = read_pages(spark, base, "test")
    middle = pages.agg(F.expr("percentile(unix_timestamp(fetched_at), 0.5)")).first()[0]
    late = F.unix_timestamp("fetched_at") < middle

    def deliver(rows, name):
        rows.coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
        return run_scoring(spark, f"{tmp_path}/in/*", f"{tmp_path}/features", f"{tmp_path}/models",
                           f"{tmp_path}/out", f"{tmp_path}/checkpoint")

    deliver(pages.where(~late), "new")
    deliver(pages.where(late), "old")
    decided = [r["row_id"] for r in deliver(pages.where(~late), "again").collect()]
    held = [r["row_id"] for r in spark.read.parquet(f"{tmp_path}/out/quarantine").select("row_id").collect()]
    assert held and sorted(decided + held) == sorted(r["row_id"] for r in pages.select("row_id").distinct().collect())
