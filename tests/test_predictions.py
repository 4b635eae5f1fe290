"""Joining predictions to pages and searching for a smoothing, on made-up rows."""

from pyspark.sql import functions as F

from urlsentry.operators.features import FEATURE_COLUMNS
from urlsentry.operators.models import Ensemble


def test_neighbour_votes_join_each_page_once_without_broadcast(spark):
    ids = spark.range(40).withColumnRenamed("id", "row_id")
    pages = ids.select("row_id", *[(F.col("row_id") % (3 + i)).cast("double").alias(c) for i, c in enumerate(FEATURE_COLUMNS)],
                       (F.col("row_id") % 2).cast("int").alias("label"))
    ensemble = Ensemble.fit(pages, {"one": ("knn", "FULL8", {"k": 1}), "three": ("knn", "MANUAL3", {"k": 3})})
    repeated = pages.unionByName(pages.where("row_id < 5"))
    scored = ensemble.predict_all(repeated)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [row_id") == 2
    rows = scored.collect()
    assert len(rows) == 45
    assert all(r["one"] == r["label"] for r in rows)
