"""Scores turned into probabilities by isotonic regression.

Models trained on equally many good and bad pages overstate the risk.  The
fitted step function keeps the order of the scores and lies as near to the
labels as such a function can.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.operators.metrics import score_counts


def calibrated_scores(df: DataFrame, score_columns: list[str], label: str = "label") -> DataFrame:
    """model, score, pages, bad_pages and probability, for each score column and distinct score.

    Pages are summed for each score first.  The fit pools scores within range
    partitions; what it merges at the end is one row per step of the function.
    Steps differ in their share of bad pages, so n pages have at most about
    n^(2/3) of them, and far fewer where scores are noisy.  Null scores are left out.
    """
    counts = score_counts(df, score_columns, label).where("score is not null").select(
        "model", "score", (F.col("pos") + F.col("neg")).alias("pages"), F.col("pos").alias("bad_pages")).where("pages > 0").checkpoint()
    fit = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="probability")
    columns = ["model", "score", "pages", "bad_pages", "probability"]
    parts = []
    for model in score_columns:
        own = counts.where(F.col("model") == model).withColumns(
            {"share": F.col("bad_pages") / F.col("pages"), "weight": F.col("pages").cast("double")})
        known = own.withColumn("probability", F.lit(None).cast("double")) if own.isEmpty() else fit.fit(own).transform(own)
        parts.append(known.select(*columns))
    return reduce(DataFrame.unionByName, parts)
