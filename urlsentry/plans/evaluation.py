"""Votes and quality tables over stored per-model predictions of test pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from urlsentry.operators import calibration, metrics
from urlsentry.operators.ensemble import (ALL_MODELS, DEFAULT_SEED, FULL_MODELS, REDUCED_MODELS,
                                          majority_vote, subset_votes, vote_column)
from urlsentry.operators.pages import distinct_pages
from urlsentry.session import new_work_dir
from urlsentry.sources.tables import SCORE_COLUMNS, read_pages, read_table

log = logging.getLogger(__name__)


def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_predictions")


def vote_full(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Majority of the four full-feature models per test page."""
    return majority_vote(_predictions(spark, base_dir), FULL_MODELS, seed)


def vote_reduced(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Majority of the four reduced-feature models per test page."""
    return majority_vote(_predictions(spark, base_dir), REDUCED_MODELS, seed)


def vote_all(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Majority of all eight models per test page: the final classifier."""
    return majority_vote(_predictions(spark, base_dir), ALL_MODELS, seed)


def _vote_sql(models: list[str], seed: int = DEFAULT_SEED) -> str:
    m = len(models)
    v = " + ".join(models)
    coin = f"CAST(('0x' || substr(md5('{seed}:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 2 AS INTEGER)"
    return f"""
SELECT row_id, CAST({v} AS INTEGER) AS votes_for, CAST(({v}) * 2 = {m} AS INTEGER) AS tied,
  CAST(CASE WHEN ({v}) * 2 > {m} THEN 1 WHEN ({v}) * 2 < {m} THEN 0 ELSE {coin} END AS INTEGER) AS vote,
  label
FROM model_predictions"""


VOTE_FULL_SQL = _vote_sql(FULL_MODELS)
VOTE_REDUCED_SQL = _vote_sql(REDUCED_MODELS)
VOTE_ALL_SQL = _vote_sql(ALL_MODELS)


def flagged(votes: DataFrame, pages: DataFrame, observation: Observation | None = None) -> DataFrame:
    """row_id and url of every page voted 1, one row per page.

    With an ``Observation`` the number of flagged pages is recorded when the
    result is computed, without a second pass.
    """
    urls = distinct_pages(pages, ["url"])
    out = votes.where(F.col("vote") == 1).select("row_id").join(urls, "row_id", "inner")
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("flagged_pages"))
    return out.select("row_id", "url")


def flagged_urls(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Raw URL of every test page flagged by the reduced-model vote.

    The pages are written once; their number is observed on the way and logged.
    """
    observed = Observation("flagged_urls")
    path = f"{new_work_dir(spark, 'flagged')}/urls"
    flagged(vote_reduced(spark, base_dir, seed), read_pages(spark, base_dir, "test"), observed).write.parquet(path)
    report_flagged(observed)
    return spark.read.parquet(path)


def report_flagged(observation: Observation) -> int:
    n = int(observation.get["flagged_pages"])
    log.info("flagged pages: %d", n)
    return n


FLAGGED_URLS_SQL = f"""
WITH v AS ({VOTE_REDUCED_SQL})
SELECT DISTINCT t.row_id, t.url FROM v JOIN web_test t USING (row_id) WHERE v.vote = 1
"""


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against predicted counts for each stored model."""
    return metrics.confusion_matrix(_predictions(spark, base_dir), ALL_MODELS)


def counts_sql(models: list[str], table: str, by: str) -> str:
    """Outcomes of each model's predictions in ``table``, for each value of ``by``."""
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS model, {by}, {_outcomes(c)} FROM {table} GROUP BY {by}" for c in models)


def metrics_sql() -> str:
    return _METRICS_SELECT


def _outcomes(c: str) -> str:
    return ", ".join(f"count(*) FILTER (WHERE label = {y} AND {c} = {p}) AS {name}"
                     for name, y, p in [("tp", 1, 1), ("fp", 0, 1), ("fn", 1, 0), ("tn", 0, 0)])


def _counts_cte(models: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS model, count(*) FILTER (WHERE label = 1 AND {c} = 1) AS tp, "
        f"count(*) FILTER (WHERE label = 0 AND {c} = 1) AS fp, "
        f"count(*) FILTER (WHERE label = 1 AND {c} = 0) AS fn, "
        f"count(*) FILTER (WHERE label = 0 AND {c} = 0) AS tn FROM model_predictions"
        for c in models)


def _r(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif({den}, 0), 0.0)"


CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_counts_cte(ALL_MODELS)})
SELECT model, 0 AS actual, 0 AS predicted, tn AS count FROM c
UNION ALL SELECT model, 0, 1, fp FROM c
UNION ALL SELECT model, 1, 0, fn FROM c
UNION ALL SELECT model, 1, 1, tp FROM c
"""


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 for each stored model."""
    return metrics.binary_metrics(_predictions(spark, base_dir), ALL_MODELS)


_METRICS_SELECT = (f"{_r('tp + tn', 'tp + fp + fn + tn')} AS accuracy, {_r('tp', 'tp + fp')} AS precision, "
                   f"{_r('tp', 'tp + fn')} AS recall, {_r('2 * tp', '2 * tp + fp + fn')} AS f1")

BINARY_METRICS_SQL = f"WITH c AS ({_counts_cte(ALL_MODELS)}) SELECT model, {_METRICS_SELECT} FROM c"


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per model."""
    return metrics.classification_report(_predictions(spark, base_dir), ALL_MODELS)


CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_counts_cte(ALL_MODELS)}),
k AS (SELECT model, tp + fp + fn + tn AS n,
        {_r('tn', 'tn + fn')} AS p0, {_r('tn', 'tn + fp')} AS r0, {_r('2 * tn', '2 * tn + fn + fp')} AS f0, tn + fp AS s0,
        {_r('tp', 'tp + fp')} AS p1, {_r('tp', 'tp + fn')} AS r1, {_r('2 * tp', '2 * tp + fp + fn')} AS f1, tp + fn AS s1,
        {_r('tp + tn', 'tp + fp + fn + tn')} AS acc FROM c)
SELECT model, '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM k
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM k
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM k
UNION ALL SELECT model, 'weighted avg', {_r('p0 * s0 + p1 * s1', 's0 + s1')}, {_r('r0 * s0 + r1 * s1', 's0 + s1')},
                 {_r('f0 * s0 + f1 * s1', 's0 + s1')}, n FROM k
UNION ALL SELECT model, 'accuracy', NULL, NULL, acc, n FROM k
"""


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the two scored models at every distinct score."""
    return metrics.roc_curve(_predictions(spark, base_dir), SCORE_COLUMNS)


def _score_long(columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS model, CAST({c} AS DOUBLE) AS score, label FROM model_predictions" for c in columns)


ROC_CURVE_SQL = f"""
WITH l AS ({_score_long(SCORE_COLUMNS)}),
g AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM l GROUP BY model, score),
t AS (SELECT model, sum(pos) AS p, sum(neg) AS n FROM g GROUP BY model)
SELECT g.model, g.score AS threshold,
  CAST(sum(neg) OVER (PARTITION BY g.model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS DOUBLE) / nullif(t.n, 0) AS fpr,
  CAST(sum(pos) OVER (PARTITION BY g.model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS DOUBLE) / nullif(t.p, 0) AS tpr
FROM g JOIN t USING (model)
UNION ALL SELECT model, NULL, 0.0 / nullif(n, 0), 0.0 / nullif(p, 0) FROM t
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC area of the eight hard-label models and the two scores."""
    return metrics.roc_auc(_predictions(spark, base_dir), ALL_MODELS + SCORE_COLUMNS)


ROC_AUC_SQL = f"""
WITH l AS ({_score_long(ALL_MODELS + SCORE_COLUMNS)}),
g AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM l GROUP BY model, score),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM g)
SELECT model, sum(pos * neg_below + 0.5 * pos * neg) / nullif(CAST(sum(pos) AS DOUBLE) * sum(neg), 0) AS auc
FROM w GROUP BY model
"""

VOTES = {"vote_full": FULL_MODELS, "vote_reduced": REDUCED_MODELS, "vote_all": ALL_MODELS}


def feature_set_of(model: str) -> str:
    return "full" if model.endswith("_full") else "reduced" if model.endswith("_reduced") else "all"


def compare_models(predictions: DataFrame, seed: int = DEFAULT_SEED, label: str = "label",
                   key: str = "row_id") -> DataFrame:
    """Five metrics for each model column and each of the three votes."""
    with_votes = predictions.withColumns(
        {name: vote_column(cols, seed, key) for name, cols in VOTES.items()})
    columns = ALL_MODELS + list(VOTES)
    counts = metrics.confusion_counts(with_votes, columns, label)
    fs = F.when(F.col("model").endswith("_full"), "full").when(
        F.col("model").endswith("_reduced"), "reduced").otherwise("all")
    m = metrics.metric_columns()
    return counts.select("model", fs.alias("feature_set"), *[v.alias(k) for k, v in m.items()],
                         metrics.hard_auc().alias("auc"))


def model_comparison(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Quality of every stored model and of the three votes, side by side."""
    return compare_models(_predictions(spark, base_dir), seed)


def ensemble_subsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the majority vote of every combination of the eight models, to find the smallest good ensemble."""
    return subset_votes(_predictions(spark, base_dir), ALL_MODELS)


_SUBSET_MEMBERS = ", ".join(f"CASE WHEN s & {1 << i} > 0 THEN '{m}' END" for i, m in enumerate(ALL_MODELS))
_SUBSET_VOTES = " + ".join(f"CASE WHEN s & {1 << i} > 0 THEN {m} ELSE 0 END" for i, m in enumerate(ALL_MODELS))
ENSEMBLE_SUBSETS_SQL = f"""
WITH v AS (
    SELECT s, label, (sign(2 * ({_SUBSET_VOTES}) - bit_count(s)) + 1) / 2.0 AS vote FROM model_predictions, range(1, {1 << len(ALL_MODELS)}) t(s)
), c AS (
    SELECT s, sum(vote * label) AS tp, sum(vote * (1 - label)) AS fp, sum((1 - vote) * label) AS fn, sum((1 - vote) * (1 - label)) AS tn
    FROM v GROUP BY s
)
SELECT concat_ws('+', {_SUBSET_MEMBERS}) AS models, CAST(bit_count(s) AS INTEGER) AS size, {metrics_sql()},
  (CAST(tp AS DOUBLE) / nullif(tp + fn, 0) + CAST(tn AS DOUBLE) / nullif(tn + fp, 0)) / 2 AS auc
FROM c
"""


def calibrated_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a page is bad for each score of the two scored models."""
    return calibration.calibrated_scores(_predictions(spark, base_dir), SCORE_COLUMNS)


def _votes_cte() -> str:
    cols = ", ".join(f"v_{n}.vote AS {n}" for n in VOTES)
    joins = " ".join(f"JOIN ({_vote_sql(c)}) v_{n} USING (row_id)" for n, c in VOTES.items())
    return f"SELECT m.*, {cols} FROM model_predictions m {joins}"


MODEL_COMPARISON_SQL = f"""
WITH model_predictions AS ({_votes_cte()}),
c AS ({_counts_cte(ALL_MODELS + list(VOTES))})
SELECT model, CASE WHEN model LIKE '%\\_full' ESCAPE '\\' THEN 'full'
                   WHEN model LIKE '%\\_reduced' ESCAPE '\\' THEN 'reduced' ELSE 'all' END AS feature_set,
  {_METRICS_SELECT},
  (CAST(tp AS DOUBLE) / nullif(tp + fn, 0) + CAST(tn AS DOUBLE) / nullif(tn + fp, 0)) / 2 AS auc
FROM c
"""
