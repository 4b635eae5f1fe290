"""Feature queries: sampling, clamp and scale, text scores, feature tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.functions.urls import host_of, url_part
from urlsentry.operators import profile
from urlsentry.operators.features import LENGTH_COLUMNS, SCALED_COLUMNS, feature_sets_long, fit_clamp_scale
from urlsentry.operators.pages import distinct_pages, split_valid
from urlsentry.operators.sampling import balance_classes as balance
from urlsentry.operators.sampling import exact_sample
from urlsentry.operators.scaling import IQRClamp
from urlsentry.operators.text_model import fit_text_model, round_half_even, score_text
from urlsentry.operators.urls import with_url_words
from urlsentry.plans.context import DEFAULT_SEED, feature_context
from urlsentry.session import new_work_dir
from urlsentry.sources.tables import read_pages, read_table

log = logging.getLogger(__name__)


def _valid(spark: SparkSession, base_dir: str, which: str = "train") -> DataFrame:
    return split_valid(read_pages(spark, base_dir, which))[0]


def balance_classes(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """All bad training pages and as many uniformly drawn good ones."""
    chosen = balance(_valid(spark, base_dir).select("row_id", "label"), seed=seed)
    return chosen.select("row_id", F.when(F.col("label") == 1, "bad").otherwise("good").alias("label"))


def sample_test_pages(spark: SparkSession, base_dir: str, n: int = 13_627,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` valid test pages drawn uniformly without replacement."""
    chosen = exact_sample(_valid(spark, base_dir, "test").select("row_id", "label"), n, seed=seed)
    return chosen.select("row_id", F.when(F.col("label") == 1, "bad").otherwise("good").alias("label"))


def content_profanity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offensive-text probability of each training page's content.

    The text model is fitted on the labelled texts and saved under the shared
    work folder before scoring.
    """
    model = fit_text_model(read_table(spark, base_dir, "text_labels"))
    path = f"{new_work_dir(spark, 'text_model')}/model"
    model.write().overwrite().save(path)
    log.info("text model saved to %s", path)
    pages = distinct_pages(read_pages(spark, base_dir, "train"), ["content"])
    return score_text(model, pages, "content", "profanity_score_prob").select(
        "row_id", "profanity_score_prob")


def url_profanity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offensive-text score of each training page's URL words, 3 places."""
    model = fit_text_model(read_table(spark, base_dir, "text_labels"))
    pages = with_url_words(distinct_pages(read_pages(spark, base_dir, "train"), ["url"]),
                           read_table(spark, base_dir, "suffix_rules"))
    scored = score_text(model, pages.select("row_id", "url_text"), "url_text", "p")
    return scored.select("row_id", round_half_even("p", 3).alias("url_vect"))


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced training pages as the eight features plus label.

    Written as headered CSV and Parquet together with the fitted clamp, scale
    and text state (see ``feature_context``); returned from storage.
    """
    return feature_context(spark, base_dir).train


def preprocess_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid test pages featurised with the transforms fitted on training pages."""
    return feature_context(spark, base_dir).test


def feature_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each training feature row as FULL8, KBEST5 and MANUAL3 vectors."""
    return feature_sets_long(feature_context(spark, base_dir).train)


def clamped_valid_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid training pages with the three lengths clamped to their fences."""
    pages = _valid(spark, base_dir)
    model = IQRClamp(inputCols=LENGTH_COLUMNS).fit(pages)
    return model.transform(pages)


def iqr_clamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three lengths of valid training pages clamped to the IQR fences."""
    return clamped_valid_pages(spark, base_dir).select("row_id", *LENGTH_COLUMNS)


def scaled_valid_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _valid(spark, base_dir)
    clamp, scale = fit_clamp_scale(pages)
    return scale.transform(clamp.transform(pages))


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clamped lengths of valid training pages scaled to [0, 1]."""
    return scaled_valid_pages(spark, base_dir).select("row_id", *SCALED_COLUMNS)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of the clamped lengths, rounded to two places."""
    return profile.correlation_matrix(clamped_valid_pages(spark, base_dir), LENGTH_COLUMNS, 2)


def approx_clamp_bounds(spark: SparkSession, base_dir: str, relative_error: float = 1e-4) -> DataFrame:
    """IQR fences from approximate quartiles (``percentile_approx``)."""
    pages = _valid(spark, base_dir)
    clamp = IQRClamp(inputCols=LENGTH_COLUMNS, relativeError=relative_error)
    q = clamp.quartiles(pages)
    rows = [(c, float(q1), float(q3), float(q1 - 1.5 * (q3 - q1)), float(q3 + 1.5 * (q3 - q1)))
            for c, (q1, q3) in zip(LENGTH_COLUMNS, q)]
    return spark.createDataFrame(rows, "column_name string, q1 double, q3 double, lower double, upper double")


def approx_distinct_hosts(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts, per label and overall."""
    pages = distinct_pages(read_pages(spark, base_dir, "train"), ["url", "label"])
    hosts = pages.select("label", host_of(url_part("url", "authority")).alias("host")).where(
        F.col("host") != "")
    per = hosts.rollup("label").agg(F.approx_count_distinct("host", rsd).alias("hosts"))
    return per.select(F.coalesce("label", F.lit("all")).alias("label"), "hosts").where(
        F.col("label").isin("good", "bad", "all"))


_VALID_CTE = """
v AS (SELECT DISTINCT row_id, url, url_len, geo_loc, tld, who_is, https, js_len, js_obf_len, label
      FROM web_train
      WHERE who_is IN ('complete', 'incomplete') AND https IN ('yes', 'no') AND label IN ('good', 'bad')
        AND url_len IS NOT NULL AND js_len IS NOT NULL AND js_obf_len IS NOT NULL),
q AS (SELECT quantile_cont(url_len, 0.25) AS a1, quantile_cont(url_len, 0.75) AS a3,
             quantile_cont(js_len, 0.25) AS b1, quantile_cont(js_len, 0.75) AS b3,
             quantile_cont(js_obf_len, 0.25) AS c1, quantile_cont(js_obf_len, 0.75) AS c3 FROM v),
k AS (SELECT v.row_id, v.label, v.who_is, v.https, v.tld,
        least(greatest(CAST(url_len AS DOUBLE), a1 - 1.5 * (a3 - a1)), a3 + 1.5 * (a3 - a1)) AS url_len,
        least(greatest(js_len, b1 - 1.5 * (b3 - b1)), b3 + 1.5 * (b3 - b1)) AS js_len,
        least(greatest(js_obf_len, c1 - 1.5 * (c3 - c1)), c3 + 1.5 * (c3 - c1)) AS js_obf_len
      FROM v, q),
m AS (SELECT min(url_len) AS u0, max(url_len) AS u1, min(js_len) AS j0, max(js_len) AS j1,
             min(js_obf_len) AS o0, max(js_obf_len) AS o1 FROM k),
s AS (SELECT k.*,
        CASE WHEN u1 > u0 THEN (url_len - u0) / (u1 - u0) ELSE 0.0 END AS url_len_scaled,
        CASE WHEN j1 > j0 THEN (js_len - j0) / (j1 - j0) ELSE 0.0 END AS js_len_scaled,
        CASE WHEN o1 > o0 THEN (js_obf_len - o0) / (o1 - o0) ELSE 0.0 END AS js_obf_len_scaled
      FROM k, m)
"""

IQR_CLAMP_SQL = f"WITH {_VALID_CTE} SELECT row_id, url_len, js_len, js_obf_len FROM k"
MINMAX_SCALE_SQL = f"WITH {_VALID_CTE} SELECT row_id, url_len_scaled, js_len_scaled, js_obf_len_scaled FROM s"


def _corr_sql() -> str:
    parts = []
    for a in LENGTH_COLUMNS:
        for b in LENGTH_COLUMNS:
            if a == b:
                e = f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
            else:
                e = (f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN "
                     f"round_even(covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})), 2) END")
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST({e} AS DOUBLE) AS corr FROM k")
    return f"WITH {_VALID_CTE} " + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()
