"""Feature-ranking queries over valid training pages.

The six ranked features are the who_is, https and gov codes and the clamped,
scaled lengths (fitted on the same pages); the two text scores are left out
because they come from a fitted model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.functions.codes import gov_flag
from urlsentry.operators import selection
from urlsentry.operators.neighbor_info import neighbour_info
from urlsentry.plans.features import _VALID_CTE, scaled_valid_pages

RANKED_FEATURES = ["who_is", "https", "is_gov_tld", "url_len_scaled", "js_len_scaled", "js_obf_len_scaled"]
BINARY_FEATURES = {"who_is", "https", "is_gov_tld"}


def ranking_table(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = scaled_valid_pages(spark, base_dir).withColumn("is_gov_tld", gov_flag("tld"))
    return pages.select("row_id", *RANKED_FEATURES, "label")


def chi2_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-squared score of each feature's per-class sum."""
    return selection.chi2_scores(ranking_table(spark, base_dir), RANKED_FEATURES).select("feature", "score")


def anova_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """ANOVA F statistic of each feature across the two classes."""
    return selection.anova_scores(ranking_table(spark, base_dir), RANKED_FEATURES).select("feature", "score")


def mutual_info_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual information (nats) between each binned feature and the label."""
    return selection.mutual_info_scores(ranking_table(spark, base_dir), RANKED_FEATURES,
                                        BINARY_FEATURES).select("feature", "score")


def mutual_info_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual information (nats) between each feature and the label, estimated from nearest neighbours instead of bins.

    Lengths are used as they are, so the result doesn't hang on where bins end.
    Never negative; 0 for a feature that tells nothing or has no pages.
    """
    found = neighbour_info(selection.long_cells(ranking_table(spark, base_dir), RANKED_FEATURES).select("feature", "y", "x"))
    features = spark.createDataFrame([(f,) for f in RANKED_FEATURES], "feature string")
    return features.join(found, "feature", "left").select("feature", F.coalesce("score", F.lit(0.0)).alias("score"))


SCORERS = {"chi2": selection.chi2_scores, "anova": selection.anova_scores}


def select_k_best(spark: SparkSession, base_dir: str, k: int = 5, score: str = "chi2") -> DataFrame:
    """The k best of the six features by ``score`` (chi2, anova or mutual_info)."""
    table = ranking_table(spark, base_dir)
    if score == "mutual_info":
        scores = selection.mutual_info_scores(table, RANKED_FEATURES, BINARY_FEATURES)
    else:
        scores = SCORERS[score](table, RANKED_FEATURES)
    return selection.select_k_best(scores, k)


_RANK_CTE = _VALID_CTE + """,
f AS (SELECT row_id, CASE label WHEN 'bad' THEN 1 ELSE 0 END AS y,
        CAST(CASE who_is WHEN 'complete' THEN 1 ELSE 0 END AS DOUBLE) AS who_is,
        CAST(CASE https WHEN 'yes' THEN 1 ELSE 0 END AS DOUBLE) AS https,
        CAST(coalesce(tld = 'gov', false) AS DOUBLE) AS is_gov_tld,
        url_len_scaled, js_len_scaled, js_obf_len_scaled FROM s),
l AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, y, {c} AS x FROM f"
    for i, c in enumerate(RANKED_FEATURES)) + ")"

CHI2_SCORES_SQL = f"""WITH {_RANK_CTE},
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS n1 FROM f),
a AS (SELECT feature, position, sum(x) AS s, sum(CASE WHEN y = 1 THEN x ELSE 0 END) AS o1 FROM l GROUP BY ALL),
e AS (SELECT feature, position, s, o1, s - o1 AS o0, s * n1 / n AS e1, s * (n - n1) / n AS e0 FROM a, t)
SELECT feature, CASE WHEN s <> 0 THEN (o0 - e0) * (o0 - e0) / e0 + (o1 - e1) * (o1 - e1) / e1 END AS score FROM e
"""

ANOVA_SCORES_SQL = f"""WITH {_RANK_CTE},
a AS (SELECT feature, count(*) FILTER (WHERE y = 0) AS n0, count(*) FILTER (WHERE y = 1) AS n1,
        avg(x) FILTER (WHERE y = 0) AS m0, avg(x) FILTER (WHERE y = 1) AS m1,
        var_pop(x) FILTER (WHERE y = 0) AS v0, var_pop(x) FILTER (WHERE y = 1) AS v1,
        avg(x) AS m, count(*) AS n FROM l GROUP BY feature),
b AS (SELECT feature, n, n0 * (m0 - m) * (m0 - m) + n1 * (m1 - m) * (m1 - m) AS ssb,
        n0 * v0 + n1 * v1 AS ssw FROM a)
SELECT feature, CASE WHEN ssw <> 0 THEN (ssb / 1) / (ssw / (n - 2)) END AS score FROM b
"""

MUTUAL_INFO_SCORES_SQL = f"""WITH {_RANK_CTE},
bn AS (SELECT feature, y, CASE WHEN feature IN ('who_is', 'https', 'is_gov_tld') THEN x
                             ELSE least(floor(x * 10), 9) END AS bin FROM l),
j AS (SELECT feature, bin, y, count(*) AS c FROM bn GROUP BY ALL),
w AS (SELECT *, sum(c) OVER (PARTITION BY feature) AS n, sum(c) OVER (PARTITION BY feature, bin) AS cb,
             sum(c) OVER (PARTITION BY feature, y) AS cy FROM j)
SELECT feature, sum((c / n) * ln((c * n) / (cb * cy))) AS score FROM w GROUP BY feature
"""

SELECT_K_BEST_SQL = f"""WITH c AS ({CHI2_SCORES_SQL.replace('SELECT feature, CASE', 'SELECT feature, position, CASE')}),
r AS (SELECT feature, score, CAST(position AS INTEGER) AS position,
             CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, position DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""
