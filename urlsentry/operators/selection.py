"""Univariate feature scores and k-best selection.

All three scores come from one aggregate over the pages (per-class sums,
counts, means and variances, or joint bin counts) and arithmetic on its
few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_cells(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """A row with class ``y`` and value ``x`` for each page and feature."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"),
                               F.col(f).cast("double").alias("x")) for i, f in enumerate(features)])
    return df.select(F.col(label).cast("int").alias("y"), F.inline(cells))


def chi2_scores(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """sum over classes of (O_c - E_c)^2 / E_c with E_c = S * n_c / n; null when S = 0."""
    n = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n1")).first()
    n_all, n1 = n["n"], n["n1"]
    n0 = n_all - n1
    per = long_cells(df, features, label).groupBy("feature", "position").agg(
        F.sum("x").alias("s"), F.sum(F.when(F.col("y") == 1, F.col("x")).otherwise(0.0)).alias("o1"))
    s, o1 = F.col("s"), F.col("o1")
    o0 = s - o1
    e1, e0 = s * F.lit(n1 / n_all if n_all else 0.0), s * F.lit(n0 / n_all if n_all else 0.0)
    score = (F.try_divide((o0 - e0) * (o0 - e0), e0) + F.try_divide((o1 - e1) * (o1 - e1), e1))
    return per.select("feature", "position", F.when(s != 0, score).alias("score"))


def anova_scores(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """One-way ANOVA F over the two classes; null when SS_within is 0."""
    per = long_cells(df, features, label).groupBy("feature", "position").agg(
        *[F.count_if(F.col("y") == c).alias(f"n{c}") for c in (0, 1)],
        *[F.avg(F.when(F.col("y") == c, F.col("x"))).alias(f"m{c}") for c in (0, 1)],
        *[F.var_pop(F.when(F.col("y") == c, F.col("x"))).alias(f"v{c}") for c in (0, 1)],
        F.avg("x").alias("m"), F.count(F.lit(1)).alias("n"))
    n0, n1, m0, m1, v0, v1, m, n = (F.col(c) for c in ("n0", "n1", "m0", "m1", "v0", "v1", "m", "n"))
    ssb = F.coalesce(n0 * (m0 - m) * (m0 - m), F.lit(0.0)) + F.coalesce(n1 * (m1 - m) * (m1 - m), F.lit(0.0))
    ssw = F.coalesce(n0 * v0, F.lit(0.0)) + F.coalesce(n1 * v1, F.lit(0.0))
    classes = (n0 > 0).cast("int") + (n1 > 0).cast("int")
    f = F.try_divide(ssb / (classes - 1), ssw / (n - classes))
    return per.select("feature", "position", F.when(ssw != 0, f).alias("score"))


def mutual_info_scores(df: DataFrame, features: list[str], binary: set[str],
                       label: str = "label", bins: int = 10) -> DataFrame:
    """Plug-in mutual information (nats) between label and binned feature."""
    long = long_cells(df, features, label)
    b = F.when(F.col("feature").isin(list(binary)), F.col("x")).otherwise(
        F.least(F.floor(F.col("x") * bins), F.lit(bins - 1)).cast("double"))
    joint = long.select("feature", "position", "y", b.alias("bin")).groupBy(
        "feature", "position", "bin", "y").agg(F.count(F.lit(1)).alias("c"))
    wf = Window.partitionBy("feature")
    pb = Window.partitionBy("feature", "bin")
    py = Window.partitionBy("feature", "y")
    terms = joint.select(
        "feature", "position", "c",
        F.sum("c").over(wf).alias("n"), F.sum("c").over(pb).alias("cb"), F.sum("c").over(py).alias("cy"))
    term = (F.col("c") / F.col("n")) * F.log((F.col("c") / F.col("cb")) * (F.col("n") / F.col("cy")))
    return terms.groupBy("feature", "position").agg(F.sum(term).alias("score"))


def select_k_best(scores: DataFrame, k: int = 5) -> DataFrame:
    """The k best features: score descending, null last, the later feature first on ties."""
    w = Window.orderBy(F.desc_nulls_last("score"), F.desc("position"))
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "feature", "score", F.col("position").cast("int").alias("position"), "rank")
