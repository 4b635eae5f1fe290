"""Profiling aggregates over page tables.

Each operator is one aggregate (map-side partial aggregation, then a small
shuffle) followed by work on its few result rows.  Windows here only ever
run over such aggregated, low-cardinality results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urlsentry.functions.urls import last_label
from urlsentry.operators.joins import checked_broadcast
from urlsentry.operators.pages import distinct_pages

LENGTH_COLUMNS = ["url_len", "js_len", "js_obf_len"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shape(tables: dict[str, DataFrame], key: str = "row_id") -> DataFrame:
    """Rows delivered, distinct keys and column count per table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count"),
               F.count_distinct(key).alias("page_count"))
          .select(F.lit(name).alias("table_name"), "row_count", "page_count",
                  F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ])


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per stored column, one aggregate pass per table."""
    frames = []
    for name, df in tables.items():
        cells = [F.struct(F.lit(c).alias("column_name"),
                          F.count_if(F.col(c).isNull()).alias("null_count")) for c in df.columns]
        frames.append(df.agg(F.array(*cells).alias("c"))
                      .select(F.lit(name).alias("table_name"), F.inline("c")))
    return _union(frames)


def class_distribution(tables: dict[str, DataFrame], key: str = "row_id",
                       label: str = "label") -> DataFrame:
    """Distinct pages and percentage per label, rank 1 the most frequent."""
    frames = []
    for name, df in tables.items():
        counts = (distinct_pages(df, [label], key).groupBy(label)
                  .agg(F.count(F.lit(1)).alias("pages")))
        frames.append(counts.select(F.lit(name).alias("table_name"), label, "pages"))
    counts = _union(frames)
    w = Window.partitionBy("table_name")
    return counts.select(
        "table_name", "label", "pages",
        (F.lit(100.0) * F.col("pages") / F.sum("pages").over(w)).alias("percent"),
        F.row_number().over(w.orderBy(F.desc("pages"), F.asc("label"))).cast("int").alias("rank"),
    )


def label_crosstab(pages: DataFrame, attributes: list[str], label: str = "label",
                   classes: tuple[str, str] = ("good", "bad")) -> DataFrame:
    """Pages per raw attribute value and label; null values left out."""
    cells = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                      for a in attributes])
    long = pages.select(label, F.inline(cells)).where(F.col("value").isNotNull())
    return long.groupBy("attribute", "value").agg(
        *[F.count_if(F.col(label) == c).alias(c) for c in classes])


def tld_histogram(pages: DataFrame, mapping: dict[str, str] | None = None,
                  min_pages: int = 50, tld: str = "tld", label: str = "label") -> DataFrame:
    """Pages per last suffix label (optionally remapped) and class.

    Keeps keys with strictly more than ``min_pages`` pages, ranked by total.
    """
    stored = last_label(F.col(tld))
    key = F.coalesce(*[F.when(stored == F.lit(src), F.lit(dst)) for src, dst in (mapping or {}).items()], stored)
    counts = (pages.where(F.col(tld).isNotNull()).select(key.alias("tld"), label)
              .groupBy("tld").agg(F.count_if(F.col(label) == "good").alias("good"),
                                  F.count_if(F.col(label) == "bad").alias("bad"),
                                  F.count(F.lit(1)).alias("total"))
              .where(F.col("total") > min_pages))
    w = Window.orderBy(F.desc("total"), F.asc("tld"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def frequent_groups(pages: DataFrame, key: str, min_members: int = 50) -> DataFrame:
    """Rows whose ``key`` group has strictly more than ``min_members`` rows.

    Group sizes are a partial aggregate; the frequent keys are joined back with
    a semi join, by broadcast as long as there are few enough.
    """
    frequent = (pages.where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > min_members).select(key))
    return pages.join(checked_broadcast(frequent), key, "left_semi")


def distinct_counts(pages: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct values per column, a null counting as one more value."""
    cells = [F.struct(F.lit(c).alias("column_name"),
                      (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")
                      .alias("distinct_values")) for c in columns]
    return pages.agg(F.array(*cells).alias("c")).select(F.inline("c"))


def _summary(c: str) -> Column:
    x = F.col(c).cast("double")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    return F.struct(
        F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"), F.min(x).alias("min"), q[0].alias("q25"),
        q[1].alias("median"), q[2].alias("q75"), F.max(x).alias("max"))


SUMMARY_STATS = ["mean", "std", "min", "q25", "median", "q75", "max"]


def describe_numeric(pages: DataFrame, columns: list[str], by: str | None = None,
                     decimals: int | None = None) -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles and max.

    With ``by``, one row per column and group value.  ``decimals`` rounds every
    statistic except count, halves to even.
    """
    cells = F.array(*[_summary(c) for c in columns]).alias("c")
    grouped = pages.groupBy(by).agg(cells) if by else pages.agg(cells)
    keep = [by] if by else []
    out = grouped.select(*keep, F.inline("c"))
    cols = ["column_name", *keep, "count", *SUMMARY_STATS]
    if decimals is not None:
        out = out.withColumns({s: F.bround(s, decimals) for s in SUMMARY_STATS})
    return out.select(*cols)


def correlation_matrix(df: DataFrame, columns: list[str], decimals: int | None = 2) -> DataFrame:
    """Pearson correlation of every ordered pair, null for a constant column."""
    stats = {c: F.stddev_samp(c) for c in columns}
    cells = []
    for a in columns:
        for b in columns:
            if a == b:
                value = F.when(stats[a] > 0, F.lit(1.0))
            else:
                value = F.try_divide(F.covar_samp(a, b), stats[a] * stats[b])
                value = F.when((stats[a] > 0) & (stats[b] > 0), value)
            cells.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                  value.cast("double").alias("corr")))
    out = df.agg(F.array(*cells).alias("c")).select(F.inline("c"))
    if decimals is not None:
        out = out.withColumn("corr", F.bround("corr", decimals))
    return out
