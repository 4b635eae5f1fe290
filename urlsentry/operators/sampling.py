"""Exact-size uniform samples and stratified folds, independent of partitioning.

A row's draw order is its seeded hash ``(h(seed, key), key)``.  Keeping the n
smallest draws is a uniform sample without replacement of exactly n rows.
To avoid sorting a whole class in one task, rows are counted per hash bucket
(the top bits of the hash); whole buckets below the cut are kept as they are.
The bucket that holds the cut is counted again by its next bits until it is
small, and only what is left of it is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.functions.hashing import seeded_hash
from urlsentry.operators.ordering import rank_within

BUCKET_BITS = 12
RANKED_ROWS = 100_000


def _with_draw(df: DataFrame, seed, key: str) -> DataFrame:
    h = seeded_hash(seed, key)
    return df.withColumns({"_h": h, "_b": F.shiftright(h, 32 - BUCKET_BITS)})


def _cut(bucket_counts: dict[int, int], n: int) -> tuple[int, int]:
    """Boundary bucket and how many rows to take from it."""
    taken = 0
    for b in sorted(bucket_counts):
        c = bucket_counts[b]
        if taken + c >= n:
            return b, n - taken
        taken += c
    return (max(bucket_counts) + 1 if bucket_counts else 0), 0


def _bucket_counts(drawn: DataFrame) -> dict[int, int]:
    return {r["_b"]: r["count"] for r in drawn.groupBy("_b").count().collect()}


def _take(drawn: DataFrame, counts: dict[int, int], n: int, key: str, ranked_rows: int = RANKED_ROWS) -> DataFrame:
    """The ``n`` smallest draws; at most ``ranked_rows`` rows, or those of one hash value, are ranked."""
    if sum(counts.values()) <= n:
        return drawn
    h, low, shift = F.col("_h"), 0, 32
    bits = BUCKET_BITS
    while True:
        b, n = _cut(counts, n)
        shift -= bits
        low += b << shift
        edge = drawn.where((h >= low) & (h < low + (1 << shift)))
        if counts[b] <= ranked_rows or shift == 0:
            return drawn.where(h < low).unionByName(edge.orderBy("_h", key).limit(n))
        bits = min(BUCKET_BITS, shift)
        counts = _bucket_counts(edge.withColumn("_b", F.shiftright(h - low, shift - bits)))


def exact_sample(df: DataFrame, n: int, seed=42, key: str = "row_id", ranked_rows: int = RANKED_ROWS) -> DataFrame:
    """Exactly ``n`` rows (all if fewer), uniform without replacement."""
    drawn = _with_draw(df, seed, key)
    return _take(drawn, _bucket_counts(drawn), n, key, ranked_rows).drop("_h", "_b")


def balance_classes(df: DataFrame, seed=42, key: str = "row_id", label: str = "label",
                    minority=1, majority=0) -> DataFrame:
    """All minority rows and as many uniformly drawn majority rows.

    One aggregate gives the minority size and the majority's per-bucket counts
    (at most 4,096 rows reach the driver).
    """
    drawn = _with_draw(df, seed, key)
    rows = (drawn.where(F.col(label).isin(minority, majority)).groupBy(label, "_b").count().collect())
    n_min = sum(r["count"] for r in rows if r[label] == minority)
    maj_counts = {r["_b"]: r["count"] for r in rows if r[label] == majority}
    chosen = _take(drawn.where(F.col(label) == majority), maj_counts, n_min, key)
    return drawn.where(F.col(label) == minority).unionByName(chosen).drop("_h", "_b")


def consecutive_folds(df: DataFrame, k: int = 3, key: str = "row_id", label: str = "label",
                      out: str = "fold") -> DataFrame:
    """Stratified, unshuffled folds: each class cut into k consecutive runs by key."""
    ranked = rank_within(df, label, key, "_rank")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    joined = ranked.join(F.broadcast(sizes), label, "inner")
    fold = F.floor(F.lit(k) * (F.col("_rank") - 1) / F.col("_class_n")).cast("int")
    return joined.withColumn(out, fold).drop("_rank", "_class_n")
