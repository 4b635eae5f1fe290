"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.llm.common import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """Smallest reachable number of each of 0..n-1 under the links a-b, added to those in ``roots``."""
    parent = np.arange(n) if roots is None else roots
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (nearer := parent[parent]).tobytes() != parent.tobytes():
            parent = nearer


def component_roots(edges: DataFrame) -> DataFrame:
    """Smallest node that each node reaches: rows node, root, without nodes that are their own root.

    ``edges`` has two columns of the same type; edges with a null end are
    ignored.  Each round links the neighbours of a node to the smallest among
    them, first the larger ones, then the smaller ones, until every component
    is a star.  A node's neighbours are never gathered in one place: their
    minimum is aggregated and joined back.
    """
    a, b = edges.columns
    now = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "components")
    state = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    before, after = None, state(now)
    while after != before and after[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        before, after = after, state(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
