"""Hard majority voting over per-model 0/1 prediction columns.

A vote is pure column arithmetic on each row, so it runs inside whole-stage
codegen.  A tie is decided by a seeded coin of the page key, which stays the
same for a page and seed across runs and partitionings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsentry.functions.hashing import seeded_coin
from urlsentry.operators.metrics import hard_auc, metric_columns

FULL_MODELS = ["knn_full", "nb_full", "tree_full", "forest_full"]
REDUCED_MODELS = ["knn_reduced", "nb_reduced", "tree_reduced", "forest_reduced"]
ALL_MODELS = FULL_MODELS + REDUCED_MODELS
DEFAULT_SEED = 42


def votes_for(columns: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c).cast("int") for c in columns])


def vote_column(columns: list[str], seed: int = DEFAULT_SEED, key: str = "row_id") -> Column:
    """1 for a strict majority of ones, 0 for a minority, the coin on a tie."""
    m = len(columns)
    v = votes_for(columns)
    return (F.when(v * 2 > m, F.lit(1)).when(v * 2 < m, F.lit(0))
            .otherwise(seeded_coin(seed, key))).cast("int")


def majority_vote(df: DataFrame, columns: list[str], seed: int = DEFAULT_SEED,
                  key: str = "row_id", label: str = "label") -> DataFrame:
    """``key``, votes_for, tied, vote and ``label`` per row."""
    m = len(columns)
    v = votes_for(columns)
    return df.select(key, v.alias("votes_for"), (v * 2 == m).cast("int").alias("tied"),
                     vote_column(columns, seed, key).alias("vote"), label)


def subset_votes(df: DataFrame, columns: list[str], label: str = "label") -> DataFrame:
    """models, size and five metrics for the majority vote of every non-empty subset of ``columns``.

    A tied row counts half as a 1 and half as a 0, the average of a fair coin.
    Rows are counted for each pattern of predictions first, so the subsets meet
    at most ``2^(columns + 1)`` rows, however long the table is.
    """
    bits = reduce(lambda a, b: a + b, [F.shiftleft(F.col(c).cast("int"), i) for i, c in enumerate(columns)])
    patterns = df.groupBy(bits.alias("ones"), F.col(label).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    size = F.bit_count("subset")
    lead = 2 * F.bit_count(F.col("ones").bitwiseAND(F.col("subset"))) - size
    vote = (F.signum(lead) + 1) / 2
    last = (1 << len(columns)) - 1
    votes = patterns.select("y", "n", "ones", F.explode(F.sequence(F.lit(1), F.lit(last))).alias("subset")).withColumn("vote", vote)
    total = lambda y, share: F.sum(F.when(F.col("y") == y, F.col("n") * share).otherwise(0.0))
    counts = votes.groupBy("subset").agg(total(1, F.col("vote")).alias("tp"), total(0, F.col("vote")).alias("fp"),
                                         total(1, 1 - F.col("vote")).alias("fn"), total(0, 1 - F.col("vote")).alias("tn"))
    every = df.sparkSession.range(1, last + 1).select(F.col("id").cast("int").alias("subset"))
    members = F.concat_ws("+", *[F.when(F.col("subset").bitwiseAND(F.lit(1 << i)) > 0, F.lit(c)) for i, c in enumerate(columns)])
    return every.join(counts, "subset", "left").select(
        members.alias("models"), size.cast("int").alias("size"), *[v.alias(k) for k, v in metric_columns().items()], hard_auc().alias("auc"))
