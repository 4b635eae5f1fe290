"""Nearest company stem by edit distance, without a cross join.

Distance is Levenshtein with unit costs, case-sensitive, counted in
characters.  Candidates are distinct stems, each at its smallest register
position; ties in distance go to the smaller position.

Stage 1 (distance <= ``threshold``): two strings within distance d share a
string reachable from each by at most d deletions.  Both sides emit their
deletion signatures (distinct per string), are equi-joined on their hashes and each
pair is verified with ``levenshtein``; the nearest verified candidate per
token is exact whenever one lies within the threshold.  Strings longer than
``long_length`` would emit too many signatures; pairs involving them are
found by an equi-join on string length (|len a - len b| <= d).

Stage 2 (no cap): tokens with no candidate within the threshold are searched
by blocks, at growing distances (``operators/edit_search.py``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsentry.operators.edit_search import nearest_by_blocks
from urlsentry.session import shared_root

LONG_LENGTH = 64


def _drop_one(s: Column) -> Column:
    """All strings made by deleting one character of ``s``."""
    n = F.length(s)
    dels = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.concat(
        F.call_function("substring", s, F.lit(1), i - 1), F.call_function("substring", s, i + 1)))
    return F.when(n > 0, dels).otherwise(F.array().cast("array<string>"))


def deletion_signatures(s: Column, d: int) -> Column:
    """Distinct strings reachable from ``s`` by at most ``d`` deletions."""
    level = F.array(s)
    allsig = F.array(s)
    for _ in range(d):
        level = F.array_distinct(F.flatten(F.transform(level, _drop_one)))
        allsig = F.concat(allsig, level)
    return F.array_distinct(allsig)


def distinct_candidates(stems: DataFrame, stem: str = "stem", pos: str = "src_pos") -> DataFrame:
    """One row per distinct stem at its smallest position."""
    return stems.where(F.col(stem).isNotNull()).groupBy(stem).agg(F.min(pos).alias(pos))


def _best(pairs: DataFrame) -> DataFrame:
    best = pairs.groupBy("token").agg(F.min(F.struct("edit_distance", "src_pos", "stem")).alias("b"))
    return best.select("token", F.col("b.edit_distance").cast("int").alias("edit_distance"),
                       F.col("b.stem").alias("disguising_as"), F.col("b.src_pos").alias("src_pos"))


def within_threshold(tokens: DataFrame, cands: DataFrame, threshold: int = 2,
                     long_length: int = LONG_LENGTH) -> DataFrame:
    """Nearest candidate of each token whose nearest distance is <= threshold."""
    t = tokens.select("token").withColumn("_len", F.length("token"))
    c = cands.select("stem", "src_pos").withColumn("_len", F.length("stem"))
    signature = lambda s: F.explode(F.transform(deletion_signatures(F.col(s), threshold), lambda x: F.xxhash64(x))).alias("_sig")
    t_sig = t.where(F.col("_len") <= long_length).select("token", signature("token"))
    c_sig = c.where(F.col("_len") <= long_length).select("stem", "src_pos", signature("stem"))
    # a string has far more signatures than its size lets the planner expect: neither side may be broadcast
    by_sig = t_sig.hint("merge").join(c_sig, "_sig", "inner").select("token", "stem", "src_pos")
    may_be_long = F.col("_len") > long_length - threshold
    t_band = t.where(may_be_long).select("token", "_len", F.explode(F.sequence(
        F.col("_len") - threshold, F.col("_len") + threshold)).alias("_clen"))
    by_len = (t_band.join(c.where(may_be_long).withColumnRenamed("_len", "_clen"), "_clen", "inner")
              .where((F.col("_len") > long_length) | (F.col("_clen") > long_length))
              .select("token", "stem", "src_pos"))
    pairs = by_sig.unionByName(by_len).withColumn(
        "edit_distance", F.levenshtein("token", "stem", threshold)).where(F.col("edit_distance") >= 0)
    return _best(pairs)


def beyond_threshold(tokens: DataFrame, cands: DataFrame) -> DataFrame:
    """Exact nearest candidate for tokens, however far it is (stage 2)."""
    return _best(nearest_by_blocks(tokens, cands))


def nearest_stems(tokens: DataFrame, cands: DataFrame, max_distance: int | None = None,
                  threshold: int = 2) -> DataFrame:
    """token, edit_distance, disguising_as, src_pos of the nearest candidate.

    With ``max_distance`` <= ``threshold`` only stage 1 runs, and tokens
    whose nearest candidate is farther are absent.
    """
    toks = tokens.select("token").where(F.col("token").isNotNull()).distinct()
    if max_distance is None or max_distance > threshold:
        shared_root(tokens.sparkSession)
        toks, cands = toks.checkpoint(), cands.checkpoint()  # both stages read them, and their sizes decide on the blocks
    near = within_threshold(toks, cands, threshold)
    if max_distance is not None and max_distance <= threshold:
        return near.where(F.col("edit_distance") <= max_distance)
    near = near.checkpoint()  # what it leaves is counted and searched
    rest = toks.join(near.select("token"), "token", "left_anti")
    out = near.unionByName(beyond_threshold(rest, cands))
    if max_distance is not None:
        out = out.where(F.col("edit_distance") <= max_distance)
    return out


def lookalike_pages(pages: DataFrame, cands: DataFrame, max_distance: int | None = None,
                    min_distance: int = 0, threshold: int = 2) -> DataFrame:
    """row_id, risky_domain, edit_distance, disguising_as for pages with a token.

    ``pages`` has ``row_id`` and ``token``; the search runs once per distinct
    token and the result is joined back, so repeated tokens keep one row per page.
    """
    with_token = pages.where(F.col("token").isNotNull())
    nearest = nearest_stems(with_token, cands, max_distance, threshold)
    out = with_token.select("row_id", "token").join(nearest, "token", "inner")
    out = out.where(F.col("edit_distance") >= min_distance)
    return out.select("row_id", F.col("token").alias("risky_domain"), "edit_distance", "disguising_as")
