"""Mutual information between a feature and the class label from nearest neighbours, without bins.

How far a page lies from its third-nearest page of the same class shows how
densely the class fills that place; how many pages of any class lie as near
shows how mixed the place is.  Pages with equal values count as one row with a
weight, so a value that a third of all pages share costs no more than any
other.  Neighbours are found in blocks of consecutive values and pages in a
range are counted by running totals, so no feature or class is held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urlsentry.operators.ordering import rank_within, totals_before

BLOCK_VALUES = 10_000
TOLERANCE = 1e-9


def digamma(x: Column) -> Column:
    """The digamma function of a count of at least 1, to about 12 digits."""
    far = x.cast("double") + 10
    steps = sum((1 / (x + i) for i in range(10)), F.lit(0.0))
    square = far * far
    series = 1 / (12 * square) - 1 / (120 * square * square) + 1 / (252 * square * square * square)
    return F.log(far) - 1 / (2 * far) - series - steps


def _neighbour_distance(values: DataFrame, k: int, block: int) -> DataFrame:
    """Add ``d``: the distance to the page's k-th nearest other page of its class, or the farthest if there are fewer.

    The k nearest pages have at most k distinct values on each side, so a block
    needs only its own values and k more beyond either end.
    """
    ranked = rank_within(values.withColumn("of", F.concat_ws("/", "y", "feature")), "of", "x")
    home = F.floor(F.col("rank") / block)
    blocks = F.array_distinct(F.array(home, *[F.floor((F.col("rank") + side) / block) for side in (-k, k)]))
    near = Window.partitionBy("of", "block").orderBy("rank").rowsBetween(-k, k)
    spread = (ranked.select("*", home.alias("home"), F.explode(blocks).alias("block"))
              .withColumn("near", F.collect_list(F.struct("x", "pages")).over(near)).where("block = home"))
    distances = F.flatten(F.transform("near", lambda v: F.array_repeat(
        F.abs(v["x"] - F.col("x")), F.least(v["pages"], F.lit(k + 1)).cast("int"))))
    # the nearest of these is the page itself
    nth = F.least(F.lit(k + 1), F.col("class_pages")).cast("int")
    return spread.select(*values.columns, F.element_at(F.array_sort(distances), nth).alias("d"))


def neighbour_info(cells: DataFrame, k: int = 3, block: int = BLOCK_VALUES) -> DataFrame:
    """feature and score (nats) from rows of ``feature``, class ``y`` (0 or 1) and value ``x``.

    Rows with a null are left out, and so is a class with a single page for the
    feature.  A feature without any pages left has no row.  An estimate below
    zero, as of a constant feature, becomes 0.
    """
    values = cells.dropna().groupBy("feature", "y", "x").agg(F.count(F.lit(1)).alias("pages"))
    sizes = values.groupBy("feature", "y").agg(F.sum("pages").alias("class_pages")).where("class_pages > 1")
    values = values.join(F.broadcast(sizes), ["feature", "y"]).checkpoint()  # two rows per feature
    found = _neighbour_distance(values, k, block)

    own = [F.sum(F.when(F.col("y") == c, F.col("pages")).otherwise(0)).alias(f"n{c}") for c in (0, 1)]
    points = values.groupBy("feature", "x").agg(*own).select(
        "feature", F.struct("x", F.lit(1).alias("side")).alias("at"), "n0", "n1", F.lit(None).cast("struct<y:int,x:double,pages:bigint,class_pages:bigint>").alias("page"), F.lit(0).alias("sign"))
    reach = F.col("d") + TOLERANCE
    page = F.struct("y", "x", "pages", "class_pages").alias("page")
    ends = F.array(*[F.struct(F.struct((F.col("x") + sign * reach).alias("x"), F.lit(1 + sign).alias("side")).alias("at"), F.lit(sign).alias("sign"))
                     for sign in (-1, 1)])
    ends = found.select("feature", page, F.inline(ends)).select(
        "feature", "at", F.lit(0).cast("long").alias("n0"), F.lit(0).cast("long").alias("n1"), "page", "sign")
    below = totals_before(points.unionByName(ends), "feature", "at", ["n0", "n1"]).where("page is not null")
    same = F.when(F.col("page.y") == 0, F.col("n0_before")).otherwise(F.col("n1_before"))
    counts = below.groupBy("feature", "page").agg(
        (F.sum(F.col("sign") * same) - 1).alias("same"),
        (F.sum(F.col("sign") * (F.col("n0_before") + F.col("n1_before"))) - 1).alias("any"))
    pages = F.col("page.pages")
    term = digamma(F.col("same")) - digamma(F.col("page.class_pages")) - digamma(F.col("any"))
    score = digamma(F.sum(pages)) + F.sum(pages * term) / F.sum(pages)
    return counts.groupBy("feature").agg(score.alias("score")).withColumn(
        "score", F.when(F.col("score") >= TOLERANCE, F.col("score")).otherwise(0.0))
