"""Country dimension operators: alias recoding, joins and frequencies.

The alias table and the country dimension are small fixed tables; they are
broadcast after a row-count check.  Counts are aggregated before they meet
the dimension, so the join sees one row per country, not one per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urlsentry.operators.joins import checked_broadcast


def recode_countries(pages: DataFrame, aliases: DataFrame, source: str = "geo_loc",
                     target: str = "country") -> DataFrame:
    """Replace whole values found in ``aliases.alias`` by ``aliases.name``.

    Exact comparison; other values (and null) pass through; applied once.
    """
    amap = checked_broadcast(aliases.select(F.col("alias").alias("_alias"),
                                            F.col("name").alias("_canonical")))
    joined = pages.join(amap, pages[source] == amap["_alias"], "left")
    return (joined.withColumn(target, F.coalesce(F.col("_canonical"), F.col(source)))
            .drop("_alias", "_canonical"))


def country_join(pages: DataFrame, countries: DataFrame, country: str = "country") -> DataFrame:
    """Inner equi-join of pages to the dimension; unmatched pages drop out."""
    dim = checked_broadcast(countries.select(F.col("name").alias(country)).distinct())
    return pages.join(dim, country, "inner")


def country_frequency(pages: DataFrame, countries: DataFrame, country: str = "country",
                      label: str = "label") -> DataFrame:
    """Pages per known country: all, good and bad."""
    counts = (pages.where(F.col(country).isNotNull()).groupBy(country)
              .agg(F.count(F.lit(1)).alias("all_pages"),
                   F.count_if(F.col(label) == "good").alias("good_pages"),
                   F.count_if(F.col(label) == "bad").alias("bad_pages")))
    return country_join(counts, countries, country)


def unmatched_countries(countries: DataFrame, pages: DataFrame, source: str = "geo_loc") -> DataFrame:
    """Dimension names no page uses as its raw country value."""
    used = pages.where(F.col(source).isNotNull()).select(F.col(source).alias("name")).distinct()
    return countries.select("name").join(used, "name", "left_anti")


def sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values with their 1-based position in code-point order.

    The window runs over the distinct values only, one row per value.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    w = Window.orderBy(F.col(column))
    return values.select(F.row_number().over(w).cast("int").alias("position"), column)


def with_group_size(df: DataFrame, key: str, out: str) -> DataFrame:
    """Attach each row's group size.

    Sizes come from a partial aggregate joined back on the key, so a hot key
    is counted map-side instead of being gathered into one window task.  Rows
    stay where they are as long as there are few enough groups to broadcast.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return df.join(checked_broadcast(sizes), key, "inner")
