"""Country queries: alias recoding, dimension joins and page frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.operators import countries as ops
from urlsentry.operators.pages import distinct_pages
from urlsentry.sources.tables import read_pages, read_table


def _recoded(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    pages = distinct_pages(read_pages(spark, base_dir, "train"), ["geo_loc", *columns])
    return ops.recode_countries(pages, read_table(spark, base_dir, "country_aliases"))


def recode_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical country of each training page, aliases replaced once."""
    return _recoded(spark, base_dir, []).select("row_id", "geo_loc", "country")


_RECODED_CTE = """
p AS (SELECT DISTINCT row_id, geo_loc, label FROM web_train),
r AS (SELECT p.row_id, p.geo_loc, coalesce(a.name, p.geo_loc) AS country, p.label
      FROM p LEFT JOIN country_aliases a ON p.geo_loc = a.alias)
"""

RECODE_COUNTRIES_SQL = f"WITH {_RECODED_CTE} SELECT row_id, geo_loc, country FROM r"


def country_page_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training pages per raw, non-null country value."""
    pages = distinct_pages(read_pages(spark, base_dir, "train"), ["geo_loc"])
    return (pages.where(F.col("geo_loc").isNotNull()).groupBy("geo_loc")
            .agg(F.count(F.lit(1)).alias("pages")))


COUNTRY_PAGE_COUNTS_SQL = """
SELECT geo_loc, count(*) AS pages FROM (SELECT DISTINCT row_id, geo_loc FROM web_train)
WHERE geo_loc IS NOT NULL GROUP BY geo_loc
"""


def country_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages per known country after aliasing: all, good and bad."""
    pages = _recoded(spark, base_dir, ["label"])
    out = ops.country_frequency(pages, read_table(spark, base_dir, "countries"))
    return out.select("country", "all_pages", "good_pages", "bad_pages")


COUNTRY_FREQUENCY_SQL = f"""
WITH {_RECODED_CTE}
SELECT r.country, count(*) AS all_pages, count(*) FILTER (WHERE label = 'good') AS good_pages,
       count(*) FILTER (WHERE label = 'bad') AS bad_pages
FROM r JOIN countries c ON r.country = c.name GROUP BY r.country
"""


def country_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training pages with a matching country in the dimension."""
    pages = _recoded(spark, base_dir, ["label"])
    return ops.country_join(pages, read_table(spark, base_dir, "countries")).select(
        "row_id", "country", "label")


COUNTRY_JOIN_SQL = f"""
WITH {_RECODED_CTE}
SELECT r.row_id, r.country, r.label FROM r JOIN countries c ON r.country = c.name
"""


def unmatched_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension names that no training page uses as its raw country."""
    return ops.unmatched_countries(read_table(spark, base_dir, "countries"),
                                   read_pages(spark, base_dir, "train"))


UNMATCHED_COUNTRIES_SQL = """
SELECT name FROM countries
WHERE name NOT IN (SELECT geo_loc FROM web_train WHERE geo_loc IS NOT NULL)
"""


def sorted_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw country values in code-point order with their position."""
    return ops.sorted_distinct(read_pages(spark, base_dir, "train"), "geo_loc")


SORTED_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY geo_loc) AS INTEGER) AS position, geo_loc
FROM (SELECT DISTINCT geo_loc FROM web_train WHERE geo_loc IS NOT NULL)
"""


def country_group_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matched training page with the page count of its country."""
    joined = country_join(spark, base_dir)
    return ops.with_group_size(joined, "country", "country_pages").select(
        "row_id", "country", "country_pages")


COUNTRY_GROUP_SIZE_SQL = f"""
WITH {_RECODED_CTE},
j AS (SELECT r.row_id, r.country FROM r JOIN countries c ON r.country = c.name)
SELECT row_id, country, count(*) OVER (PARTITION BY country) AS country_pages FROM j
"""
