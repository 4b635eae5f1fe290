"""Profiling queries over the raw page tables.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.  The SQL constants state the same results over
tables registered under their names; the tests compare both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.functions.codes import HTTPS_CODES, LABEL_CODES, WHO_IS_CODES, encode, gov_flag
from urlsentry.functions.urls import last_label
from urlsentry.operators import profile
from urlsentry.operators.pages import distinct_pages
from urlsentry.session import new_work_dir
from urlsentry.sources.tables import read_pages

log = logging.getLogger(__name__)


def _both(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {"web_train": read_pages(spark, base_dir, "train"),
            "web_test": read_pages(spark, base_dir, "test")}


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows delivered, distinct pages and stored columns of both page tables."""
    return profile.table_shape(_both(spark, base_dir))


TABLE_SHAPE_SQL = """
SELECT 'web_train' AS table_name, count(*) AS row_count, count(DISTINCT row_id) AS page_count,
       13 AS column_count FROM web_train
UNION ALL
SELECT 'web_test', count(*), count(DISTINCT row_id), 13 FROM web_test
"""


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null values per stored column of both page tables."""
    return profile.null_counts(_both(spark, base_dir))


_PAGE_COLUMNS = ["row_id", "url", "url_len", "ip_add", "geo_loc", "tld", "who_is", "https",
                 "js_len", "js_obf_len", "content", "label", "fetched_at"]
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t in ("web_train", "web_test") for c in _PAGE_COLUMNS)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages and percentage per label in each page table."""
    return profile.class_distribution(_both(spark, base_dir))


CLASS_DISTRIBUTION_SQL = """
WITH p AS (
  SELECT DISTINCT 'web_train' AS table_name, row_id, label FROM web_train
  UNION ALL
  SELECT DISTINCT 'web_test', row_id, label FROM web_test),
c AS (SELECT table_name, label, count(*) AS pages FROM p GROUP BY ALL)
SELECT table_name, label, pages,
       100.0 * pages / sum(pages) OVER (PARTITION BY table_name) AS percent,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY pages DESC, label) AS INTEGER) AS rank
FROM c
"""


def _train_pages(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return distinct_pages(read_pages(spark, base_dir, "train"), columns)


def label_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training pages per raw https and who_is value, split by label."""
    pages = _train_pages(spark, base_dir, ["https", "who_is", "label"])
    return profile.label_crosstab(pages, ["https", "who_is"])


LABEL_CROSSTAB_SQL = """
WITH p AS (SELECT DISTINCT row_id, https, who_is, label FROM web_train),
l AS (SELECT 'https' AS attribute, https AS value, label FROM p
      UNION ALL SELECT 'who_is', who_is, label FROM p)
SELECT attribute, value, count(*) FILTER (WHERE label = 'good') AS good,
       count(*) FILTER (WHERE label = 'bad') AS bad
FROM l WHERE value IS NOT NULL GROUP BY attribute, value
"""


def tld_histogram(spark: SparkSession, base_dir: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Training pages per last suffix label and class, keys with over 50 pages."""
    pages = _train_pages(spark, base_dir, ["tld", "label"])
    return profile.tld_histogram(pages, mapping)


TLD_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT row_id, tld, label FROM web_train WHERE tld IS NOT NULL),
k AS (SELECT CASE WHEN strpos(tld, '.') = 0 THEN tld
                  ELSE regexp_extract(tld, '[^.]*$') END AS tld, label FROM p),
c AS (SELECT tld, count(*) FILTER (WHERE label = 'good') AS good,
             count(*) FILTER (WHERE label = 'bad') AS bad, count(*) AS total
      FROM k GROUP BY tld HAVING count(*) > 50)
SELECT tld, good, bad, total, CAST(row_number() OVER (ORDER BY total DESC, tld) AS INTEGER) AS rank FROM c
"""


def frequent_tld_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training pages whose exact tld group has more than 50 pages."""
    pages = _train_pages(spark, base_dir, ["tld", "label"])
    return profile.frequent_groups(pages, "tld", 50).select("row_id", "tld", "label")


FREQUENT_TLD_PAGES_SQL = """
WITH p AS (SELECT DISTINCT row_id, tld, label FROM web_train WHERE tld IS NOT NULL)
SELECT row_id, tld, label FROM p
WHERE tld IN (SELECT tld FROM p GROUP BY tld HAVING count(*) > 50)
"""


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tld and geo_loc values of training pages, null counting once."""
    pages = _train_pages(spark, base_dir, ["tld", "geo_loc"])
    return profile.distinct_counts(pages, ["tld", "geo_loc"])


DISTINCT_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT row_id, tld, geo_loc FROM web_train)
SELECT 'tld' AS column_name, count(DISTINCT tld) + max(CASE WHEN tld IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM p
UNION ALL
SELECT 'geo_loc', count(DISTINCT geo_loc) + max(CASE WHEN geo_loc IS NULL THEN 1 ELSE 0 END) FROM p
"""


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the three length columns of training pages."""
    pages = _train_pages(spark, base_dir, profile.LENGTH_COLUMNS)
    return profile.describe_numeric(pages, profile.LENGTH_COLUMNS)


def _describe_sql(by_label: bool) -> str:
    parts = []
    for c in profile.LENGTH_COLUMNS:
        label = "label, " if by_label else ""
        group = " GROUP BY label" if by_label else ""
        r = (lambda e: f"round_even({e}, 2)") if by_label else (lambda e: e)
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, {label}count({c}) AS count, {r(f'avg({x})')} AS mean, "
            f"{r(f'stddev_samp({x})')} AS std, {r(f'min({x})')} AS min, "
            f"{r(f'quantile_cont({x}, 0.25)')} AS q25, {r(f'quantile_cont({x}, 0.5)')} AS median, "
            f"{r(f'quantile_cont({x}, 0.75)')} AS q75, {r(f'max({x})')} AS max FROM p{group}")
    body = "\nUNION ALL\n".join(parts)
    return ("WITH p AS (SELECT DISTINCT row_id, url_len, js_len, js_obf_len, label FROM web_train)\n"
            + body)


DESCRIBE_NUMERIC_SQL = _describe_sql(False)


def describe_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """The length summary per label, rounded to two places."""
    pages = _train_pages(spark, base_dir, [*profile.LENGTH_COLUMNS, "label"])
    return profile.describe_numeric(pages.where(F.col("label").isin("good", "bad")),
                                    profile.LENGTH_COLUMNS, by="label", decimals=2)


DESCRIBE_BY_CLASS_SQL = _describe_sql(True).replace("FROM web_train)", "FROM web_train WHERE label IN ('good', 'bad'))")


def tld_last_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last dot-separated label of each training page's stored suffix."""
    pages = _train_pages(spark, base_dir, ["tld"]).where(F.col("tld").isNotNull())
    return pages.select("row_id", "tld", last_label("tld").alias("last_label"))


TLD_LAST_LABEL_SQL = """
SELECT DISTINCT row_id, tld,
       CASE WHEN strpos(tld, '.') = 0 THEN tld ELSE regexp_extract(tld, '[^.]*$') END AS last_label
FROM web_train WHERE tld IS NOT NULL
"""


def gov_flag_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 for training pages whose stored suffix is exactly gov."""
    pages = _train_pages(spark, base_dir, ["tld"])
    return pages.select("row_id", gov_flag("tld").alias("is_gov_tld"))


GOV_FLAG_SQL = """
SELECT DISTINCT row_id, CAST(coalesce(tld = 'gov', false) AS INTEGER) AS is_gov_tld FROM web_train
"""


def encoded_flags(pages: DataFrame) -> DataFrame:
    """0/1 codes of who_is, https and label, null where a value has no code."""
    return pages.select("row_id", encode("who_is", WHO_IS_CODES).alias("who_is_code"),
                        encode("https", HTTPS_CODES).alias("https_code"),
                        encode("label", LABEL_CODES).alias("label_code"))


def not_encodable(codes: DataFrame) -> DataFrame:
    """Pages with at least one value outside its mapping."""
    return codes.where(F.col("who_is_code").isNull() | F.col("https_code").isNull()
                       | F.col("label_code").isNull())


def encode_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode who_is, https and label as 0/1; uncodable values become null.

    Pages with such a value are written to a report table, whose path is logged.
    """
    codes = encoded_flags(_train_pages(spark, base_dir, ["who_is", "https", "label"]))
    report = f"{new_work_dir(spark, 'encode-flags')}/not_encodable"
    not_encodable(codes).write.parquet(report)
    log.info("pages that can't be encoded: %s", report)
    return codes


ENCODE_FLAGS_SQL = """
SELECT DISTINCT row_id,
  CAST(CASE who_is WHEN 'complete' THEN 1 WHEN 'incomplete' THEN 0 END AS INTEGER) AS who_is_code,
  CAST(CASE https WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS https_code,
  CAST(CASE label WHEN 'bad' THEN 1 WHEN 'good' THEN 0 END AS INTEGER) AS label_code
FROM web_train
"""
