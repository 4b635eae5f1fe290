"""What was known about a page's domain when the page was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.functions.urls import host_of, url_part
from urlsentry.operators.ordering import totals_before
from urlsentry.operators.pages import distinct_pages
from urlsentry.operators.suffix import registered_domains
from urlsentry.plans.pages import suffix_sql
from urlsentry.sources.tables import read_pages, read_table


def domain_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """source ('train' or 'test'), row_id, label, fetched_at and registered domain of every distinct page."""
    parts = [distinct_pages(read_pages(spark, base_dir, which), ["url", "label", "fetched_at"]).select(
        F.lit(which).alias("source"), "row_id", "label", "fetched_at", host_of(url_part("url", "authority")).alias("host"))
        for which in ("train", "test")]
    pages = parts[0].unionByName(parts[1])
    return pages.join(registered_domains(pages, read_table(spark, base_dir, "suffix_rules")), "host", "left").drop("host")


def domain_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled training pages of the same domain that were fetched before each page: features that don't look ahead.

    Pages are summed for each domain and time, and running totals spread one
    domain over many tasks.  Pages fetched at the same time don't count for
    each other; a page without a domain has no history.
    """
    pages = domain_pages(spark, base_dir)
    is_train = F.col("source") == "train"
    times = pages.where("domain is not null").groupBy("domain", "fetched_at").agg(
        F.count_if(is_train).alias("pages"), F.count_if(is_train & (F.col("label") == "bad")).alias("bad"))
    before = totals_before(times, "domain", "fetched_at", ["pages", "bad"])
    first = before.where("pages > 0 and pages_before = 0").select("domain", F.col("fetched_at").alias("first_seen"))
    known = before.where("pages_before > 0").join(first, "domain").select(
        "domain", "fetched_at", "pages_before", "bad_before", "first_seen")
    return pages.join(known, ["domain", "fetched_at"], "left").select(
        "source", "row_id", "domain", F.coalesce("pages_before", F.lit(0)).cast("long").alias("earlier_pages"),
        F.coalesce("bad_before", F.lit(0)).cast("long").alias("earlier_bad"), "first_seen")


_ALL_PAGES = "(SELECT 'train:' || row_id AS row_id, url FROM web_train UNION ALL SELECT 'test:' || row_id, url FROM web_test)"
DOMAIN_HISTORY_SQL = f"""
WITH {suffix_sql(_ALL_PAGES)},
pages AS (
    SELECT DISTINCT 'train' AS source, row_id, label, fetched_at FROM web_train UNION ALL SELECT DISTINCT 'test', row_id, label, fetched_at FROM web_test
), known AS (
    SELECT pages.*, CASE WHEN suffix IS NOT NULL THEN
        array_to_string(list_slice(string_split(host, '.'), -(len(string_split(suffix, '.')) + 1), -1), '.') END AS domain
    FROM pages JOIN t ON t.row_id = source || ':' || pages.row_id
)
SELECT p.source, p.row_id, any_value(p.domain) AS domain, count(e.row_id) AS earlier_pages,
       count(e.row_id) FILTER (e.label = 'bad') AS earlier_bad, min(e.fetched_at) AS first_seen
FROM known p LEFT JOIN known e ON e.source = 'train' AND e.domain = p.domain AND e.fetched_at < p.fetched_at
GROUP BY p.source, p.row_id
"""
