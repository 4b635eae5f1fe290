"""Risk lists that abuse and brand teams work from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsentry.functions.urls import host_of, url_part
from urlsentry.operators.suffix import registered_domains
from urlsentry.plans.lookalike import lookalike_domains
from urlsentry.sources.tables import read_pages, read_table


def host_risk_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages, bad pages and their share per host and per registered domain, over all labelled pages.

    Pages are summed up per host first, so a host with many pages is a single
    row by the time its suffix is looked up.
    """
    pages = None
    for which in ("train", "test"):
        table = read_pages(spark, base_dir, which).select("row_id", "url", "label").distinct()
        pages = table if pages is None else pages.unionByName(table)
    hosts = (pages.select(host_of(url_part("url", "authority")).alias("name"), "label").where("name <> ''")
             .groupBy("name").agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("label") == "bad").alias("bad_pages")))
    known = registered_domains(hosts.select(F.col("name").alias("host")), read_table(spark, base_dir, "suffix_rules"))
    domains = (hosts.join(known, hosts["name"] == known["host"]).select(F.col("domain").alias("name"), "pages", "bad_pages")
               .groupBy("name").agg(F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages")))
    both = hosts.select(F.lit("host").alias("level"), "*").unionByName(domains.select(F.lit("domain").alias("level"), "*"))
    return both.withColumn("bad_share", F.col("bad_pages") / F.col("pages"))


def lookalike_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look-alike pages and distinct look-alike tokens per company stem they imitate."""
    return lookalike_domains(spark, base_dir).groupBy(F.col("disguising_as").alias("company_stem")).agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct("risky_domain").alias("risky_domains"))
