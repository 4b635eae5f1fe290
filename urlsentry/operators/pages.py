"""Page-table operators: repeated deliveries, validation and quarantine.

A page is identified by ``row_id``; a repeated delivery is an exact copy of
the whole row, so one row per ``row_id`` is kept.  ``dropDuplicates`` on the
key aggregates map-side first, so only one row per page and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsentry.functions.codes import HTTPS_CODES, LABEL_CODES, WHO_IS_CODES, encode

CLEAN_COLUMNS = ["row_id", "url", "url_len", "geo_loc", "tld", "who_is", "https",
                 "js_len", "js_obf_len", "content", "label", "fetched_at"]


def distinct_pages(pages: DataFrame, columns: list[str] | None = None,
                   key: str = "row_id") -> DataFrame:
    """One row per page key, keeping ``columns`` (all when None)."""
    df = pages if columns is None else pages.select(*dict.fromkeys([key, *columns]))
    return df.dropDuplicates([key])


def invalid_reason(df: DataFrame | None = None) -> Column:
    """Why a raw page row is invalid, or null when it is valid.

    Valid: who_is, https and label spelled exactly as their codes, and the
    three lengths present.  Several failures are joined with ``;``.
    """
    checks = [
        (F.col("who_is").isin(list(WHO_IS_CODES)), "who_is not complete/incomplete"),
        (F.col("https").isin(list(HTTPS_CODES)), "https not yes/no"),
        (F.col("label").isin(list(LABEL_CODES)), "label not good/bad"),
        (F.col("url_len").isNotNull(), "url_len missing"),
        (F.col("js_len").isNotNull(), "js_len missing"),
        (F.col("js_obf_len").isNotNull(), "js_obf_len missing"),
    ]
    parts = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(msg)) for cond, msg in checks]
    reason = F.concat_ws("; ", *parts)
    return F.nullif(reason, F.lit(""))


def with_codes(df: DataFrame) -> DataFrame:
    """Replace who_is, https and label by their 0/1 codes (null outside them)."""
    return df.withColumns({
        "who_is": encode("who_is", WHO_IS_CODES),
        "https": encode("https", HTTPS_CODES),
        "label": encode("label", LABEL_CODES),
    })


def split_valid(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pages split into (valid, quarantine).

    valid has ``CLEAN_COLUMNS`` with 0/1 codes; quarantine has the raw row
    (minus ip_add) and a ``reason``.  Each distinct page lands in exactly one.
    """
    tagged = distinct_pages(pages, CLEAN_COLUMNS).withColumn("reason", invalid_reason())
    valid = with_codes(tagged.where(F.col("reason").isNull())).select(*CLEAN_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def valid_pages(pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid distinct pages with 0/1 codes, restricted to ``columns``."""
    cols = CLEAN_COLUMNS if columns is None else list(dict.fromkeys(
        ["row_id", *columns, "who_is", "https", "label", "url_len", "js_len", "js_obf_len"]))
    tagged = distinct_pages(pages, cols).withColumn("reason", invalid_reason())
    out = with_codes(tagged.where(F.col("reason").isNull()))
    return out.select(*(cols if columns is None else ["row_id", *[c for c in columns if c != "row_id"]]))
