"""URL feature columns: parts, host, public suffix, URL words and token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.functions.urls import URL_PART_NAMES, first_token, url_part, url_text
from urlsentry.operators.suffix import with_public_suffix


def with_url_parts(df: DataFrame, url_col: str = "url") -> DataFrame:
    return df.withColumns({n: url_part(url_col, n) for n in URL_PART_NAMES})


def with_url_words(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the URL parts, ``host``, ``suffix``, ``url_text`` and ``token``.

    ``token`` is the first word of ``url_text``: the domain token that the
    look-alike search compares with company stems.
    """
    df = with_url_parts(with_public_suffix(pages, rules, url_col), url_col)
    df = df.withColumn("url_text", url_text(*URL_PART_NAMES, "suffix"))
    return df.withColumn("token", first_token("url_text"))
