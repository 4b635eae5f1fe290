"""Public-suffix lookup as a join against a rule table.

Rules follow the public-suffix list format: ``com``, ``co.uk``, wildcards such
as ``*.ck`` and exceptions such as ``!www.ck``.  For each distinct host every candidate
suffix (its last i labels, the wildcard form and the exception form) is
generated with higher-order functions, matched against the broadcast rules and
reduced to the prevailing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsentry.functions.urls import host_of, url_part
from urlsentry.operators.joins import checked_broadcast

_EXACT, _WILD, _EXCEPT = 0, 1, 2


def _last_labels(host: Column, i: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -i)


def suffix_candidates(host: Column) -> Column:
    """array<struct<i, key, kind>> of rule keys that could match ``host``."""
    n = F.size(F.split(host, r"\.", -1))

    def per_label_count(i):
        exact = F.struct(i.alias("i"), _last_labels(host, i).alias("key"), F.lit(_EXACT).alias("kind"))
        wild_key = F.when(i == 1, F.lit("*")).otherwise(
            F.concat(F.lit("*."), _last_labels(host, i - 1)))
        wild = F.struct(i.alias("i"), wild_key.alias("key"), F.lit(_WILD).alias("kind"))
        exc = F.struct(i.alias("i"), F.concat(F.lit("!"), _last_labels(host, i)).alias("key"),
                       F.lit(_EXCEPT).alias("kind"))
        return F.array(exact, wild, exc)

    return F.flatten(F.transform(F.sequence(F.lit(1), n), per_label_count))


def host_suffixes(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct non-empty ``host`` that has a public suffix, with its ``suffix``.

    An exception rule prevails and yields its labels without the first;
    otherwise the rule with the most labels wins.  A host that matches no rule
    or has no label before the suffix is left out.
    """
    names = hosts.select("host").where("host <> ''").distinct()
    rule_keys = checked_broadcast(rules.select(F.col("rule").alias("key")).distinct())
    best = names.select("host", F.inline(suffix_candidates(F.col("host")))).join(rule_keys, "key").groupBy("host").agg(
        F.max(F.when(F.col("kind") == _EXCEPT, F.col("i"))).alias("exception"),
        F.max(F.when(F.col("kind") != _EXCEPT, F.col("i"))).alias("rule"))
    n = F.size(F.split(F.col("host"), r"\.", -1))
    labels = F.coalesce(F.col("exception") - 1, F.when(F.col("rule") < n, F.col("rule")))
    return best.where(labels.isNotNull()).select("host", _last_labels(F.col("host"), labels).alias("suffix"))


def registered_domains(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct ``host`` that has one, with its registered ``domain``: the public suffix and one label before it."""
    labels = F.size(F.split("suffix", r"\.")) + 1
    return host_suffixes(hosts, rules).select("host", _last_labels(F.col("host"), labels).alias("domain"))


def with_public_suffix(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``suffix``, the matched host labels in lower case or null.

    Rules are matched once for each distinct host.  A host with very many
    pages meets a single row, so adaptive execution can split its pages.
    """
    with_host = pages.withColumn("host", host_of(url_part(url_col, "authority")))
    return with_host.join(host_suffixes(with_host, rules), "host", "left").select(*with_host.columns, "suffix")
