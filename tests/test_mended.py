"""Small cases with known answers for reading, counting and fitting."""

import os
import shutil
from pyspark.sql import types as T

from conftest import data_dir
from urlsentry.operators.metrics import roc_auc
from urlsentry.operators.profile import tld_histogram
from urlsentry.plans import evaluation, profiling, risk
from urlsentry.plans.context import input_version
from urlsentry.sources.csv import read_csv


def test_csv_columns_are_found_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("url,name\nhttp://a,first\n")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])
    assert read_csv(spark, str(tmp_path), schema).first().asDict() == {"name": "first", "url": "http://a"}


def test_mapping_applies_once(spark):
    pages = spark.createDataFrame([("a", "good"), ("b", "bad")], "tld string, label string")
    rows = tld_histogram(pages, min_pages=0, mapping={"a": "b", "b": "c"}).collect()
    assert sorted((r["tld"], r["total"]) for r in rows) == [("b", 1), ("c", 1)]


def test_auc_of_few_rows(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.1)], "label int, s double")
    assert roc_auc(df, ["s"]).first()["auc"] == 0.875


def test_flagged_pages_are_counted(spark, caplog):
    with caplog.at_level("INFO"):
        n = evaluation.flagged_urls(spark, data_dir("sf0.001")).count()
    assert f"flagged pages: {n}" in caplog.text


def test_pages_that_cannot_be_encoded_are_reported(spark, caplog):
    with caplog.at_level("INFO"):
        codes = profiling.encode_flags(spark, data_dir("sf0.001"))
    path = caplog.text.split("can't be encoded: ")[1].split()[0]
    assert spark.read.parquet(path).count() == profiling.not_encodable(codes).count()


def test_domain_counts_are_sums_over_hosts(spark):
    rows = risk.host_risk_rollup(spark, data_dir("sf0.001")).collect()
    hosts = {r["name"]: r for r in rows if r["level"] == "host"}
    domains = [r for r in rows if r["level"] == "domain"]
    assert domains
    for d in domains:
        own = [h for n, h in hosts.items() if n == d["name"] or n.endswith("." + d["name"])]
        assert (d["pages"], d["bad_pages"]) == (sum(h["pages"] for h in own), sum(h["bad_pages"] for h in own))


def test_lookalikes_per_company_sum_to_the_report(spark):
    from urlsentry.plans.lookalike import lookalike_domains
    base = data_dir("sf0.01")
    rows = risk.lookalike_by_company(spark, base).collect()
    assert sum(r["pages"] for r in rows) == lookalike_domains(spark, base).count()
    assert all(1 <= r["risky_domains"] <= r["pages"] for r in rows)


def test_replaced_input_is_noticed(spark, tmp_path):
    for table in ("web_train", "web_test", "text_labels", "suffix_rules"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), tmp_path)
    first = input_version(spark, str(tmp_path))
    assert input_version(spark, str(tmp_path)) == first
    os.utime(tmp_path / "web_test.parquet", (1, 1))
    assert input_version(spark, str(tmp_path)) != first


def test_csv_keeps_every_text_and_time(spark, tmp_path):
    """Made-up texts that other CSV forms lose: nulls beside empty texts, quotes, line ends, outer white space."""
    from datetime import datetime
    from urlsentry.sources.csv import write_csv
    texts = [None, "", '"', '""', "a,b", "\\", '\\"', "a\nb", "a\r\nb", "\r", " lead", "trail ", "\t", "NA", "null", "\u00e9 \U0001F600", "#x", '",\n"', "a\x00b", "\ufeffx"]
    rows = [(i, t, 0.1 + i / 3, datetime(2026, 3, 1, 1, 2, 3, 456789 + i)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id long, text string, x double, at timestamp")
    for part, df in (("all", table.repartition(3)), ("none", table.limit(0))):
        path = write_csv(df, f"{tmp_path}/{part}", rows_a_file=4)
        assert sorted(map(tuple, read_csv(spark, path, table.schema, null_tokens=()).collect())) == sorted(map(tuple, df.collect()))
