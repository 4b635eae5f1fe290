"""Hand-made inputs with known answers, including odd values."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from urlsentry.functions.codes import HTTPS_CODES, encode, encode_strict, gov_flag
from urlsentry.functions.urls import first_label
from urlsentry.operators import metrics, selection
from urlsentry.operators.ensemble import majority_vote
from urlsentry.operators.scaling import IQRClamp, MinMaxScale
from urlsentry.sources.csv import read_csv, write_csv

RULES = ["com", "net", "org", "uk", "co.uk", "*.ck", "!www.ck", "gov"]

URL_CASES = [
    ("http://www.comcast.com/", "   cast       ", "cast"),
    ("https://blog.shop.co.uk/a?x=1&y=2#top", "blog shop    a  x=1&y=2 top", "blog"),
    ("http://WWW.Shop.com", "WWW Shop      ", "WWW"),
    ("http://a.org:8080/p;v=1?q", "a  :8080  p v=1 q ", "a"),
    ("http://www.com/", "        ", None),
    ("not a url", "", None),
    ("hxxp://shop.example.ck/", None, None),
    ("http://www.ck/x", None, None),
]


def test_iqr_clamp_and_scale(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 100]], "x double")
    model = IQRClamp(inputCols=["x"]).fit(df)
    lo, hi = model.bounds()["x"]
    assert (lo, hi) == (2.25 - 1.5 * 2.5, 4.75 + 1.5 * 2.5)
    assert max(r["x"] for r in model.transform(df).collect()) == 8.5
    const = spark.createDataFrame([(float(v),) for v in [0, 0, 0, 0, 9]], "x double")
    clamped = IQRClamp(inputCols=["x"]).fit(const).transform(const)
    scaled = MinMaxScale(inputCols=["x"]).fit(clamped).transform(clamped)
    assert [r["x"] for r in scaled.collect()] == [0.0] * 5


def test_codes_and_gov_flag(spark):
    df = spark.createDataFrame([("gov",), ("gov.uk",), ("GOV",), (None,)], "tld string")
    assert [r[0] for r in df.select(gov_flag("tld")).collect()] == [1, 0, 0, 0]
    odd = spark.createDataFrame([("yes",), ("YES",), (" no",), (None,)], "h string")
    assert [r[0] for r in odd.select(encode("h", HTTPS_CODES)).collect()] == [1, None, None, None]
    with pytest.raises(Exception):
        odd.select(encode_strict("h", HTTPS_CODES, "https")).collect()


def test_company_stem(spark):
    df = spark.createDataFrame([("shop.co.uk",), ("www.shop.com",), ("shop",)], "d string")
    assert [r[0] for r in df.select(first_label("d")).collect()] == ["shop", "www", "shop"]


def test_feature_scores_examples(spark):
    df = spark.createDataFrame(list(zip([.1, .2, .3, .7, .8, .9], [0, 0, 0, 1, 1, 1])), "x double, label int")
    chi2 = selection.chi2_scores(df, ["x"]).first()["score"]
    f = selection.anova_scores(df, ["x"]).first()["score"]
    assert chi2 == pytest.approx(1.08) and f == pytest.approx(54.0)
    df2 = spark.createDataFrame(list(zip([0., 1., 0., 0., 0., 0.], [0, 0, 0, 1, 1, 1])), "x double, label int")
    assert selection.chi2_scores(df2, ["x"]).first()["score"] == pytest.approx(1.0)
    assert selection.anova_scores(df2, ["x"]).first()["score"] == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 0), (1.0, 1)], "x double, label int")
    assert selection.mutual_info_scores(const, ["x"], set()).first()["score"] == pytest.approx(0.0)


def test_votes(spark):
    df = spark.createDataFrame([(1, 1, 1, 1, 0, 0), (2, 0, 0, 0, 1, 1), (3, 1, 1, 0, 0, 0)],
                               "row_id long, a int, b int, c int, d int, label int")
    got = {r["row_id"]: r for r in majority_vote(df, ["a", "b", "c", "d"], seed=42).collect()}
    assert got[1]["vote"] == 1 and got[2]["vote"] == 0 and got[3]["tied"] == 1
    again = {r["row_id"]: r for r in majority_vote(df.repartition(3), ["a", "b", "c", "d"], 42).collect()}
    assert again[3]["vote"] == got[3]["vote"]


def test_metric_example(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "label int, p int")
    m = metrics.binary_metrics(df, ["p"]).first()
    assert (m["accuracy"], m["precision"], m["recall"]) == pytest.approx((0.7, 0.6, 0.75))
    assert m["f1"] == pytest.approx(0.666667, abs=1e-6)
    auc = metrics.roc_auc(df, ["p"]).first()["auc"]
    assert auc == pytest.approx(0.708333, abs=1e-6)
    report = {r["entry"]: r for r in metrics.classification_report(df, ["p"]).collect()}
    assert report["accuracy"]["precision"] is None and report["accuracy"]["f1"] == pytest.approx(0.7)


def test_edit_distances(spark):
    pairs = [("amazon", "amzon", 1), ("kitten", "sitting", 3), ("ab", "ba", 2), ("A", "a", 1), ("é", "e", 1)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    assert [r[0] for r in df.select(F.levenshtein("a", "b")).collect()] == [d for _, _, d in pairs]


def test_awkward_csv_round_trip(spark):
    # Made-up page text for the test: quotes, a comma, a newline and a trailing backslash.
    text = 'He said ""hi"", then, left\nnext line \\'
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "pages.csv")
    with open(path, "w") as fh:
        fh.write(',url,content\n0,http://a.com/,"' + text + '"\n1,http://b.com/,plain\n')
    df = read_csv(spark, f"file://{path}", schema=None, index_column="row_id")
    rows = sorted(df.collect(), key=lambda r: r["row_id"])
    assert len(rows) == 2 and rows[0]["content"] == text.replace('""', '"')
    out = os.path.join(tempfile.mkdtemp(prefix="csv-out-"), "t")
    write_csv(df, f"file://{out}")
    back = read_csv(spark, f"file://{out}")
    assert sorted(r["content"] for r in back.collect()) == sorted(r["content"] for r in rows)


def test_samples_are_the_smallest_draws_however_little_is_ranked(spark):
    import hashlib
    from urlsentry.operators.sampling import exact_sample
    draw = lambda i: (int(hashlib.md5(f"5:{i}".encode()).hexdigest()[:8], 16), i)
    rows = spark.range(20_000).withColumnRenamed("id", "row_id")
    for n, ranked in ((0, 0), (7_001, 0), (7_001, 2), (19_999, 100_000)):
        got = {r[0] for r in exact_sample(rows, n, seed=5, ranked_rows=ranked).collect()}
        assert got == set(sorted(range(20_000), key=draw)[:n])
