"""Laws the operators must satisfy: sizes, determinism, brute-force agreement."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from urlsentry.operators.knn import KNNModel, error_curve
from urlsentry.operators.lookalike import distinct_candidates, lookalike_pages, nearest_stems
from urlsentry.operators.metrics import roc_auc
from urlsentry.operators.sampling import balance_classes, consecutive_folds, exact_sample
from urlsentry.plans import features, lookalike, models, streams
from urlsentry.plans.context import feature_context
from urlsentry.streaming.pages_stream import run_daily_counts


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_exact_sample_size_and_partition_independence(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    a = {r[0] for r in exact_sample(df, 777, seed=7).collect()}
    b = {r[0] for r in exact_sample(df.repartition(13), 777, seed=7).collect()}
    assert len(a) == 777 and a == b
    assert len({r[0] for r in exact_sample(df, 10_000).collect()}) == 5000


def test_balance_classes_law(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("row_id"),
                                     (F.col("id") % 17 == 0).cast("int").alias("label"))
    out = balance_classes(df, seed=3).collect()
    bad = [r for r in out if r["label"] == 1]
    assert len(bad) == len([i for i in range(3000) if i % 17 == 0])
    assert len(out) == 2 * len(bad) and len({r["row_id"] for r in out}) == len(out)


def test_consecutive_folds(spark):
    df = spark.range(0, 100).select(F.col("id").alias("row_id"), (F.col("id") % 4 == 0).cast("int").alias("label"))
    rows = consecutive_folds(df, 3).collect()
    for label in (0, 1):
        ordered = sorted((r["row_id"], r["fold"]) for r in rows if r["label"] == label)
        folds = [f for _, f in ordered]
        assert folds == sorted(folds) and set(folds) == {0, 1, 2}
        sizes = [folds.count(f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def _knn_fixture(spark, n_train=300, n_test=120, dims=3, seed=0):
    rng = np.random.default_rng(seed)
    # ties on purpose: coarse grid values make equal distances common
    xt = rng.integers(0, 4, size=(n_train, dims)).astype(float)
    yt = rng.integers(0, 2, size=n_train)
    xq = rng.integers(0, 4, size=(n_test, dims)).astype(float)
    cols = [f"f{j}" for j in range(dims)]
    train = spark.createDataFrame([(int(i), *map(float, x), int(y)) for i, (x, y) in enumerate(zip(xt, yt))],
                                  ["row_id", *cols, "label"])
    test = spark.createDataFrame([(int(1000 + i), *map(float, x), 0) for i, x in enumerate(xq)],
                                 ["row_id", *cols, "label"])
    return train, test, cols, xt, yt, xq


def _brute_knn(xt, yt, xq, k):
    preds = []
    for q in xq:
        d = ((xt - q) ** 2).sum(axis=1)
        order = sorted(range(len(xt)), key=lambda i: (d[i], i))[:k]
        ones = int(yt[order].sum())
        preds.append(1 if 2 * ones > len(order) else 0)
    return preds


@pytest.mark.parametrize("k", [1, 4, 15])
def test_knn_matches_brute_force_for_any_cells(spark, k):
    train, test, cols, xt, yt, xq = _knn_fixture(spark)
    expected = _brute_knn(xt, yt, xq, k)
    for cell_rows in (10_000, 60, 7):
        model = KNNModel(train, cols, k, cell_rows=cell_rows)
        got = {r["row_id"]: r["prediction"] for r in model.transform(test).collect()}
        assert [got[1000 + i] for i in range(len(xq))] == expected


def test_error_curve_equals_single_k(spark):
    train, test, cols, xt, yt, xq = _knn_fixture(spark, seed=1)
    model = KNNModel(train, cols, 20)
    curve = {r["k"]: r["error"] for r in error_curve(model.neighbour_labels(test), [5, 10, 20]).collect()}
    for k in (5, 10, 20):
        preds = model.transform(test, k)
        err = preds.select(F.avg((F.col("prediction") != F.col("label")).cast("double"))).first()[0]
        assert curve[k] == pytest.approx(err)


def test_nearest_stems_brute_force(spark):
    stems = ["amazon", "amazom", "paypal", "bank", "b", "ab", "zz", "verylongcompanystem" * 4, "été"]
    tokens = ["amzon", "paypa1", "kitten", "m", "", "bnak", "verylongcompanystem" * 4 + "x", "ete", "zzz"]
    cands = spark.createDataFrame([(s, i + 1) for i, s in enumerate(stems)], "stem string, src_pos long")
    toks = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = {r["token"]: (r["edit_distance"], r["disguising_as"]) for r in nearest_stems(toks, cands).collect()}
    for t in tokens:
        best = min((_lev(t, s), i, s) for i, s in enumerate(stems))
        assert got[t] == (best[0], best[2]), t


def test_lookalike_equals_nearest_filtered(spark):
    base = data_dir("sf0.01")
    near = {r["risky_domain"]: r["edit_distance"] for r in lookalike.nearest_company_domain(spark, base).collect()}
    report = lookalike.lookalike_domains(spark, base).collect()
    assert report and all(near[r["risky_domain"]] == r["edit_distance"] <= 2 for r in report)
    within = {t for t, d in near.items() if d <= 2}
    assert {r["risky_domain"] for r in report} == within
    capped = {r["row_id"]: r["edit_distance"] for r in lookalike.lookalike_domains_capped(spark, base, 100).collect()}
    full = {r["row_id"]: r["edit_distance"] for r in report}
    assert all(capped[k] >= full[k] for k in capped if k in full)


def test_lookalike_pages_keep_one_row_per_page(spark):
    cands = distinct_candidates(spark.createDataFrame([("shop", 2), ("shop", 1), ("shap", 3)],
                                                      "stem string, src_pos long"))
    pages_df = spark.createDataFrame([(1, "shop"), (2, "shop"), (3, None), (4, "shqp")], "row_id long, token string")
    rows = sorted(lookalike_pages(pages_df, cands, 2).collect())
    assert [(r["row_id"], r["edit_distance"], r["disguising_as"]) for r in rows] == [
        (1, 0, "shop"), (2, 0, "shop"), (4, 1, "shop")]


def test_text_model_held_out_auc(spark):
    from urlsentry.operators.text_model import fit_text_model, score_text
    from urlsentry.sources.tables import read_table
    tl = read_table(spark, data_dir("sf0.1"), "text_labels")
    model = fit_text_model(tl.where(F.col("text_id") % 5 != 0))
    held = tl.where(F.col("text_id") % 5 == 0).dropDuplicates(["text_id"]).where(F.col("text").isNotNull())
    scored = score_text(model, held, "text", "p").withColumn("label", F.col("is_offensive"))
    assert roc_auc(scored, ["p"]).first()["auc"] >= 0.75


def test_feature_table_laws(spark):
    ctx = feature_context(spark, data_dir("sf0.01"))
    rows = ctx.train.collect()
    n_bad = sum(r["label"] for r in rows)
    assert len(rows) == 2 * n_bad
    for r in rows:
        for c in ("url_len_scaled", "js_len_scaled", "js_obf_len_scaled", "url_vect", "profanity_score_prob"):
            assert 0.0 <= r[c] <= 1.0
        for c in ("is_gov_tld", "who_is", "https", "label"):
            assert r[c] in (0, 1)
    # applying the stored fit to the training pages reproduces their rows
    from urlsentry.operators.pages import split_valid
    from urlsentry.sources.tables import read_pages
    valid, _ = split_valid(read_pages(spark, data_dir("sf0.01"), "train"))
    again = ctx.featurizer.transform(valid.join(ctx.train.select("row_id"), "row_id", "left_semi"))
    a = {r["row_id"]: tuple(r) for r in again.collect()}
    assert all(a[r["row_id"]] == tuple(r) for r in rows)


def test_model_store_roundtrip_law(spark):
    rows = models.model_store_roundtrip(spark, data_dir("sf0.01")).collect()
    assert rows and all(r["before"] == r["after"] for r in rows)
    per_model = {}
    for r in rows:
        per_model.setdefault(r["model"], set()).add(r["row_id"])
    assert len(per_model) == 8 and len({len(v) for v in per_model.values()}) == 1


@pytest.mark.parametrize("query", [models.decision_tree, models.random_forest, models.gaussian_nb])
def test_classifier_auc(spark, query):
    preds = query(spark, data_dir("sf0.1"))
    assert roc_auc(preds, ["prediction"]).first()["auc"] >= 0.7


def test_tree_nodes_laws(spark):
    nodes = {r["node_id"]: r for r in models.tree_nodes_of(spark, data_dir("sf0.01")).collect()}
    assert nodes[0]["parent_id"] is None and nodes[0]["depth"] == 0
    for n in nodes.values():
        assert n["depth"] <= 6
        kids = [c for c in nodes.values() if c["parent_id"] == n["node_id"]]
        if kids:
            assert sum(k["good"] for k in kids) == n["good"] and sum(k["bad"] for k in kids) == n["bad"]


def test_daily_counts_resume_without_double_counting(spark):
    from urlsentry.sources.tables import read_pages
    pages_df = read_pages(spark, data_dir("sf0.01"), "test")
    pdf = pages_df.toPandas().sort_values("fetched_at")
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    parts = np.array_split(pdf, 4)
    expected = pages_df.select("row_id", F.to_date("fetched_at").alias("day"), "label").distinct()
    exp = {(r["day"], r["label"]): 0 for r in expected.collect()}
    for r in expected.collect():
        exp[(r["day"], r["label"])] += 1

    # one file per delivery, so files reach the stream in crawl order, as a crawler writes them
    def drop(i):
        spark.createDataFrame(parts[i], schema=pages_df.schema).coalesce(1).write.parquet(
            os.path.join(src, f"part{i}"))

    # the source folder receives batches in crawl order; the job stops and resumes in between
    for i in range(2):
        drop(i)
    run_daily_counts(spark, f"file://{src}/*", f"file://{work}/out", f"file://{work}/ckpt", 1)
    for i in range(2, 4):
        drop(i)
    # a repeated delivery of an earlier batch must not count twice
    spark.createDataFrame(parts[1], schema=pages_df.schema).coalesce(1).write.parquet(
        os.path.join(src, "again"))
    out = run_daily_counts(spark, f"file://{src}/*", f"file://{work}/out", f"file://{work}/ckpt", 1)
    got = {(r["day"], r["label"]): r["pages"] for r in out.collect()}
    assert got == exp


def test_stream_scores_every_valid_page_once(spark):
    base = data_dir("sf0.01")
    out = streams.stream_score_pages(spark, base).collect()
    ids = [r["row_id"] for r in out]
    assert len(ids) == len(set(ids)) == features.preprocess_pages(spark, base).count()
    assert {r["vote"] for r in out} <= {0, 1}
