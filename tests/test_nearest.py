"""Nearest strings and nearest rows against comparing everything with everything."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from urlsentry.operators import edit_search
from urlsentry.operators.features import FEATURE_SETS
from urlsentry.operators.knn import KNNModel
from urlsentry.operators.lookalike import nearest_stems, within_threshold
from urlsentry.operators.models import Ensemble, FittedModel


def made_up_strings(seed, n, letters, most):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(0, most))) for _ in range(n)]


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnop-", "aAéß\U0001F600K"])
def test_nearest_string_at_any_distance(spark, monkeypatch, letters):
    # small blocks, so that tokens and candidates meet in many of them; long strings among short ones
    monkeypatch.setattr(edit_search, "TOKENS_A_BLOCK", 20)
    monkeypatch.setattr(edit_search, "CANDIDATES_A_BLOCK", 60)
    tokens = spark.createDataFrame([(t,) for t in {*made_up_strings(1, 60, letters, 25), letters * 50}], "token string")
    stems = {s: i for i, s in enumerate([*made_up_strings(2, 200, letters, 12), letters * 40])}
    cands = spark.createDataFrame(list(stems.items()), "stem string, src_pos long")
    pairs = tokens.crossJoin(cands).withColumn("d", F.levenshtein("token", "stem"))
    want = {r["token"]: tuple(r["best"]) for r in pairs.groupBy("token").agg(F.min(F.struct("d", "src_pos", "stem")).alias("best")).collect()}
    got = {r["token"]: (r["edit_distance"], r["src_pos"], r["disguising_as"]) for r in nearest_stems(tokens, cands).collect()}
    assert got == want
    assert nearest_stems(tokens, cands.limit(0)).collect() == nearest_stems(tokens.limit(0), cands).collect() == []


def test_few_candidates_are_compared(spark):
    tokens = spark.createDataFrame([(t,) for t in set(made_up_strings(3, 200, "abcdefghijklmnopqrstuvwxyz-", 20))], "token string")
    cands = spark.createDataFrame([(s, i) for i, s in enumerate(set(made_up_strings(4, 5000, "abcdefghijklmnopqrstuvwxyz", 12)))], "stem string, src_pos long")
    found = edit_search.nearest_by_blocks(tokens, cands)
    assert found.agg(F.sum("compared")).first()[0] < 0.1 * tokens.count() * cands.count()


def test_cells_of_flags_that_hold_no_neighbour_are_skipped(spark):
    """Rows with two 0/1 features: all neighbours share both flags, so other cells are never searched."""
    train = spark.range(4000).selectExpr("id AS row_id", "CAST(id % 2 AS double) AS a", "CAST(id DIV 2 % 2 AS double) AS b",
                                         "rand(1) AS c", "CAST(id % 3 = 0 AS int) AS label")
    train = spark.createDataFrame(train.toPandas())
    queries = train.where("row_id % 40 < 4")
    model = KNNModel(train, ["a", "b", "c"], 5, cell_rows=1000)
    assert model.neighbour_labels(queries).count() == 400
    near = queries.select("row_id", "label", F.array("a", "b", "c").alias("x"), F.lit(0.5).alias("reach"))
    assert len(model._cells.numbers) == 4
    assert model._cells.to_search(near, 5, True).count() == 400
    assert model._cells.to_search(near, 5, False).count() == 0


def test_neighbours_without_training_rows_or_with_equal_ones(spark):
    rows = spark.createDataFrame([(i, 1.0, 0.0, int(i < 3)) for i in range(50)], "row_id long, a double, b double, label int")
    few = {r["row_id"]: r["prediction"] for r in KNNModel(rows.limit(0), ["a", "b"], 3).transform(rows).collect()}
    assert few == {i: 0 for i in range(50)}
    same = {r["row_id"]: r["neighbour_labels"] for r in KNNModel(rows, ["a", "b"], 4, cell_rows=10).neighbour_labels(rows).collect()}
    assert same == {i: [1, 1, 1, 0] for i in range(50)}
    assert KNNModel(rows, ["a", "b"], 4).transform(rows.limit(0)).collect() == []


def test_signatures_are_never_broadcast(spark, tmp_path, capsys):
    """A small table has many signatures, so its size on disk says nothing about theirs."""
    spark.createDataFrame([(t,) for t in set(made_up_strings(5, 50, "abcdef", 12))], "token string").write.parquet(f"{tmp_path}/tokens")
    spark.createDataFrame([(s, i) for i, s in enumerate(set(made_up_strings(6, 50, "abcdef", 12)))], "stem string, src_pos long").write.parquet(f"{tmp_path}/stems")
    within_threshold(spark.read.parquet(f"{tmp_path}/tokens"), spark.read.parquet(f"{tmp_path}/stems")).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [_sig" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_strings_around_the_longest_with_signatures(spark):
    tokens = spark.createDataFrame([("a" * n + "b",) for n in range(3, 12)], "token string")
    cands = spark.createDataFrame([("a" * n, n) for n in range(1, 13, 3)], "stem string, src_pos long")
    pairs = tokens.crossJoin(cands).withColumn("d", F.levenshtein("token", "stem")).where("d <= 2")
    want = {r["token"]: tuple(r["best"]) for r in pairs.groupBy("token").agg(F.min(F.struct("d", "src_pos")).alias("best")).collect()}
    assert {r["token"]: (r["edit_distance"], r["src_pos"]) for r in within_threshold(tokens, cands, long_length=6).collect()} == want


def test_only_the_reach_of_a_row_is_kept_between_searches(spark):
    """With several cells, the first search hands on one distance for each row, within which the true neighbours lie."""
    rows = spark.createDataFrame(spark.range(900).selectExpr("id AS row_id", "rand(3) AS a", "rand(4) AS b", "CAST(rand(5) < 0.5 AS int) AS label").toPandas())
    model, found = KNNModel(rows, ["a", "b"], 7, cell_rows=100), {}
    pairs = rows.alias("q").crossJoin(rows.alias("t")).selectExpr("q.row_id", "struct(pow(q.a - t.a, 2) + pow(q.b - t.b, 2) AS d, t.row_id, t.label) AS near")
    for r in pairs.groupBy("row_id").agg(F.slice(F.array_sort(F.collect_list("near")), 1, 7).alias("near")).collect():
        found[r["row_id"]] = r["near"]
    assert {r["row_id"]: r["neighbour_labels"] for r in model.neighbour_labels(rows).collect()} == {i: [n["label"] for n in near] for i, near in found.items()}
    assert model._cells.blocks.sum() > 1
    train = rows.selectExpr("row_id AS key", "label AS tlabel", "array(a, b) AS x")
    reaches = model._reaches(train, rows.selectExpr("row_id", "label", "array(a, b) AS x", "double('inf') AS reach"), 7, 1)
    assert reaches.columns == ["row_id", "label", "x", "reach"]
    assert all(r["reach"] >= found[r["row_id"]][-1]["d"] - 1e-12 for r in reaches.collect())


def test_distances_are_filled_in_a_small_table():
    """However many pairs a block compares, and strings beyond the narrow numbers still get their distance."""
    a, b = (edit_search.Strings(made_up_strings(seed, 200, "abcdef", 15)) for seed in (7, 8))
    i, j = (x.ravel() for x in np.indices((200, 200)))
    tracemalloc.start()
    edit_search.distances(a, b, i, j)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000
    a, b = edit_search.Strings(["a" * 17_000]), edit_search.Strings(["ba"])
    assert edit_search.distances(a, b, np.array([0]), np.array([0]))[0] == 16_999
    assert edit_search.least_distances(a, b)[0, 0] <= 16_999


def test_training_rows_are_repeated_for_the_queries_of_their_block_only(spark):
    rows = spark.createDataFrame(spark.range(900).selectExpr("id AS row_id", "rand(3) AS a", "rand(4) AS b", "CAST(id % 2 AS int) AS label").toPandas())
    model = KNNModel(rows, ["a", "b"], 7, cell_rows=100)
    model.neighbour_labels(rows)
    train, queries = rows.selectExpr("row_id AS key", "label AS tlabel", "array(a, b) AS x"), rows.selectExpr("row_id", "label", "array(a, b) AS x", "double('inf') AS reach")
    met = model._meet(train, model._cells.to_search(queries, 7, True), 100, lambda asked, block: pa.table({"asked": [len(asked)], "block": [len(block)]}), "asked long, block long")
    asked, block = met.agg(F.sum("asked"), F.sum("block")).first()
    assert asked == 900 and block <= 2 * 900


def test_each_search_of_an_ensemble_runs_once(spark):
    """A second neighbour search doesn't repeat the predictions made before it."""
    rows = spark.createDataFrame(spark.range(300).selectExpr("id AS row_id", *(f"rand({i}) AS {c}" for i, c in enumerate(FEATURE_SETS["MANUAL3"])),
                                                             "CAST(id % 2 AS int) AS label").toPandas())
    seen = spark.sparkContext.accumulator(0)

    class Counted:
        def transform(self, df):
            def run(batches):
                for batch in batches:
                    seen.add(batch.num_rows)
                    yield batch.append_column("prediction", pa.array([1] * batch.num_rows, pa.int32()))
            return df.select("row_id").mapInArrow(run, "row_id long, prediction int")

    near = KNNModel(rows, FEATURE_SETS["MANUAL3"], 3, cell_rows=50)
    ensemble = Ensemble({"first": FittedModel("first", "knn", "MANUAL3", {}, Counted()), "second": FittedModel("second", "knn", "MANUAL3", {}, near)})
    scored = ensemble.predict_all(rows)
    assert scored.columns == [*rows.columns, "first", "second"]
    assert len(scored.collect()) == seen.value == 300
