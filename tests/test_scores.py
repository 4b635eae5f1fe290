"""Scores of features and pages against plain versions that look at every row."""

import math

import numpy as np
import pytest

from urlsentry.operators.calibration import calibrated_scores
from urlsentry.operators.neighbor_info import neighbour_info


def psi(n: int) -> float:
    return -0.5772156649015329 + math.fsum(1 / i for i in range(1, n))


def information_of_all_pairs(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    keep = np.isin(y, [c for c in (0, 1) if (y == c).sum() > 1])
    x, y = x[keep], y[keep]
    terms = []
    for i in range(len(x)):
        far = np.delete(np.abs(x - x[i]), i)
        own = far[np.delete(y, i) == y[i]]
        reach = np.sort(own)[min(k, len(own)) - 1] + 1e-9
        terms.append(psi((own <= reach).sum()) - psi(len(own) + 1) - psi((far <= reach).sum()))
    score = psi(len(x)) + np.mean(terms)
    return score if score >= 1e-9 else 0


def cells(spark, features: dict):
    rows = [(name, int(c), None if v is None else float(v)) for name, (x, y) in features.items() for v, c in zip(x, y)]
    return spark.createDataFrame(rows, "feature string, y int, x double")


@pytest.mark.parametrize("block", [4, 10_000])
def test_neighbour_information_equals_all_pairs(spark, block):
    random = np.random.default_rng(5)
    y = random.integers(0, 2, 150)
    features = {"spread": (random.normal(y, 1.0), y), "tied": (random.integers(0, 12, 150) + y, y), "flag": (y ^ (random.random(150) < 0.2), y),
                "near": (1 + random.integers(0, 9, 150) * 4e-10, y), "few": (np.array([0, 0.1, 0.5, 0.7]), np.array([0, 0, 0, 1])),
                "apart": (np.array([0, 0.1, 0.2, 0.3, 0.7, 0.8, 0.9, 1]), np.repeat([0, 1], 4))}
    found = {r["feature"]: r["score"] for r in neighbour_info(cells(spark, features), block=block).collect()}
    assert found == pytest.approx({f: information_of_all_pairs(*v) for f, v in features.items()}, abs=1e-9)
    assert found["apart"] == pytest.approx(0.759524, abs=1e-6)


def test_neighbour_information_of_odd_columns(spark):
    features = {"constant": ([2, 2, 2, 2], [0, 1, 0, 1]), "one page a class": ([1, 2], [0, 1]), "null": ([None, None], [0, 0])}
    found = {r["feature"]: r["score"] for r in neighbour_info(cells(spark, features)).collect()}
    assert found == {"constant": 0}
    assert neighbour_info(cells(spark, {})).count() == 0


def pooled(scores: np.ndarray, labels: np.ndarray) -> dict:
    """Means of neighbouring scores, joined while a mean is below the one before it."""
    pools = []
    for s in np.unique(scores):
        pools.append([labels[scores == s].sum(), (scores == s).sum(), [s]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            bad, n, own = pools.pop()
            pools[-1] = [pools[-1][0] + bad, pools[-1][1] + n, pools[-1][2] + own]
    return {s: bad / n for bad, n, own in pools for s in own}


def test_calibration_is_the_nearest_rising_function(spark):
    random = np.random.default_rng(8)
    scores = {"fine": random.random(600).round(3), "coarse": random.integers(0, 6, 600) / 5}
    labels = (random.random(600) < scores["fine"] ** 2).astype(int)
    rows = [(float(a), float(b), int(y)) for a, b, y in zip(*scores.values(), labels)]
    table = spark.createDataFrame(rows, "fine double, coarse double, label int")
    found = calibrated_scores(table.repartition(5), list(scores)).collect()
    for model, x in scores.items():
        own = {r["score"]: r["probability"] for r in found if r["model"] == model}
        assert own == pytest.approx(pooled(x, labels), abs=1e-12)
        assert sum(r["pages"] * r["probability"] for r in found if r["model"] == model) == pytest.approx(labels.sum())
    assert calibrated_scores(table.limit(0), list(scores)).count() == 0


def test_calibrated_scores_hold_on_unseen_pages(spark):
    """Scores that overstate the risk are off by over 0.1 on average; calibrated on four fifths, the rest is met closely."""
    random = np.random.default_rng(9)
    chance = random.random(20_000).round(2)
    labels, seen = random.random(20_000) < chance ** 2, np.arange(20_000) % 5 > 0
    rows = [(float(s), int(y)) for s, y in zip(chance[seen], labels[seen])]
    fit = {r["score"]: r["probability"] for r in calibrated_scores(spark.createDataFrame(rows, "s double, label int"), ["s"]).collect()}
    held, truth = chance[~seen], labels[~seen]
    error = lambda p: np.mean([abs(p[b].mean() - truth[b].mean()) for b in np.array_split(np.argsort(held), 10)])
    assert error(held) > 0.1
    assert error(np.array([fit[s] for s in held])) < 0.03


def test_calibration_of_four_scores(spark):
    table = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (None, 1)], "s double, label int")
    rows = sorted((r["score"], r["probability"]) for r in calibrated_scores(table, ["s"]).collect())
    assert rows == [(0.1, 0.0), (0.2, 0.5), (0.3, 0.5), (0.4, 1.0)]
