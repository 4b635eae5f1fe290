"""Vector operators against all pairs."""

import numpy as np
import pytest

from urlsentry.llm.bit_sliced import top_inner_products
from urlsentry.llm.vector_graph import vector_duplicates


def made_up_vectors(spark):
    """Random vectors, groups of near copies, exact copies, and null, zero and non-finite ones."""
    random = np.random.default_rng(5)
    base = random.normal(size=(300, 16))
    base[100:160] = base[100] + 0.05 * random.normal(size=(60, 16))
    base[200:210] = base[200]
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    return base, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_top_products_match_brute_force(spark):
    base, vectors = made_up_vectors(spark)
    whole = np.vstack([np.floor(1024 * base), np.zeros((2, 16))]).astype(int)
    whole = whole[:302]
    ids = np.array([*range(300), 301])
    whole = np.vstack([whole[:300], np.zeros((1, 16), int)])
    want = []
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:10]
        want += [(q, rank, int(ids[i]), int(score[i])) for rank, i in enumerate(order, 1)]
    found = top_inner_products(vectors, vectors.where("vec_id % 20 = 0 AND vec_id < 300"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert top_inner_products(vectors, vectors.where("vec_id < 0")).count() == 0


def test_vector_groups_match_all_pairs(spark):
    base, vectors = made_up_vectors(spark)
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = np.arange(300)
    for _ in range(300):
        new = np.where(near, root, 999).min(1)
        if (new == root).all():
            break
        root = new
    want = [(i, int(near[i].sum()) - 1, int(root[i]), root[i] == i) for i in range(300)] + [(i, 0, i, True) for i in range(300, 304)]
    assert sorted(tuple(r) for r in vector_duplicates(vectors).collect()) == want
    assert vector_duplicates(vectors.where("vec_id < 0")).count() == 0


def test_groups_of_copies_are_linked_with_each_other(spark):
    random = np.random.default_rng(8)
    a, b = np.linalg.qr(random.normal(size=(16, 2)))[0].T
    b = 0.948 * a + (1 - 0.948 ** 2) ** 0.5 * b
    near = np.vstack([a + 0.001 * random.normal(size=(10, 16)), b + 0.001 * random.normal(size=(10, 16)), [a] * 10, [b] * 10])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(near)], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in vector_duplicates(vectors).collect()) == [(i, 39, 0, i == 0) for i in range(40)]


def test_too_few_links_are_an_error(spark):
    _, vectors = made_up_vectors(spark)
    with pytest.raises(RuntimeError, match="of the links"):
        vector_duplicates(vectors, passes=1, most_passes=1, recall=1.01)


def test_one_large_group_hides_no_separate_pairs(spark):
    """A cluster of hundreds beside many pairs just above the threshold, in a table many times the size of a run."""
    random = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    rest, first = unit(random.normal(size=(12_000, 32))), unit(random.normal(size=(1000, 32)))
    side = random.normal(size=first.shape)
    side = unit(side - (side * first).sum(1, keepdims=True) * first)
    second = 0.905 * first + (1 - 0.905 ** 2) ** 0.5 * side
    cluster = unit(rest[:1] + 0.01 * random.normal(size=(700, 32)))
    table = np.vstack([first, second, cluster, rest[1:]])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_duplicates(vectors).collect()}
    assert sum(found[1000 + i]["component_id"] == i for i in range(1000)) >= 980
    assert all(found[i]["n_links"] == 699 and found[i]["component_id"] == 2000 for i in range(2000, 2700))
