"""Nearest neighbours and synthetic minority rows, against brute force on points with many ties."""

import numpy as np
import pytest

from tripwire.operators import models, neighbours
from tripwire.operators.neighbours import knn


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    x = np.round(rng.random((1500, 3)), 1)
    x[:700] = 0.5  # one point holds almost half of all rows
    return x, np.where(np.arange(1500) < 900, 0, rng.integers(1, 4, 1500))


def brute(x, group, i, k):
    distance = np.sqrt(((x - x[i]) ** 2).sum(1))
    distance[group == group[i]] = np.inf
    return [int(j) for j in np.argsort(distance, kind="stable")[:k] if np.isfinite(distance[j])]


@pytest.mark.parametrize("by_row", [False, True])
def test_neighbours_of_other_groups(spark, points, by_row):
    x, group = points
    if by_row:
        group = np.arange(len(x))
    df = spark.createDataFrame([(i, int(g), v.tolist()) for i, (g, v) in enumerate(zip(group, x))] + [(9999, 7, [0.5, None, 0.5])],
                               "id long, g int, x array<double>")
    found = knn(df.withColumnRenamed("id", "q"), df, "q", "id", "x", 4, apart=("g", "g"), leaf_rows=40).collect()
    near = {}
    for r in sorted(found, key=lambda r: (r.q, r["rank"])):
        assert r.r_g != group[r.q]
        near.setdefault(r.q, []).append(r.id)
    assert near == {i: brute(x, group, i, 4) for i in range(len(x))}


def test_one_row_per_leaf_reaches_the_spark_driver(spark, points, monkeypatch):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points[0])], "id long, x array<double>")
    collected, to_pandas = [], type(df).toPandas

    def recorded(self):
        collected.append(to_pandas(self))
        return collected[-1]

    monkeypatch.setattr(type(df), "toPandas", recorded)
    knn(df.withColumnRenamed("id", "q"), df, "q", "id", "x", 4, apart=("q", "id"), leaf_rows=40)
    leaves = [c["leaf"] for c in collected if "leaf" in c]
    assert len(leaves) == 1 and leaves[0].is_unique


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(1, [0.0]), (2, [3.0])], "id long, x array<double>")
    assert [(r.q, r["rank"], r.id, r.distance) for r in knn(df.withColumnRenamed("id", "q"), df, "q", "id", "x", 5).orderBy("q", "rank").collect()] == [
        (1, 1, 1, 0.0), (1, 2, 2, 3.0), (2, 1, 2, 0.0), (2, 2, 1, 3.0)]
    assert knn(df.withColumnRenamed("id", "q"), df.limit(0), "q", "id", "x", 5).count() == 0


@pytest.mark.parametrize("first_id", [0, 2 ** 60])
def test_synthetic_rows_lie_between_minority_neighbours(spark, first_id):
    rng = np.random.default_rng(6)
    x = rng.random((400, 2))
    label = (np.arange(400) % 8 == 0).astype(int)
    df = spark.createDataFrame([(first_id + i, int(y), v.tolist()) for i, (y, v) in enumerate(zip(label, x))], "id long, y int, x array<double>")
    made = [np.array(r.features) for r in models.smote(df, "id", "x", "y").filter("synthetic").collect()]
    assert len(made) == 300
    minority = x[label == 1]
    group = np.arange(len(minority))
    ends = [(minority[i], minority[j]) for i in group for j in brute(minority, group, i, 5)]
    a, b = np.array([e[0] for e in ends]), np.array([e[1] for e in ends])
    for point in made:
        detour = np.linalg.norm(point - a, axis=1) + np.linalg.norm(point - b, axis=1) - np.linalg.norm(a - b, axis=1)
        assert detour.min() < 1e-9


@pytest.mark.parametrize("groups", [4, 4000])
def test_leaf_is_searched_by_near_cells_only(monkeypatch, groups):
    rng = np.random.default_rng(8)
    x = rng.random((4000, 2))
    group = np.arange(4000) % groups
    compared, distances = [], neighbours._Cells.distances

    def counted(self, *args):
        compared.append(distances(self, *args))
        return compared[-1]

    monkeypatch.setattr(neighbours._Cells, "distances", counted)
    query, _, member = neighbours._Cells(x, group).nearest(x, group, np.full(4000, np.inf), 5)
    assert sum(c.size for c in compared) < 4000 * 4000 / 20
    for i in range(0, 4000, 97):
        assert member[query == i].tolist() == brute(x, group, i, 5)


def test_tree_finds_every_box_within_a_bound():
    rng = np.random.default_rng(9)
    x = rng.random((3000, 3))
    tree = neighbours.Tree(x, 20)
    leaf = tree.leaf_of(x)
    low, high = (np.stack([side(x[leaf == i], axis=0) for i in range(tree.leaves)]) for side in (np.min, np.max))
    bound = rng.random(3000) / 5
    gap = np.maximum(np.maximum(low[None] - x[:, None], x[:, None] - high[None]), 0)
    expected = np.argwhere(np.sqrt((gap ** 2).sum(axis=2)) <= bound[:, None])
    assert sorted(zip(*tree.within(x, bound, *tree.boxes(low, high)))) == [tuple(e) for e in expected]
