"""Vectors of dummies and numbers: sums and projections against NumPy."""

import numpy as np

from tests.conftest import data_dir, to_pandas
from tripwire.operators import dummies as D
from tripwire.plans import payments_models as PM


def test_sums_and_coordinates_match_numpy(spark):
    rows = [(i, i % 2, f"c{i % 90}" if i % 7 else None, i % 3, float(i * i % 101)) for i in range(400)]
    df, names = D.with_dummies(spark.createDataFrame(rows, "id int, label int, a string, b int, v double"), ["a", "b"], ["v"])
    x = np.array([[float(n == f"a_{a}" or n == f"b_{b}") for n in names[:-1]] + [v] for _, _, a, b, v in rows])
    label = np.array([r[1] for r in rows])
    for (key,), (known, sums, products) in D.vector_moments(df, ["label"], len(names)).items():
        part = x[label == key]
        assert (known == len(part)).all()
        np.testing.assert_allclose(sums, part.sum(axis=0))
        np.testing.assert_allclose(products, part.T @ part)
    axes = np.random.default_rng(1).normal(size=(len(names), 3))
    got = {r["id"]: r["z"] for r in D.project(df, axes, "z", x.mean(axis=0)).collect()}
    np.testing.assert_allclose([got[i] for i in range(400)], (x - x.mean(axis=0)) @ axes, atol=1e-9)


def test_projected_payments_keep_a_plan_of_fixed_size(spark):
    scores = PM.pca_project_payments(spark, data_dir("sf0.001"))
    assert len(scores._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    assert {len(s) for s in to_pandas(scores).scores} == {100}
