"""Trees that learn from counts of binned rows."""

import numpy as np

from tripwire.operators import models as M


def labelled(spark, copies: int, exceptions: int = 13):
    """Rows whose label follows a feature but for every few rows, each ``copies`` times, in two folds."""
    rows = [(i, i % 2, [float(i * 37 % 101), float(i * 11 % 7)], int((i * 37 % 101 > 50) != (i % exceptions == exceptions - 1))) for i in range(300)]
    return spark.createDataFrame(rows * copies, "id int, fold int, x array<double>, label int")


def test_training_rows_do_not_grow_with_copies_and_weigh_as_much(spark):
    cuts = {f: [np.array([20.5, 50.5]), np.array([3.5])] for f in (0, 1)}
    one, many = (M.training_bins(labelled(spark, n), "x", "label", cuts, "fold").collect() for n in (1, 40))
    assert len(many) == len(one) <= 2 * 2 * 6
    assert sum(r["_n"] for r in one) == 300 and sum(r["_n"] for r in many) == 40 * 300
    assert {(r["_held"], r["features"], r["_y"]): 40 * r["_n"] for r in one} == {(r["_held"], r["features"], r["_y"]): r["_n"] for r in many}


def test_boosted_scores_equal_those_of_a_fit_on_the_rows(spark):
    from pyspark.ml.functions import array_to_vector, vector_to_array
    df = labelled(spark, 2)
    make = lambda: M.gradient_boost(rounds=5)
    got = {r["id"]: r["score"] for r in M.mllib_fold_scores(df, "x", "fold", "label", (0, 1), make).collect()}
    rows = df.withColumn("features", array_to_vector("x"))
    for f in (0, 1):
        model = make().setLabelCol("label").fit(rows.filter(rows.fold != f))
        for r in model.transform(rows.filter(rows.fold == f)).select("id", vector_to_array("probability")[1].alias("p")).collect():
            assert abs(got[r["id"]] - r["p"]) < 1e-9


def test_forest_learns_from_every_copy(spark):
    scores = M.forest_vote_scores(labelled(spark, 30, exceptions=1000), "x", "fold", "label", (0, 1), (2, 5)).collect()
    assert len(scores) == 9000 and np.mean([(r["score_5"] > 0.5) == r["label"] for r in scores]) > 0.9
