"""Botnet jobs: exact ones against SQL, learned ones against their invariants."""

import pytest

from tests.conftest import assert_same, duck, to_pandas
from tripwire.operators.kernel_svm import dual_weights, gaussian, kernel_svm_margins
from tripwire.plans import botnet as B

SQL_CASES = [
    (B.netflow_ingest, B.NETFLOW_INGEST_SQL),
    (B.nested_counts, B.NESTED_COUNTS_SQL),
    (B.minds_features, B.MINDS_FEATURES_SQL),
    (B.host_label_rollup, B.HOST_LABEL_ROLLUP_SQL),
    (B.percentile_bin, B.PERCENTILE_BIN_SQL),
    (B.flow_code, B.FLOW_CODE_SQL),
    (B.host_sequences, B.HOST_SEQUENCES_SQL),
    (B.sliding_ngrams, B.SLIDING_NGRAMS_SQL),
    (B.ngram_profile, B.NGRAM_PROFILE_SQL),
    (B.ngram_score, B.NGRAM_SCORE_SQL),
    (B.fingerprint_eval, B.FINGERPRINT_EVAL_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root, sql))


def test_kmeans_is_a_fixed_point(spark, small_root):
    import numpy as np
    pts = to_pandas(B.cluster_points(spark, small_root).select("flow_id", "x"))
    got = to_pandas(B.kmeans_discretize(spark, small_root)).merge(pts, on="flow_id")
    cents = {r.cluster: np.array(r.centroid) for r in got.drop_duplicates("cluster").itertuples()}
    assert sorted(cents) == list(range(len(cents))) and len(cents) <= 6
    ordered = [tuple(cents[c]) for c in sorted(cents)]
    assert ordered == sorted(ordered)
    for c, g in got.groupby("cluster"):
        assert np.allclose(np.mean(np.stack(g.x.to_numpy()), axis=0), cents[c])
    for r in got.itertuples():
        d = {c: float(np.sum((np.array(r.x) - v) ** 2)) for c, v in cents.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6


def test_elbow_curve_is_of_fixed_points(spark, small_root):
    import numpy as np
    from tripwire.operators import clustering as KM
    pts = B.cluster_points(spark, small_root)
    x = np.stack(to_pandas(pts).x.to_numpy())
    fits = KM.kmeans(pts, [], "x", range(2, 20))
    curve = {r.k: r.wssse for r in B.elbow_curve(spark, small_root).collect()}
    assert sorted(curve) == list(range(2, 20)) and curve[19] < curve[2]
    for (_, k), fit in fits.items():
        d = KM.squared_distances(x, fit.centroids)
        at = d.argmin(axis=1)
        assert sorted(set(at)) == list(range(k))
        assert np.allclose([x[at == c].mean(axis=0) for c in range(k)], fit.centroids)
        assert np.isclose(d.min(axis=1).sum(), curve[k])


def test_clusters_of_few_points_and_of_groups(spark):
    from tripwire.operators import clustering as KM
    df = spark.createDataFrame([("a", [1.0]), ("a", [1.0]), ("a", [3.0]), ("b", [5.0]), ("b", [None])] + [("c", [float(i % 50)]) for i in range(500)],
                               "g string, x array<double>")
    found = {g: [round(c[0], 6) for c in cl.values()] for g, cl in KM.renumber(KM.kmeans(df, ["g"], "x", [3])).items()}
    assert found['{"g":"a"}'] == [1, 3] and found['{"g":"b"}'] == [5] and len(found['{"g":"c"}']) == 3
    assert KM.kmeans(df.limit(0), ["g"], "x", [3]) == {}


def test_clusters_settle_in_few_passes_and_where_single_steps_lead(spark, monkeypatch):
    import numpy as np
    from tripwire.operators import clustering as KM
    x = np.random.default_rng(4).exponential(size=(6000, 2)) ** 2
    df = spark.createDataFrame([(v.tolist(),) for v in x], "x array<double>").repartition(3)
    monkeypatch.setattr(KM, "BORDER_POINTS", 1500)
    passes, starts, one_pass, started = [], {}, KM._pass, KM._started
    monkeypatch.setattr(KM, "_started", lambda x, n, k: starts.setdefault(k, started(x, n, k)))
    monkeypatch.setattr(KM, "_pass", lambda pts, fits: passes.append(len(fits)) or one_pass(pts, fits))
    fits, steps = KM.kmeans(df, [], "x", [3, 8]), 0
    for k, start in starts.items():
        now, at, own_steps = start, np.full(len(x), -1), 0
        while (at != (nearest := KM.squared_distances(x, now).argmin(axis=1))).any():
            at, own_steps = nearest, own_steps + 1
            now = np.array([x[at == c].mean(axis=0) for c in range(k)])
        steps = max(steps, own_steps)
        assert np.allclose(fits["", k].centroids, now)
        assert np.isclose(fits["", k].within, KM.squared_distances(x, now).min(axis=1).sum())
    assert len(passes) < steps / 2


def test_nearest_centroid_is_nearest(spark, root):
    import numpy as np
    got = to_pandas(B.nearest_centroid(spark, root)).merge(to_pandas(B.cluster_points(spark, root).select("flow_id", "x")), on="flow_id")
    assert len(got)
    for _, g in got.groupby("scenario"):
        cents = np.array([g[g.cluster == c].centroid.iloc[0] for c in sorted(set(g.cluster))])
        d = np.sqrt(((np.stack(g.x.to_numpy())[:, None] - cents[None]) ** 2).sum(axis=2))
        assert np.allclose(d.min(axis=1), g.distance)


def test_fingerprints_of_clusters(spark, root):
    by_cluster = to_pandas(B.botnet_fingerprinting(spark, root))
    assert len(by_cluster)
    assert (by_cluster.tp + by_cluster.fn == by_cluster.n_true).all()
    assert (by_cluster.tp + by_cluster.fp + by_cluster.fn + by_cluster.tn == by_cluster.n_pairs).all()


def test_svm_predictions_cover_every_flow(spark, small_root):
    pred = to_pandas(B.kernel_svm_cv(spark, small_root))
    flows = duck(small_root, B.MINDS_FEATURES_SQL)
    assert sorted(pred.flow_id) == sorted(flows.flow_id)
    assert set(pred.prediction) <= {0, 1} and set(pred.fold) <= {0, 1, 2}


@pytest.mark.parametrize("vectors", [100, 400, 8000, 50_000])
def test_svm_finds_bots_at_every_size(spark, vectors):
    rows = [(1, fold, int(i % 5 < 2), 10 * i, i % 7) for i in range(vectors) for fold in (0, 1)]
    df = spark.createDataFrame(rows, "g int, fold int, label int, a long, b long").coalesce(1)
    pred = to_pandas(kernel_svm_margins(df, "g", "fold", "label", ["a", "b"], 2, 0.25))
    assert len(pred) == len(rows)
    assert (pred.margin[pred.label == 1] > 0).mean() > 0.95
    assert (pred.margin[pred.label == 0] > 0).mean() < 0.05


def test_svm_meets_the_optimality_conditions(spark, monkeypatch):
    """Leaves of 60 vectors in two groups give the margins of one fit over all vectors."""
    import numpy as np
    from tripwire.operators import kernel_svm
    monkeypatch.setattr(kernel_svm, "LEAF_VECTORS", 60)
    rng = np.random.default_rng(6)
    points = rng.integers(0, 30, (900, 2))
    rows = [(g, i % 2, int((a // 8 + b // 8 + g) % 2), int(a), int(b), None if i == 5 else 1) for g in (1, 2) for i, (a, b) in enumerate(points)]
    df = spark.createDataFrame(rows, "g int, fold int, label int, a int, b int, c int")
    pred = to_pandas(kernel_svm_margins(df, "g", "fold", "label", ["a", "b", "c"], 2, 0.25))
    assert pred.margin.isna().sum() == 2
    pred = pred.dropna()
    for g in (1, 2):
        for fold in (0, 1):
            train, test = (pred[(pred.g == g) & (pred.fold == f)] for f in (1 - fold, fold))
            x, y = train[["a", "b"]].to_numpy(float), train.label.to_numpy() * 2.0 - 1
            kernel = gaussian(x, x, 0.25)
            low, high = -1.0, 1.0
            while high - low > 1e-4:
                offset = (low + high) / 2
                weights, _ = dual_weights(kernel, y[:, None], np.ones((len(y), 1)), np.full((len(y), 1), offset), np.zeros((len(y), 1)))
                low, high = (offset, high) if (weights[:, 0] * y).sum() >= 0 else (low, offset)
            want = gaussian(test[["a", "b"]].to_numpy(float), x, 0.25) @ (weights[:, 0] * y) + offset
            assert np.abs(want - test.margin).max() < 0.1 and np.abs(want - test.margin).mean() < 0.02


def test_svm_with_one_class_or_no_training_rows(spark):
    df = spark.createDataFrame([("a", 0, 1, 5), ("a", 1, 1, 5), ("b", 0, 0, 1), ("b", 1, 0, 9), ("c", 0, 1, 2)], "g string, fold int, label int, a int")
    found = {(r.g, r.fold): r.margin for r in kernel_svm_margins(df, "g", "fold", "label", ["a"], 2, 0.25).collect()}
    assert found == {("a", 0): 1, ("a", 1): 1, ("b", 0): -1, ("b", 1): -1, ("c", 0): -1}
    assert kernel_svm_margins(df.limit(0), "g", "fold", "label", ["a"], 2, 0.25).collect() == []


def test_roc_of_the_svm(spark, root):
    flows = to_pandas(B.kernel_svm_cv(spark, root))
    points = to_pandas(B.flow_level_roc(spark, root))
    for scenario, p in points.groupby("scenario"):
        mine = flows[flows.scenario == scenario]
        last = p.sort_values("threshold").iloc[0]
        assert (last.tp, last.fp) == (last.n_pos, last.n_neg) == ((mine.label == 1).sum(), (mine.label == 0).sum())
        curve = p.sort_values("threshold", ascending=False)
        rise, width = curve.tpr.shift(fill_value=0), curve.fpr.diff().fillna(curve.fpr)
        assert p.threshold.is_unique and abs(last.auc - (width * (rise + curve.tpr) / 2).sum()) < 1e-9
        flagged = p[p.threshold > 0].sort_values("threshold").iloc[0]
        assert flagged.tp + flagged.fp == mine.prediction.sum()


def test_classification_report_is_of_its_own_run(spark, root, small_root):
    first, second = B.botnet_classification_report(spark, root), B.botnet_classification_report(spark, small_root)
    for report, data in ((second, small_root), (first, root)):
        flows = to_pandas(B.kernel_svm_cv(spark, data)).groupby("scenario").label.agg(["size", "sum"])
        rows = to_pandas(report)
        assert sorted(rows.level) == sorted(["flow", "host"] * len(flows))
        for r in rows.itertuples():
            assert r.n == flows["size"][r.scenario] == r.tp + r.fp + r.fn + r.tn
            assert r.level == "host" or r.tp + r.fn == flows["sum"][r.scenario]
