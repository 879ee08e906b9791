"""Plant detectors: preparation against SQL, PCA and ARMA against their invariants."""

import numpy as np
import pytest

from tests.conftest import assert_same, data_dir, duck, to_pandas
from tripwire.operators import anomaly as A
from tripwire.plans import plant as P

SQL_CASES = [
    (P.plant_log_ingest, P.PLANT_LOG_INGEST_SQL),
    (P.split_at_first_attack, P.SPLIT_AT_FIRST_ATTACK_SQL),
    (P.drop_low_cardinality, P.DROP_LOW_CARDINALITY_SQL),
    (P.sensor_correlation_matrix, P.SENSOR_CORRELATION_MATRIX_SQL),
    (P.block_mean, P.BLOCK_MEAN_SQL),
    (P.zscore_normalize, P.ZSCORE_NORMALIZE_SQL),
    (P.split_summary, P.SPLIT_SUMMARY_SQL),
    (P.forecast_flags, P.FORECAST_FLAGS_SQL),
    (P.signal_vote, P.SIGNAL_VOTE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root, sql))


def test_kept_count_is_strict():
    # ratios .75 .125 .125 with target .875 need all three components
    cov = np.diag([0.75, 0.125, 0.125])
    assert A.pca_components(cov, 0.875)[2] == 3


def test_pca_residuals_match_numpy(spark):
    root = data_dir("sf0.1")
    res = to_pandas(P.pca_residual_scores(spark, root))
    assert (res.residual >= -1e-9).all() and len(res) > 0
    sub = to_pandas(P.pca_subspace(spark, root))
    for plant, g in sub.groupby("plant_id"):
        assert abs(g.variance_ratio.sum() - 1) < 1e-9
        kept = g[g.kept].component.max()
        assert g[g.component == kept].cumulative_ratio.iloc[0] > 0.99
    # the same from all training blocks in NumPy
    blocks = to_pandas(P._pca_inputs(spark, root))
    for plant, b in blocks.groupby("plant_id"):
        z, train = np.stack(b.z.to_numpy()), (b.split == "train").to_numpy()
        values, vectors = np.linalg.eigh(np.cov(z[train].T))
        ratios = np.sort(values)[::-1] / values.sum()
        mine = sub[sub.plant_id == plant].sort_values("component")
        assert np.allclose(mine.variance_ratio, ratios, atol=1e-9) and mine.kept.sum() == (np.cumsum(ratios) <= 0.99).sum() + 1
        rest = z @ vectors[:, np.argsort(values)[::-1][mine.kept.sum():]]
        want = dict(zip(zip(b.split, b.block), (rest ** 2).sum(axis=1)))
        for r in res[res.plant_id == plant].itertuples():
            assert abs(r.residual - want[r.split, r.block]) < 1e-6


def test_histogram_of_residuals_matches_numpy(spark):
    root = data_dir("sf0.1")
    bins = to_pandas(P.residual_histogram(spark, root))
    res = to_pandas(P.pca_anomaly_detection(spark, root))
    for plant, g in res.groupby("plant_id"):
        counts, edges = np.histogram(g.residual, bins="auto")
        mine = bins[bins.plant_id == plant].groupby("bin").agg(n=("n", "sum"), lower=("lower", "first"), upper=("upper", "first"))
        assert {b: n for b, n in enumerate(counts) if n} == mine.n.to_dict()
        assert np.allclose(mine.lower, edges[mine.index]) and np.allclose(mine.upper, edges[mine.index + 1])


def test_threshold_sweep_counts(spark):
    root = data_dir("sf0.1")
    res = to_pandas(P.pca_anomaly_detection(spark, root))
    sweep = to_pandas(P.threshold_sweep(spark, root))
    assert len(sweep) == 90
    for r in sweep.itertuples():
        assert (r.tp, r.fp) == tuple(int(((res.residual >= r.threshold) & (res.label == v)).sum()) for v in (1, 0))


def test_sample_is_exact_and_repeatable(spark, root):
    a = sorted(r.line_no for r in P.sample_rows(spark, root, n=500).collect())
    b = sorted(r.line_no for r in P.sample_rows(spark, root, n=500).collect())
    assert a == b and len(a) == len(set(a)) == 500


def test_arma_recovers_an_ar1_coefficient():
    rng = np.random.default_rng(3)
    y = np.zeros(600)
    for t in range(1, 600):
        y[t] = 0.7 * y[t - 1] + rng.normal()
    m = A.fit_arma(y + 10, max_p=2, max_q=0)
    assert m["p"] >= 1 and abs(m["phi"][0] - 0.7) < 0.1
    fc = A.forecast_arma(m, 50)
    assert abs(fc[-1] - m["mu"]) < 0.5


def test_forecasts_come_from_the_stored_models(spark, root):
    """Forecasts equal a plain recursion, and two runs of the whole job can be read in any order."""
    models = to_pandas(P._arma_models(spark, root)).set_index(["plant_id", "signal"])
    assert len(to_pandas(P.arma_fit(spark, root))) == len(models)
    forecasts = to_pandas(P.arma_forecast(spark, root))
    for key, g in forecasts.groupby(["plant_id", "signal"]):
        m = models.loc[key]
        z, e = list(np.array(m.recent) - m["mean"]), list(m.shocks)
        for _ in range(int(g.block.max() - g.block.min()) + 1):
            z.append(sum(a * z[-i] for i, a in enumerate(m.phi, 1)) + sum(b * e[-i] for i, b in enumerate(m.theta, 1)))
            e.append(0.0)
        want = np.array(z[len(m.recent):]) + m["mean"]
        assert np.allclose(g.forecast, want[(g.block - g.block.min()).to_numpy()])
    first, second = P.arma_anomaly_detection(spark, root), P.arma_anomaly_detection(spark, root)
    assert sorted(first.collect()) == sorted(second.collect())
    votes = to_pandas(first)
    fixed = to_pandas(P.signal_vote(spark, root))
    assert len(votes) == len(fixed) and (votes.ones + votes.zeros).sum() == (fixed.ones + fixed.zeros).sum()


def test_split_leaves_wide_rows_in_place(spark, small_root):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = P.split_rows(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
