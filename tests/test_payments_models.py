"""Fraud encodings, folds and metrics against SQL; models against their invariants."""

import pytest

from tests.conftest import assert_same, duck, to_pandas
from tripwire.plans import payments_models as PM

SQL_CASES = [
    (PM.one_hot_encode, PM.ONE_HOT_ENCODE_SQL),
    (PM.label_encode, PM.LABEL_ENCODE_SQL),
    (PM.minmax_scale, PM.MINMAX_SCALE_SQL),
    (PM.stratified_folds, PM.STRATIFIED_FOLDS_SQL),
    (PM.binary_metrics, PM.BINARY_METRICS_SQL),
    (PM.roc_curve, PM.ROC_CURVE_SQL),
    (PM.roc_auc, PM.ROC_AUC_SQL),
    (PM.pr_curve, PM.PR_CURVE_SQL),
    (PM.average_precision, PM.AVERAGE_PRECISION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root, sql))


def test_holdout_is_repeatable_and_near_a_fifth(spark, root):
    a = to_pandas(PM.random_holdout_split(spark, root))
    b = to_pandas(PM.random_holdout_split(spark.newSession(), root))
    assert a.sort_values("txid").split.tolist() == b.sort_values("txid").split.tolist()
    n = len(a)
    assert abs((a.split == "test").sum() - 0.2 * n) <= 4 * (0.16 * n) ** 0.5


def test_knn_matches_brute_force(spark, small_root):
    import numpy as np
    feats = to_pandas(PM.knn_features(spark, small_root).select("txid", "fold", "label", "x"))
    got = to_pandas(PM.knn_classify_cv(spark, small_root)).set_index("txid")
    x = np.stack(feats.x.to_numpy())
    for i, row in feats.iterrows():
        other = feats[feats.fold != row.fold]
        d = np.sqrt(((np.stack(other.x.to_numpy()) - x[i]) ** 2).sum(axis=1))
        order = np.lexsort((other.txid.to_numpy(), d))[:5]
        want = other.label.to_numpy()[order].mean()
        assert abs(got.loc[row.txid, "score"] - want) < 1e-9


def test_smote_balances_with_segment_points(spark, small_root):
    out = to_pandas(PM.smote_oversample(spark, small_root))
    real = out[~out.synthetic]
    n0, n1 = (real.label == 0).sum(), (real.label == 1).sum()
    if 2 <= n1 < n0:
        assert (out.label == 1).sum() == n0
        assert out[out.synthetic].txid.isna().all()


def training_folds(feats):
    """Each fold's rows with the features and labels of all other folds."""
    import numpy as np
    for fold, test in feats.groupby("fold"):
        train = feats[feats.fold != fold]
        yield test, np.stack(test.x.to_numpy()), np.stack(train.x.to_numpy()), train.label.to_numpy()


def test_gaussian_classifiers_match_numpy_fitted_without_the_test_fold(spark, root):
    import numpy as np
    feats = to_pandas(PM.knn_features(spark, root).select("txid", "fold", "label", "x"))
    bayes, shared = (to_pandas(job(spark, root)).set_index("txid").score for job in (PM.gaussian_nb_cv, PM.lda_classify_cv))
    assert len(bayes) == len(shared) == len(feats)
    compared = 0
    for test, x, known, label in training_folds(feats):
        if not 2 <= label.sum() < len(label):
            continue
        parts = [known[label == c] for c in (0, 1)]
        floor = 1e-9 * max(p.var(axis=0).max() for p in parts)
        logs = [np.log(len(p) / len(known)) - 0.5 * (np.log(2 * np.pi * (p.var(axis=0) + floor))
                                                     + (x - p.mean(axis=0)) ** 2 / (p.var(axis=0) + floor)).sum(axis=1) for p in parts]
        want = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
        np.testing.assert_allclose(bayes[test.txid].to_numpy(), want, atol=1e-6)
        cov = sum((len(p) * np.cov(p.T, bias=True) for p in parts)) / (len(known) - 2)
        means = [p.mean(axis=0) for p in parts]
        logs = [np.log(len(p)) - 0.5 * np.einsum("ij,jk,ik->i", x - m, np.linalg.pinv(cov), x - m) for p, m in zip(parts, means)]
        np.testing.assert_allclose(shared[test.txid].to_numpy(), 1 / (1 + np.exp(logs[0] - logs[1])), atol=1e-6)
        compared += len(test)
    assert compared
