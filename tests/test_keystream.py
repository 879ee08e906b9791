"""Key-stream jobs: exact ones against SQL, sketches against brute force and their bounds."""

import math

import pytest

from tests.conftest import assert_same, duck, to_pandas
from tests.test_murmur import plain_murmur3
from tripwire.operators import sketches as K
from tripwire.plans import keystream as KS

SQL_CASES = [
    (KS.honeypot_ingest, KS.HONEYPOT_INGEST_SQL),
    (KS.top_k_sources, KS.TOP_K_SOURCES_SQL),
    (KS.distinct_sources, KS.DISTINCT_SOURCES_SQL),
    (KS.temporal_split, KS.TEMPORAL_SPLIT_SQL),
    (KS.key_overlap, KS.KEY_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root, sql))


def _true_counts(small_root):
    keys = duck(small_root, KS.HONEYPOT_INGEST_SQL)["key"].tolist()
    counts = {}
    for k in keys:
        counts[k] = counts.get(k, 0) + 1
    return keys, counts


def test_sizes_follow_the_rounding_rules():
    assert K.bloom_size(1000, 1e-6) == (28755, 20)
    assert K.countmin_size(0.01, 0.01) == (272, 5)


def test_bloom_build_matches_brute_force(spark, small_root):
    split = duck(small_root, KS.TEMPORAL_SPLIT_SQL)
    train = sorted(set(split[split.split == "train"].key))
    m, k = K.bloom_size(len(train), 1e-6)
    want = {plain_murmur3(x.encode(), i) % m for x in train for i in range(k)}
    got = to_pandas(KS.bloom_build(spark, small_root))
    assert set(got.bit) == want
    assert set(got.m) == {m} and set(got.k) == {k}


def test_bloom_overlap_has_no_false_negatives(spark, small_root):
    r = to_pandas(KS.bloom_overlap_report(spark, small_root)).iloc[0]
    exact = len(duck(small_root, KS.KEY_OVERLAP_SQL))
    assert r.n_overlap == exact and r.n_reported >= exact
    assert r.n_false_positive == r.n_reported - r.n_overlap


def test_countmin_matches_brute_force(spark, small_root):
    _, counts = _true_counts(small_root)
    cells = to_pandas(KS.countmin_build(spark, small_root))
    one = cells[(cells.eps == 0.01) & (cells.delta == 0.01)]
    w, d = 272, 5
    want = {}
    for key, n in counts.items():
        for i in range(d):
            c = plain_murmur3(key.encode(), i) % w
            want[(i, c)] = want.get((i, c), 0) + n
    assert {(r.row, r.col): r.n for r in one.itertuples()} == want
    total = sum(counts.values())
    for (_, _, row), g in cells.groupby(["eps", "delta", "row"]):
        assert g.n.sum() == total


def test_countmin_never_undercounts(spark, small_root):
    est = to_pandas(KS.countmin_estimate(spark, small_root))
    assert (est.estimate >= est.n_true).all()


def test_misra_gries_bounds(spark, small_root):
    _, counts = _true_counts(small_root)
    n = sum(counts.values())
    summ = to_pandas(KS.misra_gries_summary(spark, small_root))
    for c in KS.MG_COUNTERS:
        got = summ[summ.counters == c]
        assert len(got) <= c
        slack = n / (c + 1)
        for r in got.itertuples():
            assert counts[r.key] - slack <= r.estimate <= counts[r.key]
        reported = set(got.key)
        assert all(key in reported for key, v in counts.items() if v > slack)


def test_misra_gries_reduction_on_the_worked_example(spark):
    # the example stream: g g b g b y bl b g b g b
    stream = "g g b g b y bl b g b g b".split()
    df = spark.createDataFrame([(k,) for k in stream], "key string").groupBy("key").count()
    for c in (1, 2, 3, 4, 6):
        got = {r.key: r.estimate for r in K.reduce_summary(df, "key", "count", c).collect()}
        true = {k: stream.count(k) for k in set(stream)}
        assert len(got) <= c
        for key, est in got.items():
            assert true[key] - len(stream) / (c + 1) <= est <= true[key]
    assert sequential_misra_gries(stream, 2) == {"g": 3, "b": 3}
    assert sequential_misra_gries(stream, 4) == {"g": 5, "b": 5, "y": 1, "bl": 1}


def test_approx_distinct_within_error(spark, root):
    got = to_pandas(KS.approx_distinct_sources(spark, root))
    exact = duck(root, f"""WITH {KS._KEYS_SQL}
        SELECT CAST(seen_at AT TIME ZONE 'UTC' AS DATE) AS seen_date, count(*) AS n_hits,
        count(DISTINCT key) AS d FROM kept GROUP BY 1""")
    exact["seen_date"] = exact.seen_date.astype(str)
    got["seen_date"] = got.seen_date.astype(str)
    both = exact.merge(got, on="seen_date")
    assert len(both) == len(exact) == len(got)
    assert (both.n_hits_x == both.n_hits_y).all()
    for r in both.itertuples():
        tol = 0.05 * r.d if r.d >= 1000 else 10
        assert abs(r.approx_distinct - r.d) <= tol


def test_bloom_fpr_theory(spark, small_root):
    out = to_pandas(KS.bloom_fpr_report(spark, small_root))
    assert list(sorted(out.m)) == list(KS.BLOOM_SIZES)
    for r in out.itertuples():
        assert math.isclose(r.theoretical_fpr, K.bloom_theoretical_fpr(r.m, r.k, r.n))
        assert r.fp + r.tn >= 0


def sequential_misra_gries(keys, counters: int) -> dict:
    """The one-pass rule on a Python iterable, for small inputs and checks."""
    held: dict = {}
    for x in keys:
        if x in held:
            held[x] += 1
        elif len(held) < counters:
            held[x] = 1
        else:
            for y in list(held):
                held[y] -= 1
                if held[y] == 0:
                    del held[y]
    return held


def test_countmin_errors_equal_those_of_each_sketch_alone(spark, small_root):
    counts = KS.key_counts(spark, small_root)
    true = to_pandas(counts).sort_values(["n", "key"], ascending=[False, True]).head(KS.TOP_K)
    got = to_pandas(KS.countmin_error_report(spark, small_root)).set_index(["w", "d"])
    assert len(got) == len(KS._countmin_settings())
    for s in KS._countmin_settings()[::4]:
        cells = K.countmin_cells(counts, "key", "n", [s])
        top = to_pandas(K.countmin_lookup(counts, "key", cells, s["w"], s["d"])).sort_values(
            ["estimate", "key"], ascending=[False, True]).head(KS.TOP_K)
        row = got.loc[(s["w"], s["d"])]
        assert row.abs_error == abs(top.estimate.to_numpy() - true.n.to_numpy()).sum()
        assert row.keys_matched == (top.key.to_numpy() == true.key.to_numpy()).sum()
