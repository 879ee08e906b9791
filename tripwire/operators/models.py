"""Fraud classifiers fitted per cross-validation fold.

Closed-form models (shared-covariance Gaussian, Gaussian naive Bayes, Fisher
projection) are fitted from moment sums aggregated per (fold, label) in one
pass; each fold's training statistics are the totals minus that fold's own, so
the ten models cost one scan.  Tree models are MLlib estimators, one fit per
fold, on counts of equally binned rows.  SMOTE draws synthetic minority rows from a distributed range, keyed by
a seeded hash, so it is repeatable and needs no driver-side loop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.anomaly import pairwise_moments
from tripwire.operators.neighbours import knn
from tripwire.operators.ordering import integral_bucket, positions
from tripwire.session import cut_lineage, run_concurrently

TINY = 1e-9
BINS = 32  # of each feature, in trees
BINS_PER_TASK = 1 << 16  # training rows of a tree's task: a fit runs thousands of short jobs
CUT_ROWS = 100_000  # rows that the bins' cuts are taken from; the trees learn from all rows


def _wide(df: DataFrame, x: str, d: int, keep: Sequence[str]) -> DataFrame:
    return df.select(*keep, *[F.col(x)[i].alias(f"f{i}") for i in range(d)])


def class_moments(df: DataFrame, x: str, fold: str, label: str) -> dict:
    """{(fold, label): (n, sum vector, sum of outer products)} from one distributed pass."""
    d = len(df.select(x).first()[0])
    m = pairwise_moments(_wide(df, x, d, [fold, label]), [fold, label], [f"f{i}" for i in range(d)], extremes=False)
    out: dict = {}
    for r in m.collect():
        key = (r[fold], r[label])
        n, s, p = out.setdefault(key, [0, np.zeros(d), np.zeros((d, d))])
        out[key][0] = max(n, r["n"])
        if r["a"] == r["b"]:
            s[r["a"]] = r["s"]
        p[r["a"], r["b"]] = r["p"]
    return out


def _training(moments: dict, fold: int, label: int, d: int):
    n, s, p = 0, np.zeros(d), np.zeros((d, d))
    for (f, lab), (nn, ss, pp) in moments.items():
        if lab == label and f != fold:
            n, s, p = n + nn, s + ss, p + pp
    return n, s, p


def linear_discriminants(moments: dict, folds: Sequence[int], d: int) -> dict:
    """Per held-out fold: (w, b) of the shared-covariance Gaussian classifier with empirical priors."""
    params = {}
    for f in folds:
        n0, s0, p0 = _training(moments, f, 0, d)
        n1, s1, p1 = _training(moments, f, 1, d)
        if n0 == 0 or n1 == 0:
            params[f] = (np.zeros(d), 50.0 if n1 else -50.0)
            continue
        m0, m1 = s0 / n0, s1 / n1
        scatter = (p0 - n0 * np.outer(m0, m0)) + (p1 - n1 * np.outer(m1, m1))
        cov = scatter / max(n0 + n1 - 2, 1)
        inv = np.linalg.pinv(cov)
        w = inv @ (m1 - m0)
        b = -0.5 * (m1 @ inv @ m1 - m0 @ inv @ m0) + np.log(n1 / n0)
        params[f] = (w, float(b))
    return params


def fisher_axis(moments: dict, d: int, fold: int | None = None) -> np.ndarray:
    """w = pinv(S_w)(m1 - m0) from the pooled within-class scatter (training folds when ``fold`` is set)."""
    if fold is None:
        tot = {}
        for (_, lab), (n, s, p) in moments.items():
            a = tot.setdefault(lab, [0, np.zeros(d), np.zeros((d, d))])
            a[0] += n
            a[1] = a[1] + s
            a[2] = a[2] + p
        (n0, s0, p0), (n1, s1, p1) = tot.get(0, [0, np.zeros(d), np.zeros((d, d))]), tot.get(
            1, [0, np.zeros(d), np.zeros((d, d))])
    else:
        n0, s0, p0 = _training(moments, fold, 0, d)
        n1, s1, p1 = _training(moments, fold, 1, d)
    if n0 == 0 or n1 == 0:
        return np.zeros(d)
    m0, m1 = s0 / n0, s1 / n1
    sw = (p0 - n0 * np.outer(m0, m0)) + (p1 - n1 * np.outer(m1, m1))
    scale = np.sqrt(np.diag(sw))  # standardised, so that no feature's unit hides a rare category from the cutoff
    scale[scale == 0] = 1
    return np.linalg.pinv(sw / np.outer(scale, scale)) @ ((m1 - m0) / scale) / scale


def gaussian_nb_params(moments: dict, folds: Sequence[int], d: int) -> dict:
    """Per held-out fold: class priors, means and population variances (with a small floor)."""
    params = {}
    for f in folds:
        stats = {}
        for lab in (0, 1):
            n, s, p = _training(moments, f, lab, d)
            mean = s / n if n else np.zeros(d)
            var = np.diag(p) / n - mean ** 2 if n else np.ones(d)
            stats[lab] = (n, mean, var)
        floor = TINY * max(float(np.max(stats[0][2])), float(np.max(stats[1][2])), 1e-300)
        total = stats[0][0] + stats[1][0]
        params[f] = {lab: (stats[lab][0] / total if total else 0.5, stats[lab][1], np.maximum(stats[lab][2], 0) + floor)
                     for lab in (0, 1)}
    return params


def _fold_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def score_linear(df: DataFrame, x: str, fold: str, params: dict) -> DataFrame:
    """score = sigmoid(w_f . x + b_f) with the held-out fold's parameters (one small row per fold)."""
    t = _fold_table(df.sparkSession, [(int(f), [float(v) for v in w], float(b)) for f, (w, b) in params.items()],
                    f"{fold} int, _w array<double>, _b double")
    lin = F.aggregate(F.zip_with(F.col(x), F.col("_w"), lambda a, b: a * b), F.col("_b"), lambda s, v: s + v)
    return df.join(F.broadcast(t), fold).withColumn("score", 1 / (1 + F.exp(-lin))).drop("_w", "_b")


def score_gaussian_nb(df: DataFrame, x: str, fold: str, params: dict) -> DataFrame:
    """Posterior of label 1 under independent normal features, per held-out fold."""
    rows = []
    for f, p in params.items():
        rows.append((int(f), float(np.log(max(p[0][0], 1e-300))), float(np.log(max(p[1][0], 1e-300))),
                     [float(v) for v in p[0][1]], [float(v) for v in p[0][2]],
                     [float(v) for v in p[1][1]], [float(v) for v in p[1][2]]))
    t = _fold_table(df.sparkSession, rows, f"{fold} int, _lp0 double, _lp1 double, _m0 array<double>, "
                                           "_v0 array<double>, _m1 array<double>, _v1 array<double>")

    def loglik(m: str, v: str):
        terms = F.zip_with(F.arrays_zip(F.col(x).alias("x"), F.col(m).alias("m")), F.col(v),
                           lambda xm, var: -0.5 * (F.log(2 * np.pi * var) + (xm["x"] - xm["m"]) * (xm["x"] - xm["m"]) / var))
        return F.aggregate(terms, F.lit(0.0), lambda s, t_: s + t_)

    diff = (F.col("_lp1") + loglik("_m1", "_v1")) - (F.col("_lp0") + loglik("_m0", "_v0"))
    score = 1 / (1 + F.exp(-F.greatest(F.least(diff, F.lit(700.0)), F.lit(-700.0))))
    return (df.join(F.broadcast(t), fold).withColumn("score", score)
            .drop("_lp0", "_lp1", "_m0", "_v0", "_m1", "_v1"))


def knn_scores(df: DataFrame, idc: str, x: str, fold: str, label: str, k: int) -> DataFrame:
    """(id, rank, neighbour label) of the k nearest rows of other folds, for every row."""
    q = df.select(idc, x, fold)
    refs = df.select(F.col(idc).alias("_nid"), x, F.col(fold).alias("nfold"), F.col(label).alias("nlabel"))
    return knn(q, refs, idc, "_nid", x, k, apart=(fold, "nfold")).select(
        idc, "rank", F.col("r_nlabel").alias("nlabel"))


def vote(neigh: DataFrame, idc: str, k: int) -> DataFrame:
    """score = share of label 1 among the first k neighbours; a tie gives prediction 0."""
    return neigh.filter(F.col("rank") <= k).groupBy(idc).agg(F.avg("nlabel").alias("score"))


def equal_cuts(values: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Cuts halfway between neighbouring values for about equally full bins, placed as MLlib's trees place theirs."""
    value, count = np.unique(values, return_counts=True)
    between = (value[:-1] + value[1:]) / 2
    bins = min(bins, len(values))
    if len(between) < bins:
        return between
    goal, before, cuts = len(values) / bins, count[0], []
    for cut, more in zip(between, count[1:]):
        if abs(before - goal) < abs(before + more - goal):
            cuts.append(cut)
            goal += len(values) / bins
        before += more
    return np.array(cuts)


def _cut_sample(df: DataFrame, x: str, *keep: str) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and kept columns of about CUT_ROWS rows, or of all where there are fewer."""
    n = df.count()
    some = df if n <= CUT_ROWS else df.sample(CUT_ROWS / n, seed=3)
    rows = some.select(x, *keep).collect()
    return np.array([r[0] for r in rows], dtype=float), np.array([r[1:] for r in rows])


def binned(df: DataFrame, x: str, cuts: Sequence[np.ndarray]) -> DataFrame:
    """``df`` with ``features``: for each part of the vector ``x``, how many of its cuts lie below it."""
    cuts = list(cuts)

    @F.pandas_udf("array<double>")
    def bins(vectors: pd.Series) -> pd.Series:
        v = np.stack(vectors)
        return pd.Series(list(np.stack([np.searchsorted(c, v[:, i]) for i, c in enumerate(cuts)], axis=1).astype(float)))

    return df.withColumn("features", array_to_vector(bins(x)))


def training_bins(df: DataFrame, x: str, label: str, cuts: dict, fold: str | None = None) -> DataFrame:
    """Rows per held-out fold, bin of each part of ``x`` and label: (_held, features, _y, _n).

    Trees split between bins only, so they learn the same from these counts as from the rows.  There are at
    most BINS ** parts of them for a label, however many rows there are.  A fold's own rows aren't counted for it.
    """
    parts = [f"_b{i}" for i in range(len(next(iter(cuts.values()))))]

    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            v, y = np.stack(pdf["_x"]), pdf["_y"].to_numpy()
            for held, by_part in cuts.items():
                mine = pdf["_fold"].to_numpy() != held
                yield pd.DataFrame({"_held": held, "_y": y[mine], **{
                    b: np.searchsorted(c, v[mine, i]) for i, (b, c) in enumerate(zip(parts, by_part))}})

    rows = df.select(F.col(x).alias("_x"), F.col(label).cast("double").alias("_y"),
                     (F.col(fold) if fold else F.lit(-1)).cast("int").alias("_fold"))
    counted = (rows.mapInPandas(bins, f"_held int, _y double, {', '.join(f'{b} int' for b in parts)}")
               .groupBy("_held", "_y", *parts).agg(F.count("*").cast("double").alias("_n")))
    return cut_lineage(counted.select("_held", "_y", "_n", array_to_vector(F.array(*[F.col(b).cast("double") for b in parts]))
                                      .alias("features")))


def fit_binned(df: DataFrame, x: str, label: str, make) -> tuple[object, list[np.ndarray]]:
    """One MLlib model fitted on all rows of ``df``, and the cuts for ``binned`` rows to score."""
    vectors, _ = _cut_sample(df, x)
    cuts = [equal_cuts(v) for v in vectors.T]
    return _weighted(make()).fit(_few_tasks(training_bins(df, x, label, {0: cuts}))), cuts


def _weighted(estimator):
    return estimator.setFeaturesCol("features").setLabelCol("_y").setWeightCol("_n")


def _few_tasks(bins: DataFrame) -> DataFrame:
    """A stored table of bins in as many partitions as its size calls for."""
    return cut_lineage(bins.repartition(1 + bins.count() // BINS_PER_TASK))


def _fold_scores(df: DataFrame, x: str, fold: str, label: str, folds: Sequence[int], names: Sequence[str], score) -> DataFrame:
    """``df`` with the scores that each fold's rows get from ``score(fold, training bins, binned rows)``."""
    data = cut_lineage(df)
    vectors, of = _cut_sample(data, x, fold)
    if not len(vectors):
        return data.select("*", *[F.lit(0.0).alias(n) for n in names])
    cuts = {f: [equal_cuts(v) for v in vectors[of[:, 0] != f].T] for f in folds}
    bins = training_bins(data, x, label, cuts, fold)
    known: dict[int, set[float]] = {}
    for r in bins.select("_held", "_y").distinct().collect():
        known.setdefault(r["_held"], set()).add(r["_y"])

    def one(f: int) -> DataFrame:
        test = data.filter(F.col(fold) == f)
        if len(known.get(f, ())) < 2:
            return test.select("*", *[F.lit(max(known.get(f, {0.0}))).alias(n) for n in names])
        return score(f, _few_tasks(bins.filter(F.col("_held") == f).drop("_held")), binned(test, x, cuts[f])).select(*data.columns, *names)

    parts = run_concurrently([lambda f=f: one(f) for f in folds], workers=len(folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mllib_fold_scores(df: DataFrame, x: str, fold: str, label: str, folds: Sequence[int], make) -> DataFrame:
    """Out-of-fold probability of label 1 from one MLlib tree model per held-out fold (fits run concurrently)."""
    def score(f: int, train: DataFrame, test: DataFrame) -> DataFrame:
        return _weighted(make()).fit(train).transform(test).withColumn("score", vector_to_array("probability")[1])

    return _fold_scores(df, x, fold, label, folds, ["score"], score)


def forest_vote_scores(df: DataFrame, x: str, fold: str, label: str, folds: Sequence[int],
                       sizes: Sequence[int], seed: int = 5) -> DataFrame:
    """Mean tree votes of the first n trees of a seeded forest, for every n in ``sizes``, per held-out fold.

    A bootstrap sample takes each row a Poisson(1) number of times, so n equal rows are taken Poisson(n) times.
    """
    trees = max(sizes)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for pdf in batches:
            yield pdf[["_id"]].assign(_times=list(random.poisson(pdf["_n"].to_numpy()[:, None], (len(pdf), trees)).astype(float)))

    def score(f: int, train: DataFrame, test: DataFrame) -> DataFrame:
        numbered = cut_lineage(train.withColumn("_id", F.monotonically_increasing_id()))
        times = numbered.select("_id", "_n").mapInPandas(draw, "_id bigint, _times array<double>")
        bags = _few_tasks(numbered.drop("_n").join(times, "_id"))
        for i in range(trees):
            bag = bags.withColumn("_n", F.col("_times")[i]).filter(F.col("_n") > 0)
            one = RandomForestClassifier(numTrees=1, bootstrap=False, maxDepth=30, impurity="gini", featureSubsetStrategy="sqrt",
                                         seed=seed + i)
            tree = _weighted(one).fit(bag).trees[0].copy()
            tree.setPredictionCol(f"_v{i}").setRawPredictionCol(f"_raw{i}").setProbabilityCol(f"_prob{i}")
            test = tree.transform(test).drop(f"_raw{i}", f"_prob{i}")
        return test.withColumns({f"score_{n}": sum(F.col(f"_v{i}") for i in range(n)) / n for n in sizes})

    return _fold_scores(df, x, fold, label, folds, [f"score_{n}" for n in sizes], score)


def decision_tree():
    return DecisionTreeClassifier(maxDepth=30, impurity="gini", seed=3)


def gradient_boost(rounds: int = 100, depth: int = 3, rate: float = 0.1):
    return GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=rate, lossType="logistic", seed=3)


def smote(df: DataFrame, idc: str, x: str, label: str, k: int = 5, seed: int = 17) -> DataFrame:
    """Every input row plus n0 - n1 synthetic minority rows x + u * (y - x).

    x cycles through the minority rows in id order, y is one of x's k nearest
    minority rows (x itself excluded) picked by a seeded hash of the synthetic
    index, and u in [0, 1) comes from a second hash; nothing is added when
    n1 < 2 or n1 >= n0.
    """
    spark = df.sparkSession
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    base = df.select(F.col(idc).alias("txid"), F.lit(False).alias("synthetic"), F.col(label).cast("int").alias("label"),
                     F.col(x).alias("features"))
    if n1 < 2 or n1 >= n0:
        return base
    minority = df.filter(F.col(label) == 1).select(idc, x)
    ranked = positions(minority, [], [idc], integral_bucket(minority, idc)(F.col(idc)), "_xi")
    neigh = knn(minority, minority.select(F.col(idc).alias("_nid"), x), idc, "_nid", x, k, apart=(idc, "_nid"))
    kk = min(k, n1 - 1)
    syn = spark.range(n0 - n1).withColumnRenamed("id", "_s")
    syn = (syn.withColumn("_xi", F.col("_s") % n1)
           .withColumn("rank", (F.pmod(F.xxhash64(F.lit(seed), F.col("_s"), F.lit(1)), F.lit(kk)) + 1).cast("int"))
           .withColumn("_u", F.pmod(F.xxhash64(F.lit(seed), F.col("_s"), F.lit(2)), F.lit(1 << 52)) / float(1 << 52)))
    xs = ranked.select("_xi", F.col(idc).alias("_x_id"), F.col(x).alias("_xv"))
    ys = neigh.select(F.col(idc).alias("_x_id"), "rank", "_nid").join(
        minority.select(F.col(idc).alias("_nid"), F.col(x).alias("_yv")), "_nid")
    made = (syn.join(xs, "_xi").join(ys, ["_x_id", "rank"])
            .select(F.lit(None).cast("bigint").alias("txid"), F.lit(True).alias("synthetic"),
                    F.lit(1).alias("label"),
                    F.zip_with("_xv", "_yv", lambda a, b: a + F.col("_u") * (b - a)).alias("features")))
    return base.unionByName(made)
