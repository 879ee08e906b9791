"""Support vector classifier with a Gaussian kernel, for any number of rows.

The kernel falls off so fast that only vectors near each other matter.  Different vectors, with counts, are
dealt to the leaves of a k-d tree.  In every round each leaf solves the dual problem of its own vectors and those
close by in one task, given the weights that vectors further off had after the last round, and keeps the weights of
its own.  Rounds go on until the leaves agree.  The offset of each model, which ties all leaves together, is found
by narrowing an interval: every round solves for several offsets at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.operators.neighbours import Tree
from tripwire.session import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)

LEAF_VECTORS = 1024
SAMPLE_VECTORS = 200_000  # rows of the tree's sample; leaves grow beyond 12 million different vectors
NEGLIGIBLE = 1e-6  # kernel values below this count as 0 between leaves
OFFSETS = 9  # offsets tried at once for each model
OVERLAP = 4.0  # standard deviations of the kernel around a leaf within which it also solves for others' vectors
TOLERANCE = 1e-3  # of each weight's optimality condition inside a leaf
AGREEMENT = 1e-2  # of the same, once the leaves know each other's weights
GROUPS_APART = float(1 << 20)  # distance between groups on the axis that keeps them apart


def kernel_svm_margins(df: DataFrame, group: str, fold: str, label: str, features: Sequence[str], k: int,
                       gamma: float, c: float = 1.0) -> DataFrame:
    """Add ``margin``, the decision value of the model that didn't train on the row's fold.

    There is one model for each group and held-out fold; ``label`` is 1 or 0, folds run from 0 to ``k`` - 1.  The
    penalty of each row is ``c``, and features are used as they are.  Rows of equal features in a group and fold
    share one margin.  A model whose rows all have one label gives every row a margin of 1 or -1, one without rows
    gives -1.  Rows with a null or NaN feature take no part and get a null margin.
    """
    spark = df.sparkSession
    x = F.array(*[F.col(f).cast("double") for f in features])
    whole = F.forall("_x", lambda v: v.isNotNull() & ~F.isnan(v))
    rows = df.withColumn("_x", x)
    counts = [F.count(F.when(F.col(fold) == f, 1)).cast("double") for f in range(k)]
    # one model for each group and fold is kept in the Spark driver: its offset and class sizes
    groups = [r[0] for r in df.select(group).distinct().sort(group).collect()]
    if not groups:
        return df.withColumn("margin", F.lit(None).cast("double"))
    numbers = spark.createDataFrame(list(enumerate(groups)), f"_group int, _key {df.schema[group].dataType.simpleString()}")
    vectors = rows.filter(whole).groupBy(group, "_x", F.col(label).cast("int").alias("_label")).agg(F.array(*counts).alias("counts"))
    vectors = vectors.join(F.broadcast(numbers), F.col(group).eqNullSafe(F.col("_key"))).select(
        "_group", "_x", "_label", "counts", F.concat(F.array(F.col("_group") * GROUPS_APART), "_x").alias("place"))
    vectors = cut_lineage(vectors)
    fitted = fit(vectors, k, gamma, c, len(groups))
    found = fitted.join(F.broadcast(numbers), "_group").select(
        F.col("_key").alias("_g"), F.col("_x").alias("_at"), F.col("_label").alias("_l"), "margins")
    joined = rows.join(found, rows[group].eqNullSafe(F.col("_g")) & (F.col("_x") == F.col("_at")) & (F.col(label).cast("int") == F.col("_l")), "left")
    return joined.withColumn("margin", F.get("margins", F.col(fold))).select(*df.columns, "margin")


def fit(vectors: DataFrame, k: int, gamma: float, c: float, groups: int) -> DataFrame:
    """The vectors with ``margins``, one for each held-out fold."""
    classes = np.zeros((groups, k, 2))
    sizes = [F.sum(F.element_at("counts", f + 1)).alias(f"n{f}") for f in range(k)]
    for r in vectors.groupBy("_group", "_label").agg(*sizes).collect():
        held = np.array([r[f"n{f}"] for f in range(k)])
        classes[r["_group"], :, r["_label"]] = held.sum() - held
    state = dealt(vectors, np.sqrt(-np.log(NEGLIGIBLE) / gamma) + OVERLAP / np.sqrt(2 * gamma))
    low, high = -np.ones((groups, k)), np.ones((groups, k))
    offsets = spaced(low, high)
    before = offsets
    state = state.withColumns({"weights": F.array_repeat(F.lit(0.0), k * OFFSETS), "margins": F.array_repeat(F.lit(0.0), k * OFFSETS)})
    while True:
        state = cut_lineage(solved(state, before, offsets, gamma, c, k))
        before = offsets
        sums, wrong = balances(state, groups, k)
        if wrong > AGREEMENT:
            continue
        if (high - low).max() < TOLERANCE * (OFFSETS + 1):
            break
        # the sum of signed weights falls as the offset rises, and is 0 at the right one
        above = (sums >= 0).sum(axis=2)
        ends = np.concatenate([low[..., None], offsets, high[..., None]], axis=2)
        low, high = (np.take_along_axis(ends, above[..., None] + i, axis=2)[..., 0] for i in (0, 1))
        offsets = spaced(low, high)
    best = np.abs(sums).argmin(axis=2)
    single = np.where(classes.all(axis=2), np.nan, np.where(classes[..., 1] > 0, 1.0, -1.0))
    chosen = state.sparkSession.createDataFrame(
        [(g, [int(f * OFFSETS + best[g, f] + 1) for f in range(k)], [None if np.isnan(s) else float(s) for s in single[g]])
         for g in range(groups)], "_group int, best array<int>, single array<double>")
    margins = F.transform(F.arrays_zip("best", "single"), lambda m: F.coalesce(m["single"], F.element_at("margins", m["best"])))
    return state.join(F.broadcast(chosen), "_group").select("_group", "_x", "_label", margins.alias("margins"))


def spaced(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Offsets that cut each interval into equal parts."""
    return low[..., None] + (high - low)[..., None] * np.arange(1, OFFSETS + 1) / (OFFSETS + 1)


def dealt(vectors: DataFrame, reach: float) -> DataFrame:
    """The vectors with their leaf, and the other leaves that may hold a vector within ``reach``."""
    n = vectors.count()
    share = min(1.0, SAMPLE_VECTORS / max(n, 1))
    sample = vectors.filter(F.pmod(F.xxhash64("place"), F.lit(1 << 30)) < int(share * (1 << 30))).select("place").toPandas()
    tree = Tree(np.stack(sample["place"]) if len(sample) else np.zeros((0, 1)), max(16, int(LEAF_VECTORS * share)))

    def place(batches):
        for pdf in batches:
            if len(pdf):
                points = np.stack(pdf["place"])
                own = tree.leaf_of(points)
                row, leaf = leaves_within(tree, points, reach)
                other = leaf != own[row]
                order = np.argsort(row[other], kind="stable")
                near = np.split(leaf[other][order], np.cumsum(np.bincount(row[other], minlength=len(pdf)))[:-1])
                yield pdf.assign(leaf=own, near=near)

    schema = vectors.withColumns({"leaf": F.lit(0).cast("long"), "near": F.array(F.lit(0).cast("long"))}).schema
    return vectors.mapInPandas(place, schema)


def leaves_within(tree: Tree, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point's row and a leaf whose region comes within ``reach`` of it on every axis."""
    row, node = np.arange(len(points)), np.full(len(points), 0 if len(tree.axis) else -1)
    rows, leaves = [], []
    while len(row):
        done = node < 0
        rows.append(row[done])
        leaves.append(-1 - node[done])
        row, node = row[~done], node[~done]
        value, cut = points[row, tree.axis[node]], tree.cut[node]
        below, above = value - reach < cut, value + reach >= cut
        row, node = np.append(row[below], row[above]), np.append(tree.below[node[below]], tree.above[node[above]])
    return np.concatenate(rows), np.concatenate(leaves)


def balances(state: DataFrame, groups: int, k: int) -> tuple[np.ndarray, float]:
    """Sum of signed weights for each group, fold and offset, and the worst violation seen at borders."""
    signed = lambda i: F.sum((2 * F.col("_label") - 1) * F.element_at("weights", i + 1))
    found = state.groupBy("_group").agg(F.max("wrong").alias("wrong"), F.array(*[signed(i) for i in range(k * OFFSETS)]).alias("sums")).collect()
    sums = np.zeros((groups, k, OFFSETS))
    for r in found:
        sums[r["_group"]] = np.reshape(r["sums"], (k, OFFSETS))
    return sums, max((r["wrong"] for r in found), default=0.0)


def solved(state: DataFrame, before: np.ndarray, offsets: np.ndarray, gamma: float, c: float, k: int) -> DataFrame:
    """One round: every leaf's weights for the given offsets, starting from those for the offsets ``before``."""
    kept = ["_group", "_x", "_label", "counts", "place", "leaf", "near", "weights"]
    visitors = state.select(*[c_ for c_ in kept if c_ != "leaf"], F.explode("near").alias("leaf")).select(*kept, F.lit(False).alias("own"))
    everyone = state.select(*kept, F.lit(True).alias("own")).unionByName(visitors)
    schema = state.select(*kept, "margins").withColumn("wrong", F.lit(0.0)).schema

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        group = pdf["_group"].to_numpy()
        weights = np.stack(pdf["weights"]).reshape(len(pdf), k, OFFSETS)
        for g in np.unique(group):  # weights change evenly with the offset, so those between two offsets are known
            for f in range(k):
                old, new = before[g, f], offsets[g, f]
                at = np.clip(np.searchsorted(old, new) - 1, 0, OFFSETS - 2)
                part = np.clip((new - old[at]) / (old[at + 1] - old[at]), 0, 1)
                mine = weights[group == g, f]
                weights[group == g, f] = mine[:, at] * (1 - part) + mine[:, at + 1] * part
        weights = weights.reshape(len(pdf), -1)
        own = pdf["own"].to_numpy()
        points, sign = np.stack(pdf["place"]), 2.0 * pdf["_label"].to_numpy() - 1
        counts = np.stack(pdf["counts"])
        most = np.repeat(c * (counts.sum(axis=1, keepdims=True) - counts), OFFSETS, axis=1)
        offset = offsets.reshape(len(offsets), -1)[group]
        edge = OVERLAP / np.sqrt(2 * gamma)
        free = own | ((points >= points[own].min(axis=0) - edge) & (points <= points[own].max(axis=0) + edge)).all(axis=1)
        inner, outer = np.flatnonzero(free), np.flatnonzero(~free)
        outside = offset[inner].copy()
        for at in range(0, len(outer), 4096):
            some = outer[at:at + 4096]
            outside += gaussian(points[inner], points[some], gamma) @ (weights[some] * sign[some, None])
        kernel = gaussian(points[inner], points[inner], gamma)
        found, wrong = dual_weights(kernel, sign[inner, None], most[inner], outside, weights[inner])
        margins = kernel @ (found * sign[inner, None]) + outside
        kept_here = own[inner]
        out = pdf.loc[own, kept].copy()
        out["wrong"] = wrong[kept_here] * np.array([len(n) > 0 for n in out["near"]])
        out["weights"], out["margins"] = list(found[kept_here]), list(margins[kept_here])
        return out[[f.name for f in schema]]

    return everyone.groupBy("leaf").applyInPandas(solve, schema)


def gaussian(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += (a[:, i, None] - b[None, :, i]) ** 2
    return np.exp(-gamma * total)


def dual_weights(kernel: np.ndarray, sign: np.ndarray, most: np.ndarray, outside: np.ndarray,
                 start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights between 0 and ``most`` that solve the dual problem, one column for each model and offset.

    ``outside`` is what other vectors and the offset add to the decision value.  Projected gradient steps with
    momentum go on until no weight violates its condition by more than TOLERANCE.  Also returns how much each
    vector's weights violated theirs at the start.
    """
    signed = kernel * sign * sign.T
    goal = 1 - sign * outside
    step = 1 / kernel.sum(axis=1, keepdims=True)

    def violation(at: np.ndarray) -> np.ndarray:
        slope = goal - signed @ at
        wrong = np.where(at <= 0, np.maximum(slope, 0), np.where(at >= most, np.maximum(-slope, 0), np.abs(slope)))
        return np.where(most > 0, wrong, 0).max(axis=1)

    now = ahead = np.clip(start, 0, most)
    at_start = violation(now)
    speed, rounds = np.ones(start.shape[1]), 0
    while True:
        new = np.clip(ahead + step * (goal - signed @ ahead), 0, most)
        rounds += 1
        if rounds % 10 == 0 and not violation(new).max() > TOLERANCE:
            return new, at_start
        turned = ((ahead - new) / step * (new - now)).sum(axis=0) > 0
        faster = np.where(turned, 1, (1 + np.sqrt(1 + 4 * speed ** 2)) / 2)
        ahead = new + np.where(turned, 0, (speed - 1) / faster) * (new - now)
        now, speed = new, faster
