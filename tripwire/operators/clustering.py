"""k-means to a fixed point, for many groups at once, and nearest-centroid assignment.

A pass over the points, for all groups and cluster counts together, parts them
into those near a border between clusters and the rest, of which only sums and
their distance from the borders are kept.  One task for each group and count
then moves its centroids step by step, as long as no point of the rest can
change its cluster.  Only the centroids travel to the Spark driver.  The passes
end at a fixed point: no point changes cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.session import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)

START_POINTS = 1000  # different points of each group that the first centroids are fitted on
BORDER_POINTS = 50_000  # different points near borders that one task gets for a group and count

_CENTROIDS = T.StructType([
    T.StructField("_grp", T.StringType()),
    T.StructField("cents", T.ArrayType(T.StructType([
        T.StructField("cluster", T.IntegerType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType()))]))),
])


def _group_key(by: Sequence[str]) -> Column:
    if not by:
        return F.lit("")
    return F.to_json(F.struct(*[F.col(c) for c in by]))


def sq_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)


def nearest(points: Column, cents: Column) -> Column:
    """Struct (d2, cluster, centroid) of the nearest centroid; ties go to the lower cluster id."""
    cand = F.transform(cents, lambda c: F.struct(sq_distance(points, c["centroid"]).alias("d2"),
                                                 c["cluster"].alias("cluster"), c["centroid"].alias("centroid")))
    return F.array_min(cand)


def _centroid_table(spark: SparkSession, cents: dict) -> DataFrame:
    rows = [(g, [(int(c), [float(x) for x in v]) for c, v in sorted(cl.items())]) for g, cl in cents.items()]
    return spark.createDataFrame(rows, _CENTROIDS)


def kmeans(points: DataFrame, by: Sequence[str], features: str, ks: Sequence[int], seed: int = 7) -> dict[tuple[str, int], "Clusters"]:
    """Clusters of each group for every count in ``ks``, each at a fixed point, keyed by (group json, count).

    Different points are stored once with their number, and every pass reads them once for all groups and counts.
    The start is fitted on up to START_POINTS different points of each group.  Passes go on until no point changes
    its cluster, or only rounding moves points any more.  A cluster that runs empty restarts at the point farthest
    from its centroid.  A group with fewer different points than asked for gets one cluster for each.  Points with a
    null or NaN feature take no part.
    """
    whole = F.forall("_x", lambda v: v.isNotNull() & ~F.isnan(v))
    pts = cut_lineage(points.select(_group_key(by).alias("_grp"), F.col(features).alias("_x")).filter(whole)
                      .groupBy("_grp", "_x").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("_grp").orderBy(F.xxhash64(F.lit(seed), F.col("_x")), F.col("_x"))
    start: dict[str, list] = {}
    for r in pts.withColumn("_row", F.row_number().over(w)).filter(F.col("_row") <= START_POINTS).collect():
        start.setdefault(r["_grp"], []).append((r["_row"], r["_x"], r["_n"]))
    found, open_ = {}, {}
    for group, rows in start.items():
        x, n = np.array([x for _, x, _ in sorted(rows)], float), np.array([n for *_, n in sorted(rows)], float)
        for k in ks:
            open_[group, k] = Clusters(_started(x, n, k))
    while open_:
        for key, now in _pass(pts, open_).items():
            if now.settled or now.within >= open_[key].within:
                found[key] = now
                del open_[key]
            else:
                open_[key] = now
    return found


@dataclass
class Clusters:
    """Centroids, and how they came out of the last pass."""

    centroids: np.ndarray
    within: float = np.inf  # sum of squared distances to the nearest centroid
    settled: bool = False  # no point changes its cluster any more
    drift: np.ndarray | None = None  # how far the last pass moved each centroid


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    total = np.zeros((len(x), len(centroids)))
    for i in range(x.shape[1]):
        total += (x[:, i, None] - centroids[None, :, i]) ** 2
    return total


def _started(x: np.ndarray, n: np.ndarray, k: int) -> np.ndarray:
    """Up to k centroids, each placed at the point farthest from the others and then moved to a fixed point of ``x``."""
    centroids = x[:1]
    while len(centroids) < k:
        nearest_ = squared_distances(x, centroids).min(axis=1)
        if not nearest_.max() > 0:
            break
        centroids = np.vstack([centroids, x[nearest_.argmax()]])
    best = np.inf
    while True:
        d = squared_distances(x, centroids)
        at, total = d.argmin(axis=1), float((d.min(axis=1) * n).sum())
        if total >= best:
            return centroids
        best = total
        sizes = np.bincount(at, n, len(centroids))
        sums = np.stack([np.bincount(at, n * x[:, i], len(centroids)) for i in range(x.shape[1])], axis=1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)


def _pass(pts: DataFrame, fits: dict[tuple[str, int], Clusters]) -> dict[tuple[str, int], Clusters]:
    """One pass over all points: each fit with its centroids moved as far as the points near borders tell."""
    wanted: dict[str, list] = {}
    for (group, k), fit in fits.items():
        apart = np.sqrt(squared_distances(fit.centroids, fit.centroids))
        reach = apart if fit.drift is None else fit.drift[:, None] + fit.drift[None, :] + 1e-6 * apart
        wanted.setdefault(group, []).append((k, fit.centroids, np.where(reach > 0, reach, 1)))
    most = max(1, BORDER_POINTS // pts.rdd.getNumPartitions())

    def parted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near, rest = {}, {}
        for pdf in batches:
            for group, part in pdf.groupby("_grp"):
                x, n = np.stack(part["_x"]), part["_n"].to_numpy(float)
                for k, centroids, reach in wanted.get(group, []):
                    had = near.get((group, k), (x[:0], n[:0]))
                    near[group, k], far = _border(np.vstack([had[0], x]), np.concatenate([had[1], n]), centroids, reach, most)
                    for c, sums in far.items():
                        rest[group, k, c] = _added(rest[group, k, c], sums) if (group, k, c) in rest else sums
        yield pd.DataFrame([(*key, *sums) for key, sums in rest.items()], columns=_PARTED)
        for (group, k), (x, n) in near.items():
            yield pd.DataFrame({"_grp": group, "k": k, "cluster": -1, "n": n, "v": list(x), "within": 0.0, "far": 0.0, "farthest": None, "room": None})

    def moved(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        now = _moved(rows[rows["cluster"] < 0], rows[rows["cluster"] >= 0], fits[key].centroids)
        return pd.DataFrame([(*key, now.centroids.tolist(), now.within, now.settled)], columns=["_grp", "k", "centroids", "within", "settled"])

    parts = pts.mapInPandas(parted, "_grp string, k int, cluster int, n double, v array<double>, within double, far double, "
                                    "farthest array<double>, room array<double>")
    out = (parts.repartition(min(2 * len(fits), 200), "_grp", "k").groupBy("_grp", "k")
           .applyInPandas(moved, "_grp string, k int, centroids array<array<double>>, within double, settled boolean"))
    found = {}
    for r in out.collect():
        key, centroids = (r["_grp"], r["k"]), np.array(r["centroids"])
        found[key] = Clusters(centroids, r["within"], r["settled"], np.sqrt(((centroids - fits[key].centroids) ** 2).sum(axis=1)))
    return found


_PARTED = ["_grp", "k", "cluster", "n", "v", "within", "far", "farthest", "room"]


def _border(x: np.ndarray, n: np.ndarray, centroids: np.ndarray, reach: np.ndarray, most: int) -> tuple[tuple[np.ndarray, np.ndarray], dict[int, tuple]]:
    """The ``most`` points nearest to a border between clusters, and sums of the others by cluster.

    Nearness to a border counts in units of ``reach``: how far the two centroids are likely to move.
    The sums are: number, sum, squared distances from the centroid, the largest of these and its point, and for every
    other centroid how much farther than the own one it is at least.
    """
    if len(x) <= most:
        return (x, n), {}
    squared = squared_distances(x, centroids)
    at, distance = squared.argmin(axis=1), np.sqrt(squared)
    rows = np.arange(len(x))
    room = distance * (1 - 1e-12) - distance[rows, at][:, None] * (1 + 1e-12)  # less what rounding may hide
    room[rows, at] = np.inf
    order = np.argpartition((room / reach[at]).min(axis=1), most - 1)
    near, others = order[:most], order[most:]
    sums = {}
    for c in np.unique(at[others]):
        mine = others[at[others] == c]
        own = squared[mine, c]
        sums[int(c)] = (n[mine].sum(), n[mine] @ x[mine], own @ n[mine], own.max(), x[mine[own.argmax()]], room[mine].min(axis=0))
    return (x[near], n[near]), sums


def _added(a: tuple, b: tuple) -> tuple:
    """Sums of two sets of points of a cluster."""
    far = a if a[3] >= b[3] else b
    return a[0] + b[0], a[1] + b[1], a[2] + b[2], far[3], far[4], np.minimum(a[5], b[5])


def _moved(near: pd.DataFrame, rest: pd.DataFrame, start: np.ndarray) -> Clusters:
    """Centroids moved to the means of their clusters again and again, as long as the points in ``rest`` surely keep theirs."""
    k, dims = start.shape
    x, n = np.stack(near["v"]), near["n"].to_numpy()
    sizes, sums, room = np.zeros(k), np.zeros((k, dims)), np.full((k, k), np.inf)
    for c, number, v, r in zip(rest["cluster"], rest["n"], rest["v"], rest["room"]):
        sizes[c], sums[c], room[c] = sizes[c] + number, sums[c] + v, np.minimum(room[c], r)
    means = sums / np.maximum(sizes, 1)[:, None]
    now, first, best, within = start, None, np.inf, np.inf
    while True:
        drift = np.sqrt(((now - start) ** 2).sum(axis=1))
        if first is not None and (drift[:, None] + drift[None, :] > room).any():
            return Clusters(now, within)
        d = squared_distances(x, now)
        at, own = d.argmin(axis=1), d.min(axis=1)
        total = own @ n + sizes @ ((now - means) ** 2).sum(axis=1)  # but for the spread of ``rest`` around its means
        all_sizes = sizes + np.bincount(at, n, k)
        empty = np.flatnonzero(all_sizes == 0)
        if first is None:
            first, within = total, float(own @ n + rest["within"].sum())
        elif len(empty):
            return Clusters(now, within)
        if total >= best:
            return Clusters(now, within, bool(first - total <= 1e-12 * within))
        best = total
        all_sums = sums + np.stack([n[at == c] @ x[at == c] for c in range(k)])
        now = np.where(all_sizes[:, None] > 0, all_sums / np.maximum(all_sizes, 1)[:, None], now)
        if len(empty):
            far = [(own.max(), x[own.argmax()]), *zip(rest["far"], rest["farthest"])]
            distance, point = max(far, key=lambda f: f[0])
            if distance > 0:
                now[empty[0]] = point
                return Clusters(now)


def renumber(fits: dict[tuple[str, int], Clusters]) -> dict:
    """Each group's centroids, numbered from 0 in ascending lexicographic order of coordinates."""
    return {g: dict(enumerate(sorted(fit.centroids.tolist()))) for (g, _), fit in fits.items()}


def assign(points: DataFrame, by: Sequence[str], features: str, cents: dict) -> DataFrame:
    """Add ``cluster``, ``centroid`` and ``distance`` (Euclidean) of each point's nearest centroid."""
    table = F.broadcast(_centroid_table(points.sparkSession, cents))
    near = nearest(F.col(features), F.col("cents"))
    out = points.withColumn("_grp", _group_key(by)).join(table, "_grp").withColumn("_n", near)
    return (out.withColumn("cluster", F.col("_n.cluster")).withColumn("centroid", F.col("_n.centroid"))
            .withColumn("distance", F.sqrt(F.col("_n.d2"))).drop("_grp", "cents", "_n"))
