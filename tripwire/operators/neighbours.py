"""Exact k-nearest neighbours without an all-pairs join.

The reference rows are cut into leaves of a k-d tree, whose cuts come from a
bounded sample.  Each query is first compared with its own leaf.  Its k-th
distance there bounds the search: only leaves whose bounding box lies within it
can hold a nearer row, and only these are searched next.  They are found by
walking down the tree, past every branch that lies too far away, and the task
that searches a leaf does the same with a tree of small cells.  Many equal
reference points are thinned beforehand to the few that can be among anybody's
k nearest, and leaves wanted by many queries are searched in several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.session import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)

LEAF_ROWS = 4096
CELL_ROWS = 32  # of a leaf's rows, compared at once
SAMPLE_ROWS = 200_000  # the tree has at most a sixteenth as many leaves; beyond that, leaves grow with the data
TASK_QUERIES = 8192


class Tree:
    """k-d tree over a sample: inner nodes hold an axis and a cut, leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaf_rows: int):
        self.axis, self.cut, self.below, self.above, self.leaves = [], [], [], [], 0
        self._grow(sample, leaf_rows)
        self.axis, self.below, self.above = (np.array(a, np.int64) for a in (self.axis, self.below, self.above))
        self.cut = np.array(self.cut, float)

    def _grow(self, points: np.ndarray, leaf_rows: int) -> int:
        """Index of the new inner node, or -1 - (number of the leaf)."""
        spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
        axis = int(np.argmax(spread))
        if len(points) <= leaf_rows or not spread[axis] > 0:
            self.leaves += 1
            return -self.leaves
        values = points[:, axis]
        cut = np.median(values)
        if not (values < cut).any():
            cut = values[values > cut].min()
        node = len(self.axis)
        for column, value in ((self.axis, axis), (self.cut, cut), (self.below, 0), (self.above, 0)):
            column.append(value)
        self.below[node] = self._grow(points[values < cut], leaf_rows)
        self.above[node] = self._grow(points[values >= cut], leaf_rows)
        return node

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Leaf of each point."""
        at = np.full(len(points), 0 if len(self.axis) else -1)
        inner = np.flatnonzero(at >= 0)
        while len(inner):
            node = at[inner]
            at[inner] = np.where(points[inner, self.axis[node]] < self.cut[node], self.below[node], self.above[node])
            inner = inner[at[inner] >= 0]
        return -1 - at

    def boxes(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest corners of all nodes, inner ones first, from those of the leaves."""
        inner = len(self.axis)
        low, high = (np.concatenate([np.zeros((inner, corner.shape[1])), corner]) for corner in (low, high))
        for node in range(inner - 1, -1, -1):  # branches have larger numbers than their node
            branches = [b if b >= 0 else inner - 1 - b for b in (self.below[node], self.above[node])]
            low[node], high[node] = low[branches].min(axis=0), high[branches].max(axis=0)
        return low, high

    def within(self, points: np.ndarray, bound: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, leaf) for every leaf whose box lies within the point's bound; ``low`` and ``high`` are from ``boxes``."""
        inner = len(self.axis)
        branches = np.stack([self.below, self.above])
        branches = np.where(branches >= 0, branches, inner - 1 - branches)
        bound = bound ** 2 * (1 + 1e-9)
        row, at = np.arange(len(points)), np.zeros(len(points), np.int64)
        rows, leaves = [row[:0]], [at[:0]]
        while len(row):
            gap = np.zeros(len(row))
            for i in range(points.shape[1]):
                x = points[row, i]
                gap += np.maximum(np.maximum(low[at, i] - x, x - high[at, i]), 0) ** 2
            near = gap <= bound[row]
            row, at = row[near], at[near]
            leaf = at >= inner
            rows.append(row[leaf])
            leaves.append(at[leaf] - inner)
            row, at = np.tile(row[~leaf], 2), branches[:, at[~leaf]].ravel()
        return np.concatenate(rows), np.concatenate(leaves)


def _with_leaf(df: DataFrame, tree: Tree) -> DataFrame:
    """Add ``leaf`` to rows with a column ``x``."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(leaf=tree.leaf_of(np.stack(pdf["x"])))

    return df.mapInPandas(place, df.withColumn("leaf", F.lit(0).cast("long")).schema)


def _group_codes(own: pd.Series, others: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Integers that are equal where the groups of both sides are; null equals nothing."""
    codes = pd.factorize(pd.concat([own, others]))[0]
    return np.where(codes[:len(own)] < 0, -2, codes[:len(own)]), codes[len(own):]


class _Cells:
    """Reference points of a leaf in small cells of a tree of their own."""

    def __init__(self, points: np.ndarray, groups: np.ndarray):
        self.tree = Tree(points, CELL_ROWS)
        cell = self.tree.leaf_of(points)
        order, sizes = np.argsort(cell, kind="stable"), np.bincount(cell, minlength=self.tree.leaves)
        first = np.cumsum(sizes) - sizes
        self.members = np.full((len(sizes), sizes.max()), -1)  # shorter cells end in -1
        self.members[cell[order], np.arange(len(order)) - first[cell[order]]] = order
        self.x = [np.where(self.members < 0, np.inf, points[self.members, i]) for i in range(points.shape[1])]
        self.groups = groups[self.members]
        self.low, self.high = self.tree.boxes(np.minimum.reduceat(points[order], first), np.maximum.reduceat(points[order], first))

    def distances(self, x: np.ndarray, groups: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Distance of each query to the members of its given cell; infinite to those of its own group."""
        total = np.zeros((len(x), self.members.shape[1]))
        for i, theirs in enumerate(self.x):
            total += (x[:, i, None] - theirs[cell]) ** 2
        total = np.sqrt(total)
        total[groups[:, None] == self.groups[cell]] = np.inf
        return total

    def bounds(self, x: np.ndarray, groups: np.ndarray, k: int) -> np.ndarray:
        """A distance within which each query has k neighbours here; infinite if there are fewer."""
        bound, cell = np.full(len(x), np.inf), self.tree.leaf_of(x)
        if self.members.shape[1] >= k:
            for some in self._blocks(len(x), 1):
                bound[some] = np.partition(self.distances(x[some], groups[some], cell[some]), k - 1, axis=1)[:, k - 1]
        few, cells = np.flatnonzero(~np.isfinite(bound)), len(self.members)
        if self.members.size >= k:
            for some in self._blocks(len(few), cells):  # too few in its own cell: all cells
                rows = few[some]
                total = self.distances(np.repeat(x[rows], cells, axis=0), np.repeat(groups[rows], cells), np.tile(np.arange(cells), len(rows)))
                bound[rows] = np.partition(total.reshape(len(rows), -1), k - 1, axis=1)[:, k - 1]
        return bound

    def nearest(self, x: np.ndarray, groups: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, distance, member) of each query's k nearest members within its bound, in this order."""
        bound = np.fmin(bound, self.bounds(x, groups, k))
        query, cell = self.tree.within(x, bound, self.low, self.high)
        found = [(query[:0], np.zeros(0), query[:0])]
        for some in self._blocks(len(query), 1):
            q, c = query[some], cell[some]
            total = self.distances(x[q], groups[q], c)
            row, column = np.nonzero((total <= bound[q, None]) & np.isfinite(total))
            found.append((q[row], total[row, column], self.members[c[row], column]))
        query, distance, member = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((member, distance, query))
        query, distance, member = query[order], distance[order], member[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[first], distance[first], member[first]

    def _blocks(self, rows: int, cells: int) -> Iterator[slice]:
        """Slices of so many rows that their distances to ``cells`` cells stay in a processor's cache."""
        step = max(1, (1 << 17) // (cells * self.members.shape[1]))
        return (slice(first, first + step) for first in range(0, rows, step))


def _nearest_within(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Function that adds to each query its k nearest of the given reference rows, ties to the smaller id."""

    def search(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        out = queries[["qid", "x", "apart", "leaf"]].copy()
        query, distance, ids = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        if len(queries) and len(refs):
            refs = refs.sort_values("rid")
            own_groups, groups = _group_codes(queries["apart"], refs["apart"])
            cells = _Cells(np.stack(refs["x"]), groups)
            query, distance, member = cells.nearest(np.stack(queries["x"]), own_groups, queries["bound"].to_numpy(), k)
            ids = refs["rid"].to_numpy()[member]
        ends = np.searchsorted(query, np.arange(len(queries) + 1))
        out["distances"] = [distance[a:b] for a, b in zip(ends, ends[1:])]
        out["rids"] = [ids[a:b] for a, b in zip(ends, ends[1:])]
        return out

    return search


def _searched(queries: DataFrame, refs: DataFrame, k: int) -> DataFrame:
    """Each (query, leaf) row with the k nearest reference rows of that leaf, as far as they lie within its ``bound``."""
    parts = queries.groupBy("leaf").agg(F.ceil(F.count("*") / TASK_QUERIES).cast("int").alias("parts"))
    q = queries.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("qid"), "parts").cast("int")).drop("parts")
    r = refs.join(parts, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    schema = queries.select("qid", "x", "apart", "leaf").withColumns(
        {"distances": F.array(F.lit(0.0)), "rids": F.array(F.lit(0).cast("long"))}).schema
    return q.groupBy("leaf", "part").cogroup(r.groupBy("leaf", "part")).applyInPandas(_nearest_within(k), schema)


def _boxes(refs: DataFrame, dims: int) -> DataFrame:
    """One row per leaf: its row count, its largest ``apart`` group, the only such group if there is one, and its bounding box."""
    low, high = ([f"{side}{i}" for i in range(dims)] for side in ("low", "high"))
    groups = refs.groupBy("leaf", "apart").agg(
        F.count("*").alias("n"), *[F.min(F.col("x")[i]).alias(c) for i, c in enumerate(low)],
        *[F.max(F.col("x")[i]).alias(c) for i, c in enumerate(high)])
    return groups.groupBy("leaf").agg(
        F.sum("n").alias("total"), F.coalesce(F.max(F.when(F.col("apart").isNotNull(), F.col("n"))), F.lit(0)).alias("largest"),
        F.when(F.count("*") == 1, F.first("apart")).alias("single"),
        F.array(*[F.min(c) for c in low]).alias("low"), F.array(*[F.max(c) for c in high]).alias("high"))


def _other_leaves(searched: DataFrame, refs: DataFrame, tree: Tree, k: int) -> DataFrame:
    """The queries once more for every other leaf that may hold one of their k nearest rows."""
    leaves = _boxes(refs, len(refs.select("x").first()["x"])).toPandas().sort_values("leaf")  # bounded by the sample
    number, total, largest = (leaves[c].to_numpy() for c in ("leaf", "total", "largest"))
    low, high = np.stack(leaves["low"]), np.stack(leaves["high"])
    lows, highs = np.full((tree.leaves, low.shape[1]), np.inf), np.full((tree.leaves, low.shape[1]), -np.inf)
    lows[number], highs[number] = low, high
    lows, highs = tree.boxes(lows, highs)
    place = np.zeros(tree.leaves, np.int64)
    place[number] = np.arange(len(number))

    def surely(x: np.ndarray) -> float:
        """A distance within which ``x`` has k neighbours, from the boxes that surely hold so many."""
        far = (np.maximum(np.abs(low - x), np.abs(x - high)) ** 2).sum(axis=1)
        order = np.argsort(far)
        enough = np.flatnonzero(np.cumsum((total - largest)[order]) >= k)
        return np.sqrt(far[order[enough[0]]]) if len(enough) else np.inf

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            step = max(1, (1 << 22) // len(number))
            for first in range(0, len(pdf), step):
                q = pdf.iloc[first:first + step]
                x, (group, single) = np.stack(q["x"]), _group_codes(q["apart"], leaves["single"])
                bound = np.array([d[-1] if len(d) == k else np.inf for d in q["distances"]])
                reach = bound.copy()
                for row in np.flatnonzero(np.isinf(bound)):  # too few in its own leaf
                    reach[row] = surely(x[row])
                row, leaf = tree.within(x, reach, lows, highs)
                wanted = (leaf != q["leaf"].to_numpy()[row]) & (group[row] != single[place[leaf]])
                row, leaf = row[wanted], leaf[wanted]
                yield q[["qid", "x", "apart"]].iloc[row].assign(leaf=leaf, bound=bound[row])

    return searched.mapInPandas(spread, searched.select("qid", "x", "apart", "leaf", F.lit(0.0).alias("bound")).schema)


def knn(queries: DataFrame, refs: DataFrame, qid: str, rid: str, x: str, k: int,
        apart: tuple[str, str] | None = None, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """The k nearest reference rows of every query: (qid, rank, rid, distance, r_<payload>...).

    ``queries`` has the integral key ``qid`` and the feature array ``x``; ``refs``
    has ``rid``, ``x`` and payload columns, which appear prefixed ``r_``.
    ``apart`` names an integral column of each side; rows that are equal in it are
    no neighbours (such as rows of the same fold).  Every query gets its exact k
    nearest, or all if fewer are eligible; ties go to the smaller ``rid``.  Rows
    whose features are null or hold a null or NaN take no part.
    """
    whole = F.col("x").isNotNull() & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v))
    side = lambda df, key, name, group: df.select(
        F.col(key).cast("long").alias(name), F.col(x).cast("array<double>").alias("x"),
        (F.col(group) if group else F.lit(None)).cast("string").alias("apart")).filter(whole)  # pandas would round long ids beside nulls
    payload = [c for c in refs.columns if c not in (rid, x)]
    # of equal points, no query needs more than k of a group, or 2k in all
    in_group = Window.partitionBy("x", "apart").orderBy("rid")
    in_all = Window.partitionBy("x").orderBy("rid")
    points = (side(refs, rid, "rid", apart and apart[1]).withColumn("_n", F.row_number().over(in_group)).filter(F.col("_n") <= k)
              .withColumn("_n", F.row_number().over(in_all)).filter(F.col("_n") <= 2 * k).drop("_n"))
    points = cut_lineage(points)
    n = points.count()
    if n == 0:
        found = side(queries, qid, "qid", None).select("qid", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("rid"),
                                                       F.lit(0.0).alias("distance")).limit(0)
    else:
        share = min(1.0, SAMPLE_ROWS / n)
        sample = points.filter(F.pmod(F.xxhash64("rid"), F.lit(1 << 30)) < int(share * (1 << 30))).select("x").toPandas()
        tree = Tree(np.stack(sample["x"]) if len(sample) else np.zeros((0, 1)), max(16, int(leaf_rows * share)))
        points = cut_lineage(_with_leaf(points, tree))
        unbound = _with_leaf(side(queries, qid, "qid", apart and apart[0]), tree).withColumn("bound", F.lit(float("inf")))
        own = cut_lineage(_searched(unbound, points, k))
        more = _searched(_other_leaves(own, points, tree, k), points, k)
        near = own.unionByName(more).select("qid", F.arrays_zip(F.col("distances").alias("distance"), F.col("rids").alias("rid")).alias("near"))
        nearest = near.groupBy("qid").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
        found = nearest.select("qid", F.posexplode("near").alias("pos", "of")).select(
            "qid", (F.col("pos") + 1).alias("rank"), "of.rid", "of.distance")
    found = found.select(F.col("qid").alias(qid), "rank", F.col("rid").alias(rid), "distance")
    if not payload:
        return found
    return found.join(refs.select(rid, *[F.col(c).alias(f"r_{c}") for c in payload]), rid).select(
        qid, "rank", rid, "distance", *[f"r_{c}" for c in payload])
