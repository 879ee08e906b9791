"""Nearest neighbours by vantage-point trees, one per shard of the vectors."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.session import cut_lineage

SHARD_VECTORS = 10_000
QUERY_BLOCK = 50_000
LEAF = 48


class Tree:
    """Vantage-point tree over the distinct vectors of a shard, with the ids that each stands for."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 0):
        order = np.argsort(ids, kind="stable")
        self.vectors, which = np.unique(vectors[order], axis=0, return_inverse=True)
        grouped = np.argsort(which.ravel(), kind="stable")
        self.ids = ids[order][grouped]
        self.first = np.append(0, np.cumsum(np.bincount(which.ravel())))
        self.nodes: list = []
        self._grow(np.arange(len(self.vectors)), np.random.default_rng(seed))

    def _grow(self, members: np.ndarray, rng: np.random.Generator) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        if len(members) <= LEAF:
            self.nodes[at] = (members, None)
            return at
        centre = members[rng.integers(len(members))]
        distance = distances(self.vectors[centre][None], self.vectors[members])[0]
        order = np.argsort(distance)
        half = len(members) // 2
        children = [(self._grow(members[part], rng), distance[part].min(), distance[part].max()) for part in (order[:half], order[half:])]
        self.nodes[at] = (centre, children)
        return at

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and numbers of the ``k`` nearest distinct vectors of each query."""
        best = np.full((len(queries), k), np.inf), np.full((len(queries), k), -1)
        smallest = np.append(self.ids[self.first[:-1]], np.iinfo(np.int64).max)

        def visit(node: int, who: np.ndarray) -> None:
            centre, children = self.nodes[node]
            if children is None:
                d = np.concatenate([best[0][who], distances(queries[who], self.vectors[centre])], axis=1)
                n = np.concatenate([best[1][who], np.broadcast_to(centre, (len(who), len(centre)))], axis=1)
                order = np.lexsort((smallest[n], d), axis=1)[:, :k]
                best[0][who], best[1][who] = np.take_along_axis(d, order, 1), np.take_along_axis(n, order, 1)
                return
            d = distances(queries[who], self.vectors[centre][None])[:, 0]
            least = [np.maximum(np.maximum(low - d, d - high), 0) for _, low, high in children]
            inner = least[0] <= least[1]
            for near in (True, False):  # each query goes to its nearer side first
                for side in (0, 1):
                    goes = inner == ((side == 0) == near)
                    goes &= least[side] * factor * (1 - 1e-12) <= best[0][who][:, -1]
                    if goes.any():
                        visit(children[side][0], who[goes])

        if len(self.vectors):
            visit(0, np.arange(len(queries)))
        return best


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``, in double precision."""
    return np.sqrt(((a[:, None, :].astype(float) - b[None].astype(float)) ** 2).sum(2))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query but itself: ``query_id``, ``rank``, ``vec_id``, ``score`` (the distance).

    Branches that can't hold a nearer vector are skipped; a ``factor`` over one
    skips more of them and may miss neighbours, one is exact.  Ties go to the
    smaller key.  Vectors that are null, zero, or hold null or non-finite components
    take no part, nor do rows without a key; vectors of other lengths than the
    query's aren't compared with it.
    """
    usable = f"""`{key}` is not null and size(`{vector}`) > 0 and exists(`{vector}`, x -> x <> 0)
                 and forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    clean = lambda df: df.filter(usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                                                F.size(vector).alias("width"))
    rows, asked = clean(vectors), clean(queries)
    shards = max(1, -(-rows.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        tree = Tree(group["id"].to_numpy(), np.stack(group["v"].to_numpy()))
        return pd.DataFrame({"width": [int(group["width"].iloc[0])], "tree": [pickle.dumps(tree.__dict__)]})

    trees = cut_lineage(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
                        .groupBy("width", "shard").applyInPandas(build, "width int, tree binary"))
    found = None
    for b in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)) == b).dropDuplicates(["id"]).collect()
        widths = {w: ([r.id for r in block if r.width == w], np.array([r.v for r in block if r.width == w])) for w in {r.width for r in block}}
        shared = vectors.sparkSession.sparkContext.broadcast(widths)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for width, data in zip(batch["width"], batch["tree"]):
                    tree = Tree.__new__(Tree)
                    tree.__dict__.update(pickle.loads(data))
                    ids, points = shared.value.get(width, ([], []))
                    for at in range(0, len(ids), 256):
                        distance, number = tree.search(points[at:at + 256], k + 1, factor)
                        out = [(q, int(i), float(d)) for q, ds, ns in zip(ids[at:at + 256], distance, number) for d, n in zip(ds, ns)
                               if n >= 0 for i in tree.ids[tree.first[n]:min(tree.first[n + 1], tree.first[n] + k + 1)] if i != q]
                        yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

        part = trees.mapInPandas(search, "query_id long, vec_id long, score double")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
