"""Vectors of 0/1 dummies and raw numbers, kept short in tables and spread out only inside tasks.

A row holds the positions of its dummies and its numbers, so neither plans nor rows grow with
the number of categories.  Sums and projections are matrix products of one batch of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.session import ship_with_tasks

ship_with_tasks(__name__)

POSITIONS, NUMBERS = "_at", "_numbers"


def with_dummies(df: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with its vectors, and the features' names: one per observed category of each column, then the numbers."""
    cells = F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("value")) for c in categories])
    seen: dict[str, list[str]] = {c: [] for c in categories}
    for r in df.select(F.inline(cells)).filter(F.col("value").isNotNull()).distinct().collect():
        seen[r["col"]].append(r["value"])
    names, at = [], []
    width = sum(map(len, seen.values()))
    for c, values in sorted(seen.items()):
        if values:
            known = F.array(*[F.lit(v) for v in sorted(values)])
            at.append(F.coalesce(F.array_position(known, F.col(c).cast("string")) - 1 + len(names), F.lit(width)).cast("int"))
            names += [f"{c}_{v}" for v in sorted(values)]
    return df.withColumns({POSITIONS: F.array(*at).cast("array<int>"),
                           NUMBERS: F.array(*[F.col(c).cast("double") for c in numbers])}), [*names, *numbers]


def _vectors(batch: pa.RecordBatch, d: int) -> np.ndarray:
    """The batch's vectors as rows of a matrix; a missing number is NaN."""
    rows = batch.num_rows
    numbers = batch.column(NUMBERS).flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
    dummies = np.zeros((rows, d - numbers.shape[1] + 1))  # the last column takes missing categories
    at = batch.column(POSITIONS).flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
    dummies[np.arange(rows)[:, None], at] = 1
    return np.hstack([dummies[:, :-1], numbers])


def vector_moments(df: DataFrame, by: Sequence[str], d: int) -> dict[tuple, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per group: how often each feature is known, its sum, and the sums of products; missing numbers add nothing."""
    by = list(by)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple, list[np.ndarray]] = {}
        types: dict[str, pa.DataType] = {}
        for batch in batches:
            types = {c: batch.schema.field(c).type for c in by}
            x = _vectors(batch, d)
            keys = batch.select(by).to_pandas() if by else pd.DataFrame(index=range(len(x)))
            groups = keys.groupby(by).indices if by else {(): np.arange(len(x))}
            for key, rows in groups.items():
                known = ~np.isnan(x[rows])
                part = np.where(known, x[rows], 0.0)
                new = [known.sum(axis=0), part.sum(axis=0), part.T @ part]
                key = key if isinstance(key, tuple) else (key,)
                total[key] = [a + b for a, b in zip(total[key], new)] if key in total else new
        for key, (n, s, p) in total.items():
            columns = [pa.array([k] * d, types[c]) for k, c in zip(key, by)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(range(d), pa.int32()), pa.array(n, pa.int64()), pa.array(s), pa.array(list(p), pa.list_(pa.float64()))],
                names=[*by, "_a", "_n", "_s", "_p"])

    schema = T.StructType([*[df.schema[c] for c in by], T.StructField("_a", T.IntegerType()), T.StructField("_n", T.LongType()),
                           T.StructField("_s", T.DoubleType()), T.StructField("_p", T.ArrayType(T.DoubleType()))])
    parts = df.select(*by, POSITIONS, NUMBERS).mapInArrow(sums, schema)
    rows = parts.groupBy(*by, "_a").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"),
                                        F.array(*[F.sum(F.col("_p")[i]) for i in range(d)]).alias("_p")).collect()
    out: dict = {}
    for r in rows:
        n, s, p = out.setdefault(tuple(r[c] for c in by), (np.zeros(d), np.zeros(d), np.zeros((d, d))))
        n[r["_a"]], s[r["_a"]], p[r["_a"]] = r["_n"], r["_s"], r["_p"]
    return out


def project(df: DataFrame, axes: np.ndarray, name: str, centre: np.ndarray | None = None) -> DataFrame:
    """``df`` with each vector's coordinates on the columns of ``axes`` in place of the vector."""
    d = len(axes)
    middle = np.zeros(d) if centre is None else centre
    keep = [c for c in df.columns if c not in (POSITIONS, NUMBERS)]

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_vectors(batch, d) - middle) @ axes
            values = pa.array(found.ravel(), from_pandas=True)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * axes.shape[1], pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], lists], names=[*keep, name])

    return df.mapInArrow(coordinates, T.StructType([*[df.schema[c] for c in keep], T.StructField(name, T.ArrayType(T.DoubleType()))]))
