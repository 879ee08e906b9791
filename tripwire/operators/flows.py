"""Flow count features: two-level counts, MINDS-style neighbourhood counts, host roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nested_counts(flows: DataFrame, by: Sequence[str], families: dict[str, tuple[str, str]]) -> DataFrame:
    """Per family (key, subkey) pair counts and per-key totals.

    Counting is one map-side combined aggregation over all families at once; the
    per-key total is a window over the aggregated pairs, whose size per key is
    bounded by the number of distinct subkeys (ports), not by the key's flows.
    """
    by = list(by)
    cells = F.array(*[F.struct(F.lit(name).alias("family"), F.col(k).alias("key"), F.col(s).alias("subkey"))
                      for name, (k, s) in families.items()])
    pairs = (flows.select(*by, F.inline(cells))
             .groupBy(*by, "family", "key", "subkey").agg(F.count(F.lit(1)).alias("n_pair")))
    per_key = Window.partitionBy(*by, "family", "key")
    return pairs.withColumn("n_key", F.sum("n_pair").over(per_key))


def neighbourhood_counts(flows: DataFrame, by: Sequence[str], features: dict[str, Sequence[str]]) -> DataFrame:
    """Per flow, the number of flows in its group sharing each listed key (itself included).

    Aggregate-then-join: each count table has one row per key, so a hot key (a
    resolver taking a tenth of the flows) is one row; the join back is split by
    adaptive skew handling or broadcast when the table is small.
    """
    by = list(by)
    out = flows
    for name, keys in features.items():
        counts = flows.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, [*by, *keys], "left")
    return out


def host_rollup(df: DataFrame, host: Sequence[str], flag: str, prefix: str = "") -> DataFrame:
    """A host is positive if any of its rows is: one row per host with flows and positives."""
    return df.groupBy(*host).agg(
        F.count(F.lit(1)).alias(f"{prefix}n_flows"),
        F.sum(flag).cast("bigint").alias(f"{prefix}n_pos"),
        F.max(flag).cast("int").alias(f"{prefix}host_{flag}"))
