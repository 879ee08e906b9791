"""Exact positions and order statistics that scale past one task per group.

A window ``row_number() over (partition by g order by o)`` sends a whole group to
one task, which fails when one plant, label or host holds a third of the data.
Both operators here cut each group into buckets of a monotone integer function
of the order key, rank rows only within a bucket (bounded work per task), and add
the bucket's offset from a small table of per-bucket counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_BUCKETS = 4096


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


ROWS_PER_BUCKET = 1 << 20


def integral_bucket(df: DataFrame, key: str, max_buckets: int = DEFAULT_MAX_BUCKETS,
                    rows_per_bucket: int = ROWS_PER_BUCKET):
    """Bucket function (Column -> Column) of an integral order key: equal-width ranges.

    The bucket count grows with the row count (about ``rows_per_bucket`` rows per
    bucket for a dense key, at least ``max_buckets`` buckets).  Only the key's min,
    max and the row count (three numbers) reach the Spark driver.
    """
    lo, hi, n = df.agg(F.min(key), F.max(key), F.count(key)).first()
    if lo is None:
        return lambda c: F.lit(0).cast("bigint")
    buckets = max(max_buckets, -(-int(n) // rows_per_bucket))
    width = max(1, -(-(int(hi) - int(lo) + 1) // buckets))
    return lambda c: F.floor((c - F.lit(int(lo))) / F.lit(width)).cast("bigint")


def positions(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
              bucket: Column, name: str = "pos", total: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``by`` group.

    ``order`` must be a total order within a group and ``bucket`` a non-decreasing
    integer function of it.  Rows are ranked inside (group, bucket) -- one shuffle,
    bounded per task -- and shifted by the count of earlier buckets of the group.
    ``total`` optionally adds the group's row count.
    """
    by = list(by)
    b = df.withColumn("_bkt", bucket)
    counts = b.groupBy(*by, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(F.asc_nulls_last("_bkt")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total:
        whole = Window.partitionBy(*by)
        offsets = offsets.withColumn(total, F.sum("_n").over(whole))
    offsets = offsets.drop("_n")
    local = F.row_number().over(Window.partitionBy(*by, "_bkt").orderBy(*_cols(order))) - 1
    # null-safe on the bucket: a null key forms its own bucket
    out = b.withColumn("_local", local).join(offsets.withColumnsRenamed({c: f"_o_{c}" for c in [*by, "_bkt"]}),
                                             [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in [*by, "_bkt"]])
    out = out.drop(*[f"_o_{c}" for c in [*by, "_bkt"]])
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_bkt", "_off", "_local")


def monotone_bucket(value: Column, resolution: int = 64) -> Column:
    """A non-decreasing integer bucket of any double: a signed log scale.

    Long-tailed values (bytes, durations) spread over thousands of buckets
    instead of piling into one.
    """
    v = value.cast("double")
    return F.floor(F.signum(v) * F.log1p(F.abs(v)) * F.lit(resolution)).cast("bigint")


def order_statistics(df: DataFrame, by: Sequence[str], value: str, targets: DataFrame,
                     resolution: int = 64, bucket_of=None, distinct_first: bool = True) -> DataFrame:
    """Exact k-th smallest values (0-based k) of ``value`` per ``by`` group.

    ``targets`` holds ``by`` columns plus ``k`` (bigint) and any label columns; the
    result adds ``stat`` -- the value at sorted position k (null values ignored).
    ``bucket_of`` maps the value column to a non-decreasing integer bucket
    (default: signed log scale); ``distinct_first=False`` skips counting distinct
    values, for keys that are unique anyway.

    Values are first counted per distinct value (map-side combined), then per
    signed-log bucket; only the buckets that contain a target position are ranked
    value by value.  No task sees more than one bucket's distinct values.
    """
    by = list(by)
    if not by:
        return order_statistics(df.withColumn("_all", F.lit(0)), ["_all"], value,
                                targets.withColumn("_all", F.lit(0)), resolution, bucket_of,
                                distinct_first).drop("_all")
    bucket_of = bucket_of or (lambda c: monotone_bucket(c, resolution))
    vals = df.filter(F.col(value).isNotNull())
    if distinct_first:
        vc = vals.groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    else:
        vc = vals.select(*by, F.col(value).alias("_v"), F.lit(1).cast("bigint").alias("_c"))
    vc = vc.withColumn("_bkt", bucket_of(F.col("_v")))
    per_bucket = vc.groupBy(*by, "_bkt").agg(F.sum("_c").alias("_bn"))
    before = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_boff", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    hit = (targets.join(per_bucket, by)
           .filter((F.col("k") >= F.col("_boff")) & (F.col("k") < F.col("_boff") + F.col("_bn"))))
    cand = vc.join(hit.select(*by, "_bkt", "_boff").distinct(), [*by, "_bkt"])
    upto = Window.partitionBy(*by, "_bkt").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_cum", F.col("_boff") + F.sum("_c").over(upto))
    # the k-th value is the first distinct value whose cumulative count exceeds k
    matched = (hit.drop("_bn", "_boff").join(cand.drop("_boff"), [*by, "_bkt"])
               .filter(F.col("_cum") > F.col("k"))
               .groupBy(*[c for c in hit.columns if c not in ("_bn", "_boff", "_bkt")])
               .agg(F.min("_v").alias("stat")))
    return matched
