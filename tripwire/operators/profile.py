"""Profiling aggregates: value counts, rates, box statistics, per-entity summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.columns import col_, safe_ratio
from tripwire.operators.ordering import order_statistics


def unpivot_dims(df: DataFrame, dims: Mapping[str, Column | str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and dimension: (``keep``..., dimension, value as text).

    Lets one scan and one aggregation serve every dimension at once.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("dimension"), col_(expr).cast("string").alias("value"))
                      for name, expr in dims.items()])
    return df.select(*keep, F.inline(cells))


def value_counts(df: DataFrame, dims: Mapping[str, Column | str]) -> DataFrame:
    """Rows per (dimension, non-null value)."""
    return (unpivot_dims(df, dims).filter(F.col("value").isNotNull())
            .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n")))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per class and their share of all rows."""
    total = Window.partitionBy()
    return (df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("share", F.col("n") / F.sum("n").over(total)))


def rate_by(df: DataFrame, dims: Mapping[str, Column | str], flag: str,
            keep_zero: bool = False) -> DataFrame:
    """Share of ``flag`` = 1 per (dimension, non-null value), ranked within the dimension.

    Values without any flagged row are dropped unless ``keep_zero``.  Rank: rate
    descending, then flagged count descending, then value ascending.
    """
    rows = unpivot_dims(df, dims, keep=[flag]).filter(F.col("value").isNotNull())
    agg = rows.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(flag).cast("bigint").alias("n_fraud"))
    if not keep_zero:
        agg = agg.filter(F.col("n_fraud") > 0)
    agg = agg.withColumn("fraud_rate", safe_ratio("n_fraud", "n_rows"))
    w = Window.partitionBy("dimension").orderBy(F.desc("fraud_rate"), F.desc("n_fraud"), F.asc("value"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles (linear interpolation at p*(n-1)), 1.5 IQR whiskers and outlier counts per group.

    Quartiles come from exact order statistics, so no group is gathered into one
    task; whiskers and outliers are one more aggregate against the group fences.
    """
    base = df.filter(F.col(value).isNotNull())
    sizes = base.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                                 F.min(value).cast("double").alias("min_amount"),
                                 F.max(value).cast("double").alias("max_amount"))
    probs = F.array(*[F.struct(F.lit(name).alias("q"), F.lit(p).alias("p")) for name, p in
                      (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    pos = (sizes.select(by, "n", F.inline(probs))
           .withColumn("h", F.col("p") * (F.col("n") - 1))
           .withColumn("k_lo", F.floor("h").cast("bigint")).withColumn("k_hi", F.ceil("h").cast("bigint")))
    targets = (pos.select(by, "q", F.col("k_lo").alias("k"))
               .unionByName(pos.select(by, "q", F.col("k_hi").alias("k"))).distinct())
    stats = order_statistics(base, [by], value, targets)
    lo = stats.select(by, "q", F.col("k").alias("k_lo"), F.col("stat").alias("v_lo"))
    hi = stats.select(by, "q", F.col("k").alias("k_hi"), F.col("stat").alias("v_hi"))
    quart = (pos.join(lo, [by, "q", "k_lo"]).join(hi, [by, "q", "k_hi"])
             .withColumn("qv", F.col("v_lo") + (F.col("h") - F.col("k_lo")) * (F.col("v_hi") - F.col("v_lo")))
             .groupBy(by).pivot("q", ["q1", "median", "q3"]).agg(F.first("qv")))
    fences = (quart.withColumn("iqr", F.col("q3") - F.col("q1"))
              .withColumn("lo_fence", F.col("q1") - 1.5 * F.col("iqr"))
              .withColumn("hi_fence", F.col("q3") + 1.5 * F.col("iqr")))
    # one fence row per group; adaptive execution broadcasts it when it is small
    whisk = (base.join(fences.select(by, "lo_fence", "hi_fence"), by)
             .groupBy(by).agg(
                 F.min(F.when(F.col(value) >= F.col("lo_fence"), F.col(value))).cast("double").alias("lower_whisker"),
                 F.max(F.when(F.col(value) <= F.col("hi_fence"), F.col(value))).cast("double").alias("upper_whisker"),
                 F.sum(F.when((F.col(value) < F.col("lo_fence")) | (F.col(value) > F.col("hi_fence")), 1)
                       .otherwise(0)).cast("bigint").alias("n_outliers")))
    return sizes.join(fences, by).join(whisk, by)


def daily_counts(df: DataFrame, date_col: str, flag: str) -> DataFrame:
    return df.groupBy(date_col).agg(F.count(F.lit(1)).alias("n"), F.sum(flag).cast("bigint").alias("n_fraud"))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values and null rows per column, in one pass per column set."""
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    cells = df.select(F.inline(F.array(*rows)))
    nulls = cells.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null"))
    distinct = (cells.filter(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    return (nulls.join(distinct, "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"), "n_null"))


def histogram(df: DataFrame, by: str, value: str, decimals: int = 9) -> DataFrame:
    """Equal-width histogram of ``value`` per ``by`` group: bin, lower, upper and n of every bin that holds values.

    The bin width is the smaller of the Sturges and Freedman-Diaconis widths, or the first where
    the quartiles are equal.  Bins hold lower <= value < upper, the last one its upper edge too;
    values and edges are rounded.  A group of equal values gets one bin of width 1 around them.
    """
    df = df.select(by, F.round(value, decimals).alias("_x")).filter("_x is not null")
    s = box_stats(df, by, "_x")
    span = F.col("max_amount") - F.col("min_amount")
    sturges = span / (F.log2("n") + 1)
    fd = 2 * F.col("iqr") * F.pow("n", F.lit(-1 / 3))
    ratio = F.try_divide(span, F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges))
    whole = F.round(ratio)
    bins = F.when(span == 0, 1).otherwise(F.greatest(F.lit(1), F.when(F.abs(ratio - whole) <= 1e-9, whole).otherwise(F.ceil(ratio))))
    pad = F.when(span == 0, 0.5).otherwise(0.0)
    s = s.select(by, bins.cast("int").alias("_bins"), (F.col("min_amount") - pad).alias("_lo"), (F.col("max_amount") + pad).alias("_hi"))

    def edge(i):
        return F.when(i == F.col("_bins"), F.col("_hi")).otherwise(
            F.round(F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / F.col("_bins"), decimals))

    near = F.floor((F.col("_x") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.col("_bins"))
    b = F.col("_b")
    placed = df.join(s, by).withColumn("_b", F.least(near, F.col("_bins") - 1).cast("int"))
    placed = placed.withColumn("bin", F.when(F.col("_x") < edge(b), b - 1).when(
        (F.col("_x") >= edge(b + 1)) & (b + 1 < F.col("_bins")), b + 1).otherwise(b))  # rounding moved an edge past the value
    return placed.groupBy(by, "bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper")).agg(
        F.count("*").alias("n"))
