"""Encodings: category codes, dummies, scaling, percentile bins and mixed-radix symbols.

Vocabularies, cuts and scaling statistics are fitted as small aggregated tables
and applied by join, so the same fitted table serves any later data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.functions.columns import col_
from tripwire.operators.ordering import order_statistics, positions

PREFIX_CHARS = 6


def category_codes(df: DataFrame, by: Sequence[str], cols: Mapping[str, Column | str],
                   null_as_value: bool = False) -> DataFrame:
    """Vocabulary table: (by..., column_name, value, code, radix).

    code = 0-based rank of the value among the distinct values of the column
    (binary text order); with ``null_as_value`` a null is one more value ranked
    last.  radix = number of codes.  Only distinct values are ranked, so the
    window holds a vocabulary, never the rows.
    """
    by = list(by)
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), col_(c).cast("string").alias("value"))
                      for name, c in cols.items()])
    vocab = df.select(*by, F.inline(cells)).distinct()
    if not null_as_value:
        vocab = vocab.filter(F.col("value").isNotNull())
    # ranks are taken within buckets of the value's first characters (a monotone key), so a
    # column with millions of distinct ids is never ranked in one task; nulls sort last
    ranked = positions(vocab, [*by, "column_name"], [F.asc_nulls_last("value")],
                       F.substring("value", 1, PREFIX_CHARS), "code", total="radix")
    return ranked


def percentile_cuts(df: DataFrame, by: Sequence[str], features: Sequence[str], bins: int = 5) -> DataFrame:
    """Cuts per (by..., feature): the values at 0-based sorted positions floor(p*N), p = i/bins.

    Exact order statistics, computed without sorting any group in one task.
    """
    by = list(by)
    long = df.select(*by, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                       F.col(f).cast("double").alias("value"))
                                             for f in features])))
    sizes = long.filter(F.col("value").isNotNull()).groupBy(*by, "feature").agg(F.count(F.lit(1)).alias("n"))
    ps = F.array(*[F.lit(i) for i in range(1, bins)])
    targets = sizes.select(*by, "feature", "n", F.explode(ps).alias("i")).withColumn(
        "k", F.floor(F.col("i") * F.col("n") / F.lit(bins)).cast("bigint"))
    stats = order_statistics(long, [*by, "feature"], "value", targets)
    return stats.groupBy(*by, "feature").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "stat"))), lambda s: s["stat"]).alias("cuts"))


def apply_bins(df: DataFrame, by: Sequence[str], id_cols: Sequence[str], features: Sequence[str],
               cuts: DataFrame) -> DataFrame:
    """Long rows (id..., feature, value, bin): bin = number of cuts strictly below the value."""
    by = list(by)
    long = df.select(*by, *id_cols, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                                  F.col(f).cast("double").alias("value"))
                                                        for f in features])))
    # one cuts row per (group, feature): a few hundred bytes per scenario
    joined = long.join(cuts, [*by, "feature"], "left")
    binned = F.size(F.filter(F.col("cuts"), lambda c: c < F.col("value"))).cast("int")
    return joined.withColumn("bin", binned).drop("cuts")


def mixed_radix(digits: Sequence[Column], radices: Sequence[Column]) -> Column:
    """sum(digit_i * prod(radix_j for j > i)): the first digit is the most significant."""
    code = F.lit(0).cast("bigint")
    for d, r in zip(digits, radices):
        code = code * r.cast("bigint") + d.cast("bigint")
    return code


def minmax_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """(x - min) / (max - min) over ``df``; a constant column gives 0.

    The fitted parameters are two numbers per column, brought to the Spark
    driver and applied as literals.
    """
    stats = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = df
    for c in cols:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None or hi is None or hi <= lo:
            scaled = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        out = out.withColumn(f"{c}{suffix}", scaled)
    return out
