"""Cross-validation folds: contiguous runs of each class in a fixed order (unshuffled stratified k-fold)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.operators.ordering import integral_bucket, positions


def stratified_folds(df: DataFrame, by: Sequence[str], label: str, order: str, k: int,
                     name: str = "fold") -> DataFrame:
    """Unshuffled stratified folds: each class, in ``order``, cut into k contiguous runs.

    With c rows in a class, folds 0 .. (c mod k)-1 get floor(c/k)+1 rows and the
    rest floor(c/k).  ``order`` must be an integral key, unique within a class.
    """
    keyed = [*by, label]
    ranked = positions(df, keyed, [order], integral_bucket(df, order)(F.col(order)), "_pos", total="_c")
    q = F.floor(F.col("_c") / k)
    r = F.col("_c") % k
    big = r * (q + 1)
    fold = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1))).otherwise(
        r + F.floor((F.col("_pos") - big) / F.when(q > 0, q).otherwise(F.lit(1))))
    return ranked.withColumn(name, fold.cast("int")).drop("_pos", "_c")
