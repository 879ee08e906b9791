"""Symbol sequences per host: ordering, sliding n-grams, n-gram profiles and profile matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.operators.ordering import positions


def sequence_positions(df: DataFrame, unit: Sequence[str], order: Sequence[str | Column], bucket: Column,
                       name: str = "pos") -> DataFrame:
    """0-based position of each row in its unit's sequence (see ``ordering.positions``)."""
    return positions(df, unit, order, bucket, name)


def sliding_ngrams(df: DataFrame, unit: Sequence[str], pos: str, symbol: str, n: int = 2) -> DataFrame:
    """Overlapping n-grams (stride 1, no padding): one row per unit and start position.

    Each symbol is sent to the n grams that contain it, keyed by (unit, start); a
    gram is complete when all n symbols arrive.  The shuffle key includes the
    start position, so a host with a third of all flows still spreads evenly.
    """
    unit = list(unit)
    offsets = F.array(*[F.lit(j) for j in range(n)])
    parts = (df.select(*unit, F.col(pos).alias("_p"), F.col(symbol).alias("_s"), F.explode(offsets).alias("_j"))
             .withColumn("pos", F.col("_p") - F.col("_j")).filter(F.col("pos") >= 0))
    grams = parts.groupBy(*unit, "pos").agg(F.sort_array(F.collect_list(F.struct("_j", "_s"))).alias("_g"))
    return (grams.filter(F.size("_g") == n)
            .select(*unit, F.col("pos").cast("bigint").alias("pos"), F.col("_g._s").alias("gram")))


def ngram_profile(grams: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Relative frequency of each distinct gram in its unit (unsmoothed)."""
    unit = list(unit)
    counts = grams.groupBy(*unit, "gram").agg(F.count(F.lit(1)).alias("n"))
    # unit totals are one row per unit; joining them back keeps a busy host's grams spread out
    totals = counts.groupBy(*unit).agg(F.sum("n").alias("_total"))
    return counts.join(totals, unit).withColumn("freq", F.col("n") / F.col("_total")).drop("_total")


def profile_scores(profiles: DataFrame, group: Sequence[str], host: str, label: str) -> DataFrame:
    """Score of every label-1 unit's profile against every other unit of its group.

    score = sum over grams of f_profile * f_scored, i.e. the mean profile frequency
    over the scored unit's grams.  Shared grams are matched by an equi-join on
    (group, gram); pairs with nothing in common get 0 from the pair list, whose size
    is (label-1 units) x (units) per group -- the report has one row per pair.
    """
    group = list(group)
    prof = profiles.filter(F.col(label) == 1).select(*group, F.col(host).alias("profile_host"), "gram",
                                                     F.col("freq").alias("_fp"))
    scored = profiles.select(*group, F.col(host).alias("scored_host"), F.col(label).alias("scored_label"), "gram",
                             F.col("freq").alias("_fs"))
    not_self = ~((F.col("profile_host") == F.col("scored_host")) & (F.col("scored_label") == 1))
    shared = (prof.join(scored, [*group, "gram"]).filter(not_self)
              .groupBy(*group, "profile_host", "scored_host", "scored_label")
              .agg(F.sum(F.col("_fp") * F.col("_fs")).alias("score")))
    units = profiles.select(*group, host, label).distinct()
    pairs = (units.filter(F.col(label) == 1).select(*group, F.col(host).alias("profile_host"))
             .join(units.select(*group, F.col(host).alias("scored_host"), F.col(label).alias("scored_label")), group)
             .filter(not_self))
    return (pairs.join(shared, [*group, "profile_host", "scored_host", "scored_label"], "left")
            .withColumn("score", F.coalesce("score", F.lit(0.0))))


def pair_confusion(scores: DataFrame, group: Sequence[str], threshold: float) -> DataFrame:
    """Confusion over pairs: predicted when score > threshold, truth = the scored unit's label."""
    pred = (F.col("score") > threshold)
    truth = (F.col("scored_label") == 1)
    out = scores.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(truth, 1)).alias("n_true"),
        F.count(F.when(pred & truth, 1)).alias("tp"),
        F.count(F.when(pred & ~truth, 1)).alias("fp"),
        F.count(F.when(~pred & truth, 1)).alias("fn"),
        F.count(F.when(~pred & ~truth, 1)).alias("tn"))
    return out.withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("n_pairs"))
