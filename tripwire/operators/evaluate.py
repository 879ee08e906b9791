"""Detection metrics: confusion counts and rates, ROC and PR curves, areas, threshold sweeps.

Curves are built from per-score counts (one aggregation) and running totals over
the distinct scores.  These are summed within ranges of scores and shifted by the
totals of the higher ranges, so no task holds all distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.columns import safe_ratio
from tripwire.operators.ordering import monotone_bucket

RANGES_PER_UNIT = 4096


def confusion_counts(df: DataFrame, truth: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """n, tp, fp, fn, tn per group (positive class 1)."""
    t, p = F.col(truth) == 1, F.col(pred) == 1
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(t & p, 1)).alias("tp"), F.count(F.when(~t & p, 1)).alias("fp"),
        F.count(F.when(t & ~p, 1)).alias("fn"), F.count(F.when(~t & ~p, 1)).alias("tn"))


def rates(counts: DataFrame, extended: bool = False) -> DataFrame:
    """Accuracy, precision, recall, F1 (and with ``extended`` specificity, NPV, prevalence,
    balanced accuracy, Cohen's kappa); any 0/0 gives 0."""
    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn", "n"))
    out = counts.withColumns({
        "accuracy": safe_ratio(tp + tn, n),
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    })
    if extended:
        pe = safe_ratio((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
        out = out.withColumns({
            "specificity": safe_ratio(tn, tn + fp),
            "npv": safe_ratio(tn, tn + fn),
            "prevalence": safe_ratio(tp + fn, n),
        }).withColumns({
            "balanced_accuracy": (F.col("recall") + F.col("specificity")) / 2,
            "kappa": safe_ratio(F.col("accuracy") - pe, 1 - pe),
        })
    return out


def score_counts(df: DataFrame, truth: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: positives and negatives with exactly that score."""
    return df.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(
        F.count(F.when(F.col(truth) == 1, 1)).alias("_pos"), F.count(F.when(F.col(truth) != 1, 1)).alias("_neg"))


def roc_points(df: DataFrame, truth: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp (rows with score >= threshold), tpr, fpr per distinct score."""
    by = list(by)
    keys = [*by, "_range"]
    sc = score_counts(df, truth, score, by).withColumn("_range", monotone_bucket(F.col("threshold"), RANGES_PER_UNIT))
    higher = Window.partitionBy(*by).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    totals = sc.groupBy(*keys).agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")).select(
        *[F.col(c).alias(f"_of_{c}") for c in keys],
        F.coalesce(F.sum("_p").over(higher), F.lit(0)).alias("_tp"), F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_fp"),
        F.sum("_p").over(whole).alias("P"), F.sum("_n").over(whole).alias("N"))
    down = Window.partitionBy(*keys).orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    sums = sc.withColumn("tp", F.sum("_pos").over(down)).withColumn("fp", F.sum("_neg").over(down))
    return (sums.join(totals, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys])
            .withColumn("tp", F.col("tp") + F.col("_tp")).withColumn("fp", F.col("fp") + F.col("_fp"))
            .withColumn("tpr", safe_ratio("tp", "P")).withColumn("fpr", safe_ratio("fp", "N"))
            .drop("_range", "_tp", "_fp", *[f"_of_{c}" for c in keys]))


def auc(df: DataFrame, truth: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the ROC curve from (0,0); tied scores count half. Null if a class is empty."""
    by = list(by)
    pts = roc_points(df, truth, score, by)
    before = safe_ratio(F.col("tp") - F.col("_pos"), F.col("P"))  # the rate at the next higher score
    area = F.sum(safe_ratio("_neg", "N") * (F.col("tpr") + before) / 2)
    out = pts.groupBy(*by).agg(area.alias("_a"), F.first("P").alias("n_pos"), F.first("N").alias("n_neg"))
    return out.withColumn("auc", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_a"))).drop("_a")


def pr_points(df: DataFrame, truth: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at every distinct score threshold."""
    pts = roc_points(df, truth, score, by)
    return (pts.withColumn("precision", safe_ratio("tp", F.col("tp") + F.col("fp")))
            .withColumn("recall", safe_ratio("tp", "P")))


def average_precision_step(df: DataFrame, truth: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Sum over thresholds (decreasing) of (recall_i - recall_{i-1}) * precision_i, recall_0 = 0."""
    by = list(by)
    pts = pr_points(df, truth, score, by)
    step = safe_ratio("_pos", "P") * F.col("precision")
    return pts.withColumn("_s", step).groupBy(*by).agg(F.coalesce(F.sum("_s"), F.lit(0.0)).alias("ap_step"))


def trapezoid_ap(precision: Column, recall: Column, prevalence: Column) -> Column:
    """Area under (0,1), (R,P), (1,prevalence): the figure logged for hard predictions."""
    return (1 - recall) * (precision + prevalence) / 2 + recall * (1 + precision) / 2


def threshold_confusion(df: DataFrame, truth: str, score: str, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts and four rates per threshold, flagging score >= threshold.

    Each row is counted into its score bucket on the threshold grid once, and
    cumulative sums over the grid (one row per threshold) give every
    threshold's counts.
    """
    grid = sorted(thresholds)
    arr = F.array(*[F.lit(float(t)) for t in grid])
    # index of the largest threshold <= score (or -1): rows flagged at thresholds 0..idx
    idx = F.size(F.filter(arr, lambda t: t <= F.col(score))) - 1
    per = df.groupBy(idx.alias("_idx")).agg(
        F.count(F.when(F.col(truth) == 1, 1)).alias("_pos"), F.count(F.when(F.col(truth) != 1, 1)).alias("_neg"))
    spark = df.sparkSession
    # grid rows -1 .. len-1; row -1 holds the rows below every threshold
    ths = spark.createDataFrame([(i, float(grid[i]) if i >= 0 else None) for i in range(-1, len(grid))],
                                "_idx int, threshold double")
    full = ths.join(per, "_idx", "left").fillna(0, ["_pos", "_neg"])
    down = Window.orderBy(F.desc("_idx")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    out = (full.withColumn("tp", F.sum("_pos").over(down)).withColumn("fp", F.sum("_neg").over(down))
           .withColumn("fn", F.sum("_pos").over(whole) - F.col("tp"))
           .withColumn("tn", F.sum("_neg").over(whole) - F.col("fp"))
           .filter(F.col("_idx") >= 0))
    return out.select("threshold", F.col("tp").cast("bigint"), F.col("fp").cast("bigint"),
                      F.col("fn").cast("bigint"), F.col("tn").cast("bigint"),
                      safe_ratio("tp", F.col("tp") + F.col("fn")).alias("tpr"),
                      safe_ratio("fp", F.col("fp") + F.col("tn")).alias("fpr"),
                      safe_ratio("tn", F.col("fp") + F.col("tn")).alias("tnr"),
                      safe_ratio("fn", F.col("tp") + F.col("fn")).alias("fnr"))
