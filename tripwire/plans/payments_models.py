"""Fraud models and their evaluation: encodings, folds, resampling, classifiers, metrics.

The evaluation jobs score stand-ins with exact answers (amount as a score, a
country-mismatch rule as a hard prediction) so the curve and metric code is
checked against SQL; the model jobs produce out-of-fold scores for every
payment from ten unshuffled stratified folds.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions import columns as C
from tripwire.operators import dummies as D
from tripwire.operators import encode as E
from tripwire.operators import evaluate as V
from tripwire.operators import models as M
from tripwire.operators.anomaly import pca_components
from tripwire.operators.classify import stratified_folds as folds_of
from tripwire.operators.neighbours import knn
from tripwire.plans.payments_profile import _BASE_SQL
from tripwire.session import cut_lineage, run_concurrently, stage_path
from tripwire.sources.payments import fraud_base, payment_base, usable_base
from tripwire.sources.store import append_run_log, export_feature_text

FOLDS = 10
KNN_K = 5
SWEEP_K = (4, 5)
FOREST_SIZES = (10, 12, 14, 16, 18)
HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 42
ONE_HOT_COLUMNS = ("issuercountrycode", "txvariantcode", "currencycode", "shoppercountrycode", "shopperinteraction",
                   "cardverificationcodesupplied", "cvc_code", "accountcode", "creation_hour", "creation_weekday",
                   "creation_month", "creation_day")
LABEL_COLUMNS = ("issuercountrycode", "txvariantcode", "currencycode", "shoppercountrycode", "shopperinteraction",
                 "accountcode", "card_id", "ip_id", "mail_id")

_FRAUD_SQL = f"""WITH {_BASE_SQL}, f AS (SELECT * FROM cal WHERE simple_journal <> 'Refused')"""


# ------------------------------------------------------------------ encodings

def _dummy_rows(base: DataFrame) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("value")) for c in ONE_HOT_COLUMNS])
    return (base.select("txid", F.inline(cells)).filter(F.col("value").isNotNull())
            .select("txid", F.concat(F.col("col"), F.lit("_"), F.col("value")).alias("feature")))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sparse dummies: one (payment, feature) row per non-null encoded value, no category dropped."""
    return _dummy_rows(payment_base(spark, root, refused=False))


ONE_HOT_ENCODE_SQL = f"""{_FRAUD_SQL}
{' UNION ALL '.join(f"SELECT txid, '{c}_' || CAST({c} AS VARCHAR) AS feature FROM f WHERE {c} IS NOT NULL"
                    for c in ONE_HOT_COLUMNS)}"""


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """0-based rank of each category among its column's sorted distinct values."""
    vocab = E.category_codes(payment_base(spark, root), [], {c: c for c in LABEL_COLUMNS})
    return vocab.select("column_name", "value", "code")


LABEL_ENCODE_SQL = f"""WITH {_BASE_SQL}, u AS (
  {' UNION ALL '.join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM base WHERE {c} IS NOT NULL"
                      for c in LABEL_COLUMNS)})
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS code FROM u"""


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Amount and issuer id scaled to [0, 1] over the payment base."""
    base = payment_base(spark, root).withColumn("amount", F.col("amount").cast("double"))
    out = E.minmax_scale(base, ["amount", "card_issuer_identifier"])
    return out.select("txid", F.col("amount_scaled"), F.col("card_issuer_identifier_scaled").alias("issuer_scaled"))


MINMAX_SCALE_SQL = f"""WITH {_BASE_SQL}, s AS (SELECT min(amount) a0, max(amount) a1, min(bin) b0, max(bin) b1 FROM base)
SELECT txid, CASE WHEN a1 > a0 THEN (amount - a0) / (a1 - a0) ELSE 0.0 END AS amount_scaled,
  CASE WHEN b1 > b0 THEN (bin - b0) / (b1 - b0) ELSE 0.0 END AS issuer_scaled FROM base, s"""


def folded_base(spark: SparkSession, root: str) -> DataFrame:
    """Fraud base with its ten stratified folds."""
    return folds_of(fraud_base(spark, root), [], "label", "txid", FOLDS)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Ten unshuffled stratified folds: each class in txid order cut into contiguous runs."""
    return folded_base(spark, root).select("txid", "label", "fold")


STRATIFIED_FOLDS_SQL = f"""{_FRAUD_SQL}, r AS (
  SELECT txid, fraud AS label, row_number() OVER (PARTITION BY fraud ORDER BY txid) - 1 AS pos,
    count(*) OVER (PARTITION BY fraud) AS c FROM f
), q AS (SELECT *, c // {FOLDS} AS qq, c % {FOLDS} AS rr FROM r)
SELECT txid, CAST(label AS INTEGER) AS label,
  CAST(CASE WHEN pos < rr * (qq + 1) THEN pos // (qq + 1) ELSE rr + (pos - rr * (qq + 1)) // greatest(qq, 1) END
       AS INTEGER) AS fold FROM q"""


def holdout(df: DataFrame, idc: str, fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Seeded hash split on the id alone: reruns and repartitioning give the same rows."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(idc)), F.lit(1 << 53)) / float(1 << 53)
    return df.withColumn("split", F.when(u < fraction, "test").otherwise("train"))


def random_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """About 20% of payments held out for testing, chosen by a seeded hash of txid."""
    return holdout(payment_base(spark, root), "txid").select("txid", "split")


# ------------------------------------------------------------------ features

def knn_features(spark: SparkSession, root: str) -> DataFrame:
    """Folded base with ``x``: min-max scaled amount, issuer id, CVC code (null 0) and UTC hour."""
    base = folded_base(spark, root).withColumns({
        "_a": F.col("amount").cast("double"), "_b": F.col("card_issuer_identifier"),
        "_c": F.coalesce(F.col("cvc_code"), F.lit(0)).cast("double"), "_h": F.col("creation_hour").cast("double")})
    scaled = E.minmax_scale(base, ["_a", "_b", "_c", "_h"])
    return scaled.withColumn("x", F.array("_a_scaled", "_b_scaled", "_c_scaled", "_h_scaled")).drop(
        "_a", "_b", "_c", "_h", "_a_scaled", "_b_scaled", "_c_scaled", "_h_scaled")


def dummy_features(base: DataFrame) -> tuple[DataFrame, int]:
    """``base`` with one 0/1 dummy per observed category of the encoded columns and two raw numbers; how many features these are."""
    out, names = D.with_dummies(base, ONE_HOT_COLUMNS, ("amount", "card_issuer_identifier"))
    return out, len(names)


def pca_project_payments(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Centred dummy-and-amount vectors projected on their top principal components."""
    base, d = dummy_features(payment_base(spark, root, refused=False))
    base = base.select("txid", D.POSITIONS, D.NUMBERS)
    moments = D.vector_moments(base, [], d)
    if not moments:
        return spark.createDataFrame([], "txid bigint, scores array<double>")
    known, sums, products = moments[()]
    n = known.max()
    cov = (products - n * np.outer(sums / n, sums / n)) / max(n - 1, 1)
    _, vecs, _ = pca_components(cov)
    return D.project(base, vecs[:, :k], "scores", sums / np.maximum(known, 1))


def lda_project(spark: SparkSession, root: str) -> DataFrame:
    """Fisher discriminant axis of the encoded features (pseudo-inverse of the pooled scatter)."""
    base, d = dummy_features(payment_base(spark, root, refused=False).withColumn("label", C.is_fraud("simple_journal")))
    base = base.select("txid", "label", D.POSITIONS, D.NUMBERS)
    axis = M.fisher_axis(_class_sums(base.withColumn("_fold", F.lit(0)), "_fold", d), d)
    return D.project(base, axis[:, None], "_z").select("txid", "label", F.col("_z")[0].alias("z"))


def _class_sums(base: DataFrame, fold: str, d: int) -> dict:
    """{(fold, label): (rows, sums, sums of products)} of the encoded features."""
    return {key: (known.max(), sums, products) for key, (known, sums, products) in D.vector_moments(base, [fold, "label"], d).items()}


# ------------------------------------------------------------------ classifiers

def _out(df: DataFrame) -> DataFrame:
    return df.select("txid", F.col("fold").cast("int"), F.col("label").cast("int"), F.col("score").cast("double"),
                     (F.col("score") > 0.5).cast("int").alias("prediction"))


def _voted(feats: DataFrame, neigh: DataFrame, k: int) -> DataFrame:
    """Every payment with its neighbours' vote; 0 where no other fold has a payment."""
    return feats.join(M.vote(neigh, "txid", k), "txid", "left").fillna(0.0, ["score"])


def knn_classify_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold share of fraud among the five nearest payments of the other folds."""
    return _neighbour_scores(knn_features(spark, root))


def _neighbour_scores(feats: DataFrame) -> DataFrame:
    return _out(_voted(feats, M.knn_scores(feats, "txid", "x", "fold", "label", KNN_K), KNN_K))


def _one(df: DataFrame) -> DataFrame:
    """Key a one-row aggregate so two of them can be put side by side with an equi-join."""
    return df.withColumn("_one", F.lit(1))


def _metrics_row(scored: DataFrame) -> DataFrame:
    counts = V.rates(V.confusion_counts(scored, "label", "prediction"))
    area = V.auc(scored, "label", "score").select("auc")
    return _one(counts).join(_one(area), "_one").drop("_one")


def knn_parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Pooled out-of-fold metrics of the neighbour vote for k = 4 and 5 (one neighbour search)."""
    feats = knn_features(spark, root)
    neigh = M.knn_scores(feats, "txid", "x", "fold", "label", max(SWEEP_K))
    parts = []
    for k in SWEEP_K:
        scored = _out(_voted(feats, neigh, k))
        parts.append(_metrics_row(scored).select(F.lit(k).alias("k"), "n", "tp", "fp", "fn", "tn", "precision",
                                                 "recall", "f1", "auc"))
    return parts[0].unionByName(parts[1])


def lda_classify_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold posteriors of a shared-covariance Gaussian classifier, ten models from one pass."""
    feats = knn_features(spark, root)
    params = M.linear_discriminants(M.class_moments(feats, "x", "fold", "label"), range(FOLDS), 4)
    return _out(M.score_linear(feats, "x", "fold", params))


def gaussian_nb_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold posteriors of Gaussian naive Bayes with empirical priors."""
    return _naive_bayes_scores(knn_features(spark, root))


def _naive_bayes_scores(feats: DataFrame) -> DataFrame:
    params = M.gaussian_nb_params(M.class_moments(feats, "x", "fold", "label"), range(FOLDS), 4)
    return _out(M.score_gaussian_nb(feats, "x", "fold", params))


def _tree_scores(feats: DataFrame, make) -> DataFrame:
    return _out(M.mllib_fold_scores(feats.select("txid", "fold", "label", "x"), "x", "fold", "label", range(FOLDS), make))


def decision_tree_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold leaf fraud shares of a Gini tree (depth cap 30) per fold."""
    return _tree_scores(knn_features(spark, root), M.decision_tree)


def gradient_boost_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold scores of 100 rounds of depth-3 boosted trees at rate 0.1 (logistic loss)."""
    return _tree_scores(knn_features(spark, root), M.gradient_boost)


def random_forest_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Pooled metrics of seeded forests of 10 to 18 trees (first n trees of one 18-tree forest per fold)."""
    feats = knn_features(spark, root)
    scored = M.forest_vote_scores(feats.select("fold", "label", "x"), "x", "fold", "label", range(FOLDS), FOREST_SIZES).cache()
    parts = []
    for n in FOREST_SIZES:
        s = scored.withColumn("score", F.col(f"score_{n}")).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
        parts.append(_metrics_row(s).select(F.lit(n).alias("trees"), "n", "tp", "fp", "fn", "tn", "precision",
                                            "recall", "f1", "auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def soft_vote_ensemble_cv(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the neighbour, tree, naive Bayes and boosting scores (soft voting)."""
    feats = cut_lineage(knn_features(spark, root).select("txid", "fold", "label", "x"))
    members = [_neighbour_scores(feats), _tree_scores(feats, M.decision_tree), _naive_bayes_scores(feats),
               _tree_scores(feats, M.gradient_boost)]
    base = None
    for i, scored in enumerate(members):
        s = scored.select("txid", "fold", "label", F.col("score").alias(f"_m{i}"))
        base = s if base is None else base.join(s.drop("fold", "label"), "txid")
    ms = F.array(*[F.col(f"_m{i}") for i in range(len(members))])
    out = base.withColumn("member_scores", ms).withColumn(
        "score", F.aggregate(ms, F.lit(0.0), lambda a, b: a + b) / len(members))
    return out.select("txid", "fold", "label", "member_scores", "score",
                      (F.col("score") > 0.5).cast("int").alias("prediction"))


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Fraud base balanced with synthetic chargebacks between each fraud and its nearest frauds."""
    return M.smote(knn_features(spark, root), "txid", "x", "label")


def fraud_cv_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Whole fraud job: dummies, Fisher axis and SMOTE fitted on training folds, boosted trees, pooled metrics.

    The metrics row is appended to a run log with the run's parameters and read back.
    """
    base, d = dummy_features(folded_base(spark, root))
    base = cut_lineage(base.select("txid", "fold", "label", D.POSITIONS, D.NUMBERS))
    sums = _class_sums(base, "fold", d)
    axes = np.stack([M.fisher_axis(sums, d, fold=f) for f in range(FOLDS)], axis=1)
    projected = cut_lineage(D.project(base, axes, "_zs"))

    def fold_scores(f):
        proj = projected.select("txid", "fold", "label", F.array(F.col("_zs")[f]).alias("z"))
        train = M.smote(proj.filter(F.col("fold") != f), "txid", "z", "label")
        test = proj.filter(F.col("fold") == f)
        labels = [r[0] for r in train.select("label").distinct().collect()]
        if len(labels) < 2:
            return test.withColumn("score", F.lit(float(labels[0]) if labels else 0.0)).drop("z")
        model, cuts = M.fit_binned(train, "features", "label", M.gradient_boost)
        return (model.transform(M.binned(test, "z", cuts)).withColumn("score", vector_to_array("probability")[1]).select("txid", "fold", "label", "score"))

    parts = run_concurrently([lambda f=f: fold_scores(f) for f in range(FOLDS)])
    pooled = parts[0]
    for p in parts[1:]:
        pooled = pooled.unionByName(p)
    pooled = cut_lineage(_out(pooled))
    row = (_one(_metrics_row(pooled)).join(_one(V.average_precision_step(pooled, "label", "score").withColumnRenamed(
        "ap_step", "average_precision")), "_one")
        .select("n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "auc", "average_precision"))
    row = row.withColumn("n_positive", F.col("tp") + F.col("fn")).select(
        "n", "n_positive", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "auc", "average_precision")
    return append_run_log(spark, "fraud_cv", row, {"encoding": "one_hot", "reducer": "fisher_axis", "resampling": "smote",
                                                   "model": "gbt_100x3_0.1", "folds": FOLDS, "data": root})


# ------------------------------------------------------------------ starter job

STARTER_CATEGORIES = ("issuercountrycode", "txvariantcode", "currencycode", "shoppercountrycode",
                      "shopperinteraction", "accountcode")


def starter_knn_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Category codes and raw numbers, a seeded 20% hold-out, five-neighbour majority vote, confusion counts.

    Feature rows are also exported as space-separated text with the label last.
    """
    base = usable_base(spark, root).withColumn("label", C.is_fraud("simple_journal"))
    vocab = E.category_codes(payment_base(spark, root), [], {c: c for c in STARTER_CATEGORIES})
    coded = base
    for c in STARTER_CATEGORIES:
        v = vocab.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        coded = coded.join(v, c, "left")
    feats = [f"{c}_code" for c in STARTER_CATEGORIES] + [
        "_cvs", "card_issuer_identifier", "amount", "cvc_code", "creation_epoch", "mail_num", "ip_num", "card_num"]
    coded = coded.withColumn("_cvs", F.col("cardverificationcodesupplied").cast("int"))
    x = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in feats])
    data = holdout(coded.withColumn("x", x), "txid")
    export_feature_text(data, feats, "label", stage_path(spark, "starter_features", root))
    test = data.filter(F.col("split") == "test").select("txid", "x", "label")
    train = data.filter(F.col("split") == "train").select(F.col("txid").alias("_nid"), "x",
                                                          F.col("label").alias("nlabel"))
    neigh = knn(test.select("txid", "x"), train, "txid", "_nid", "x", KNN_K)
    votes = neigh.groupBy("txid").agg(F.avg("r_nlabel").alias("score"))
    scored = test.join(votes, "txid", "left").withColumn(
        "prediction", (F.coalesce(F.col("score"), F.lit(0.0)) > 0.5).cast("int"))
    c = V.confusion_counts(scored, "label", "prediction")
    return c.select(F.col("n").alias("n_test"), "tp", "fp", "fn", "tn")


# ------------------------------------------------------------------ evaluation of stand-ins

def _standin(spark: SparkSession, root: str) -> DataFrame:
    base = fraud_base(spark, root)
    mismatch = (F.col("issuercountrycode").isNotNull() & F.col("shoppercountrycode").isNotNull()
                & (F.col("issuercountrycode") != F.col("shoppercountrycode")))
    return base.withColumn("prediction", mismatch.cast("int")).withColumn("score", F.col("amount").cast("double"))


_STANDIN_SQL = f"""{_FRAUD_SQL}, s AS (
  SELECT *, fraud AS label, CAST(amount AS DOUBLE) AS score,
    CASE WHEN issuercountrycode IS NOT NULL AND shoppercountrycode IS NOT NULL
         AND issuercountrycode <> shoppercountrycode THEN 1 ELSE 0 END AS prediction FROM f
)"""


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates of the country-mismatch rule, per merchant account and overall."""
    s = _standin(spark, root)
    per = V.confusion_counts(s, "label", "prediction", ["accountcode"])
    overall = V.confusion_counts(s, "label", "prediction").withColumn("accountcode", F.lit(None).cast("string"))
    return V.rates(per.unionByName(overall), extended=True).select(
        "accountcode", "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "specificity", "npv",
        "prevalence", "balanced_accuracy", "kappa")


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END"


BINARY_METRICS_SQL = f"""{_STANDIN_SQL}, c AS (
  SELECT accountcode, count(*) AS n, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM s GROUP BY accountcode
  UNION ALL
  SELECT NULL, count(*), count(*) FILTER (WHERE label = 1 AND prediction = 1),
    count(*) FILTER (WHERE label = 0 AND prediction = 1), count(*) FILTER (WHERE label = 1 AND prediction = 0),
    count(*) FILTER (WHERE label = 0 AND prediction = 0) FROM s
), r AS (
  SELECT *, {_div('tp + tn', 'n')} AS accuracy, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall,
    {_div('2 * tp', '2 * tp + fp + fn')} AS f1, {_div('tn', 'tn + fp')} AS specificity, {_div('tn', 'tn + fn')} AS npv,
    {_div('tp + fn', 'n')} AS prevalence,
    {_div('(tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)', 'n * n')} AS pe FROM c
)
SELECT accountcode, n, tp, fp, fn, tn, accuracy, precision, recall, f1, specificity, npv, prevalence,
  (recall + specificity) / 2 AS balanced_accuracy, {_div('accuracy - pe', '1 - pe')} AS kappa FROM r"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points at every distinct amount, amount standing in for a fraud score."""
    return V.roc_points(_standin(spark, root), "label", "score").select("threshold", "tp", "fp", "tpr", "fpr")


_CURVE_SQL = f"""{_STANDIN_SQL}, g AS (
  SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM s GROUP BY score
), cum AS (
  SELECT threshold, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
    sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g
)"""

ROC_CURVE_SQL = f"""{_CURVE_SQL}
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, {_div('tp', 'P')} AS tpr, {_div('fp', 'N')} AS fpr
FROM cum"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid area under the amount ROC curve, ties counting half."""
    return V.auc(_standin(spark, root), "label", "score").select("n_pos", "n_neg", "auc")


ROC_AUC_SQL = f"""{_STANDIN_SQL}, p AS (SELECT score FROM s WHERE label = 1), q AS (SELECT score FROM s WHERE label = 0)
SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM q) AS n_neg,
  CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM q) > 0 THEN
    (SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) FROM p, q)
    / ((SELECT count(*) FROM p) * (SELECT count(*) FROM q)) END AS auc"""


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at every distinct amount threshold."""
    return V.pr_points(_standin(spark, root), "label", "score").select("threshold", "tp", "fp", "precision", "recall")


PR_CURVE_SQL = f"""{_CURVE_SQL}
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, {_div('tp', 'tp + fp')} AS precision,
  {_div('tp', 'P')} AS recall FROM cum"""


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Step-rule average precision of the amount score; trapezoid figure of the mismatch rule."""
    s = _standin(spark, root)
    step = V.average_precision_step(s, "label", "score")
    hard = V.rates(V.confusion_counts(s, "label", "prediction"), extended=True)
    return _one(step).join(_one(hard), "_one").select("ap_step", "precision", "recall", "prevalence",
                                  V.trapezoid_ap(F.col("precision"), F.col("recall"), F.col("prevalence"))
                                  .alias("ap_trapezoid"))


AVERAGE_PRECISION_SQL = f"""{_CURVE_SQL}, pr AS (
  SELECT threshold, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'P')} AS recall FROM cum
), st AS (
  SELECT coalesce(sum(d), 0) AS ap_step FROM (
    SELECT (recall - coalesce(lag(recall) OVER (ORDER BY threshold DESC), 0)) * precision AS d FROM pr)
), h AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) AS n FROM s
), m AS (SELECT {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall, {_div('tp + fn', 'n')} AS prevalence FROM h)
SELECT ap_step, precision, recall, prevalence,
  (1 - recall) * (precision + prevalence) / 2 + recall * (1 + precision) / 2 AS ap_trapezoid FROM st, m"""
