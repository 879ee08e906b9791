"""Botnet detection in NetFlows: count features and SVM, host roll-ups, n-gram fingerprints.

Classification: per flow, counts of flows sharing its source, destination and
ports (MINDS-style), an RBF-kernel SVM with three unshuffled folds per scenario,
and metrics at flow and host level.  Fingerprinting: flows become symbols
(mixed-radix codes of protocol, state, direction and size bins, or k-means
clusters), each host's symbols form a sequence, infected hosts' bigram profiles
are matched against every other host of the scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators import clustering as KM
from tripwire.operators import encode as E
from tripwire.operators import evaluate as V
from tripwire.operators import flows as FL
from tripwire.operators import sequences as SQ
from tripwire.operators.classify import stratified_folds
from tripwire.operators.kernel_svm import kernel_svm_margins
from tripwire.operators.profile import histogram
from tripwire.sources.netflows import FLOW_COLUMNS, ingest_flows, labelled_flows
from tripwire.sources.store import append_run_log, materialize
from tripwire.sources.tables import table_path

SIZE_FEATURES = ["Dur", "TotPkts", "TotBytes", "SrcBytes"]
CATEGORY_FEATURES = ["Proto", "State", "Dir"]
MINDS = {"nr_src": ["SrcAddr"], "nr_dst": ["DstAddr"], "nr_sport": ["DstAddr", "Sport"],
         "nr_dport": ["SrcAddr", "Dport"]}
UNIT = ["scenario", "SrcAddr", "label"]
FINGERPRINT_THRESHOLD = 0.99
SVM_FOLDS = 3
SVM_GAMMA = 0.25
SVM_PENALTY = 1.0

_FLOWS_SQL = """flows AS (
  SELECT flow_id, scenario, StartTime, Dur, Proto, SrcAddr, Sport, trim(Dir) AS Dir, DstAddr, Dport, State, sTos, dTos,
    TotPkts, TotBytes, SrcBytes,
    CAST(CASE WHEN starts_with(Label, 'flow=From-Botnet') THEN 1 WHEN starts_with(Label, 'flow=From-Normal') THEN 0
         ELSE 2 END AS INTEGER) AS label
  FROM netflows
), clean AS (
  SELECT * FROM flows WHERE label IN (0, 1) AND SrcAddr IS NOT NULL AND DstAddr IS NOT NULL
    AND Sport IS NOT NULL AND Dport IS NOT NULL
)"""


def netflow_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Labelled flows with both endpoints and ports, stored partitioned by scenario."""
    return ingest_flows(spark, root).select(*FLOW_COLUMNS)


NETFLOW_INGEST_SQL = f"WITH {_FLOWS_SQL} SELECT * FROM clean"


def nested_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario: source x destination-port and destination x source-port pair counts with key totals."""
    fams = {"src_dport": ("SrcAddr", "Dport"), "dst_sport": ("DstAddr", "Sport")}
    return FL.nested_counts(ingest_flows(spark, root), ["scenario"], fams).select(
        "scenario", "family", "key", "subkey", "n_pair", "n_key")


NESTED_COUNTS_SQL = f"""WITH {_FLOWS_SQL},
p AS (SELECT scenario, 'src_dport' AS family, SrcAddr AS key, Dport AS subkey, count(*) AS n_pair FROM clean GROUP BY ALL
      UNION ALL
      SELECT scenario, 'dst_sport', DstAddr, Sport, count(*) FROM clean GROUP BY ALL)
SELECT *, sum(n_pair) OVER (PARTITION BY scenario, family, key) AS n_key FROM p"""


def minds_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Per flow, counts of its scenario's flows sharing each key; stored per scenario and reused."""
    def build():
        flows = ingest_flows(spark, root)
        return FL.neighbourhood_counts(flows, ["scenario"], MINDS).select(
            "flow_id", "scenario", "SrcAddr", *MINDS, "label")
    return materialize(spark, "minds_features", [table_path(root, "netflows")], build, partition_by=["scenario"])


def minds_features(spark: SparkSession, root: str) -> DataFrame:
    """Flows with nr_src, nr_dst, nr_sport, nr_dport (each flow counting itself)."""
    return minds_feature_table(spark, root).select("flow_id", "scenario", "SrcAddr", *MINDS, "label")


MINDS_FEATURES_SQL = f"""WITH {_FLOWS_SQL}
SELECT flow_id, scenario, SrcAddr,
  count(*) OVER (PARTITION BY scenario, SrcAddr) AS nr_src,
  count(*) OVER (PARTITION BY scenario, DstAddr) AS nr_dst,
  count(*) OVER (PARTITION BY scenario, DstAddr, Sport) AS nr_sport,
  count(*) OVER (PARTITION BY scenario, SrcAddr, Dport) AS nr_dport, label
FROM clean"""


def host_label_rollup(spark: SparkSession, root: str) -> DataFrame:
    """A source host is infected if any of its flows is."""
    out = FL.host_rollup(ingest_flows(spark, root), ["scenario", "SrcAddr"], "label")
    return out.select("scenario", "SrcAddr", "n_flows", F.col("n_pos").alias("n_botnet"),
                      F.col("host_label").alias("label"))


HOST_LABEL_ROLLUP_SQL = f"""WITH {_FLOWS_SQL}
SELECT scenario, SrcAddr, count(*) AS n_flows, sum(label)::BIGINT AS n_botnet,
  CAST(max(label) AS INTEGER) AS label FROM clean GROUP BY ALL"""


def _svm_margins(spark: SparkSession, root: str) -> DataFrame:
    """Every flow with its fold and the decision value of the model that didn't train on it; fitted once and stored."""
    def build():
        folded = stratified_folds(minds_feature_table(spark, root), ["scenario"], "label", "flow_id", SVM_FOLDS)
        return kernel_svm_margins(folded, "scenario", "fold", "label", list(MINDS), SVM_FOLDS, SVM_GAMMA, SVM_PENALTY).select(
            "flow_id", "scenario", "SrcAddr", "fold", "label", "margin")
    return materialize(spark, "svm_margins", [table_path(root, "netflows")], build, params=(SVM_FOLDS, SVM_GAMMA, SVM_PENALTY))


def kernel_svm_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold SVM predictions per flow from the four count features, three folds per scenario."""
    return _svm_margins(spark, root).select("flow_id", "scenario", "fold", "label", (F.col("margin") > 0).cast("int").alias("prediction"))


def flow_level_roc(spark: SparkSession, root: str) -> DataFrame:
    """ROC points and area of the SVM's decision values per scenario, to choose an operating point."""
    margins = _svm_margins(spark, root)
    area = V.auc(margins, "label", "margin", ["scenario"]).select("scenario", "auc")
    return V.roc_points(margins, "label", "margin", ["scenario"]).join(area, "scenario").select(
        "scenario", "threshold", "tp", "fp", "tpr", "fpr", F.col("P").alias("n_pos"), F.col("N").alias("n_neg"), "auc")


def botnet_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Flow- and host-level metrics of the SVM per scenario, appended to a run log and read back."""
    pred = _svm_margins(spark, root).withColumn("prediction", (F.col("margin") > 0).cast("int"))
    flow = V.confusion_counts(pred, "label", "prediction", ["scenario"]).withColumn("level", F.lit("flow"))
    hosts = pred.groupBy("scenario", "SrcAddr").agg(F.max("label").alias("host_label"),
                                                     F.max("prediction").alias("host_pred"))
    per_flow = pred.select("scenario", "SrcAddr").join(hosts, ["scenario", "SrcAddr"])
    host = (V.confusion_counts(per_flow, "host_label", "host_pred", ["scenario"])
            .withColumn("level", F.lit("host")))
    metrics = V.rates(flow.unionByName(host)).select(
        "scenario", "level", "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")
    return append_run_log(spark, "botnet_classification", metrics,
                          {"model": "rbf_svm", "gamma": SVM_GAMMA, "C": SVM_PENALTY, "folds": SVM_FOLDS, "data": root})


def _cuts(flows: DataFrame) -> DataFrame:
    return E.percentile_cuts(flows, ["scenario"], SIZE_FEATURES, 5)


def percentile_bin(spark: SparkSession, root: str) -> DataFrame:
    """Duration, packets and bytes binned into five sorted-position bins per scenario."""
    flows = ingest_flows(spark, root)
    return E.apply_bins(flows, ["scenario"], ["flow_id"], SIZE_FEATURES, _cuts(flows)).select(
        "flow_id", "scenario", "feature", "value", "bin")


_BINS_SQL = f"""long AS (
  {' UNION ALL '.join(f"SELECT flow_id, scenario, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM clean"
                      for f in SIZE_FEATURES)}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scenario, feature ORDER BY value) - 1 AS pos,
    count(*) OVER (PARTITION BY scenario, feature) AS n FROM long
), cuts AS (
  SELECT r.scenario, r.feature, r.value AS cut FROM ranked r, (SELECT unnest([1, 2, 3, 4]) AS i) g
  WHERE r.pos = floor(g.i * r.n / 5)
), bins AS (
  SELECT l.flow_id, l.scenario, l.feature, l.value,
    CAST((SELECT count(*) FROM cuts c WHERE c.scenario = l.scenario AND c.feature = l.feature AND c.cut < l.value)
         AS INTEGER) AS bin
  FROM long l
)"""

PERCENTILE_BIN_SQL = f"WITH {_FLOWS_SQL}, {_BINS_SQL} SELECT * FROM bins"


def flow_codes(spark: SparkSession, root: str) -> DataFrame:
    """One mixed-radix symbol per flow; stored per scenario and reused by the sequence jobs."""
    return materialize(spark, "flow_codes", [table_path(root, "netflows")], lambda: _encode_flows(spark, root),
                       partition_by=["scenario"])


def _encode_flows(spark: SparkSession, root: str) -> DataFrame:
    """Mixed-radix symbols: protocol, state, direction, then the four size bins."""
    flows = ingest_flows(spark, root)
    vocab = E.category_codes(flows, ["scenario"], {c: c for c in CATEGORY_FEATURES}, null_as_value=True)
    bins = (E.apply_bins(flows, ["scenario"], ["flow_id"], SIZE_FEATURES, _cuts(flows))
            .withColumn("feature", F.concat(F.lit("_b_"), "feature"))
            .groupBy("flow_id").pivot("feature", [f"_b_{f}" for f in SIZE_FEATURES]).agg(F.first("bin")))
    coded = flows.join(bins, "flow_id")
    digits, radices = [], []
    for c in CATEGORY_FEATURES:
        # join on (is null, value) so that a null category matches its own code
        v = vocab.filter(F.col("column_name") == c).select(
            "scenario", F.col("value").isNull().alias(f"_n_{c}"), F.coalesce("value", F.lit("")).alias(f"_v_{c}"),
            F.col("code").alias(f"_d_{c}"), F.col("radix").alias(f"_r_{c}"))
        coded = (coded.withColumn(f"_n_{c}", F.col(c).isNull()).withColumn(f"_v_{c}", F.coalesce(c, F.lit("")))
                 .join(v, ["scenario", f"_n_{c}", f"_v_{c}"]))
        digits.append(F.col(f"_d_{c}"))
        radices.append(F.col(f"_r_{c}"))
    digits += [F.col(f"_b_{f}") for f in SIZE_FEATURES]
    radices += [F.lit(5)] * len(SIZE_FEATURES)
    return coded.select("flow_id", "scenario", "SrcAddr", "StartTime", "label",
                        E.mixed_radix(digits, radices).alias("code"))


def flow_code(spark: SparkSession, root: str) -> DataFrame:
    """Mixed-radix flow symbols."""
    return flow_codes(spark, root).select("flow_id", "scenario", "SrcAddr", "code")


def _rank_sql(c: str) -> str:
    return (f"CAST(dense_rank() OVER (PARTITION BY scenario ORDER BY {c} COLLATE \"C\" NULLS LAST) - 1 AS BIGINT)")


def _radix_sql(c: str) -> str:
    return (f"(count(DISTINCT {c}) OVER (PARTITION BY scenario) "
            f"+ max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY scenario))")


FLOW_CODE_SQL = f"""WITH {_FLOWS_SQL}, {_BINS_SQL},
pv AS (SELECT flow_id, max(bin) FILTER (WHERE feature = 'Dur') AS b_dur,
         max(bin) FILTER (WHERE feature = 'TotPkts') AS b_pk, max(bin) FILTER (WHERE feature = 'TotBytes') AS b_tb,
         max(bin) FILTER (WHERE feature = 'SrcBytes') AS b_sb FROM bins GROUP BY flow_id),
d AS (SELECT c.flow_id, c.scenario, c.SrcAddr,
        {_rank_sql('Proto')} AS d1, {_radix_sql('Proto')} AS r1,
        {_rank_sql('State')} AS d2, {_radix_sql('State')} AS r2,
        {_rank_sql('Dir')} AS d3, {_radix_sql('Dir')} AS r3,
        b_dur, b_pk, b_tb, b_sb
      FROM clean c JOIN pv USING (flow_id))
SELECT flow_id, scenario, SrcAddr,
  CAST((((((d1 * r2 + d2) * r3 + d3) * 5 + b_dur) * 5 + b_pk) * 5 + b_tb) * 5 + b_sb AS BIGINT) AS code FROM d"""


def _sequences(coded: DataFrame, symbol: str) -> DataFrame:
    # positions within a unit ordered by start time text then flow id; the minute prefix
    # of the start time is the bucket, so no unit is ranked in one piece
    bucket = F.substring("StartTime", 1, 16)
    return SQ.sequence_positions(coded, UNIT, ["StartTime", "flow_id"], bucket).withColumnRenamed(symbol, "symbol")


def host_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each host's flow symbols in time order, per scenario and label."""
    seqs = _sequences(flow_codes(spark, root), "code")
    return seqs.select("scenario", "SrcAddr", "label", "pos", "flow_id", "symbol")


HOST_SEQUENCES_SQL = f"""WITH seqs AS ({FLOW_CODE_SQL}),
f AS (SELECT s.*, c.StartTime, c.label FROM seqs s JOIN (WITH {_FLOWS_SQL} SELECT * FROM clean) c USING (flow_id))
SELECT scenario, SrcAddr, label,
  row_number() OVER (PARTITION BY scenario, SrcAddr, label ORDER BY StartTime COLLATE "C", flow_id) - 1 AS pos,
  flow_id, code AS symbol FROM f"""


def sliding_ngrams(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Overlapping bigrams of each host sequence."""
    seqs = _sequences(flow_codes(spark, root), "code")
    return SQ.sliding_ngrams(seqs, UNIT, "pos", "symbol", n)


SLIDING_NGRAMS_SQL = f"""WITH hs AS ({HOST_SEQUENCES_SQL}),
g AS (SELECT scenario, SrcAddr, label, pos, symbol,
        lead(symbol) OVER (PARTITION BY scenario, SrcAddr, label ORDER BY pos) AS nxt FROM hs)
SELECT scenario, SrcAddr, label, pos, [symbol, nxt] AS gram FROM g WHERE nxt IS NOT NULL"""


def ngram_profile(spark: SparkSession, root: str) -> DataFrame:
    """Relative bigram frequencies per host unit."""
    return SQ.ngram_profile(sliding_ngrams(spark, root), UNIT).select(*UNIT, "gram", "n", "freq")


NGRAM_PROFILE_SQL = f"""WITH sg AS ({SLIDING_NGRAMS_SQL}),
c AS (SELECT scenario, SrcAddr, label, gram, count(*) AS n FROM sg GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY scenario, SrcAddr, label) AS freq FROM c"""


def ngram_score(spark: SparkSession, root: str) -> DataFrame:
    """Every infected unit's profile scored against every other unit of its scenario."""
    prof = SQ.ngram_profile(sliding_ngrams(spark, root), UNIT)
    return SQ.profile_scores(prof, ["scenario"], "SrcAddr", "label").select(
        "scenario", "profile_host", "scored_host", "scored_label", "score")


NGRAM_SCORE_SQL = f"""WITH np AS ({NGRAM_PROFILE_SQL}),
units AS (SELECT DISTINCT scenario, SrcAddr, label FROM np),
pairs AS (SELECT p.scenario, p.SrcAddr AS profile_host, s.SrcAddr AS scored_host, s.label AS scored_label
          FROM units p JOIN units s ON p.scenario = s.scenario
          WHERE p.label = 1 AND NOT (s.SrcAddr = p.SrcAddr AND s.label = 1)),
sh AS (SELECT a.scenario, a.SrcAddr AS profile_host, b.SrcAddr AS scored_host, b.label AS scored_label,
         sum(a.freq * b.freq) AS score
       FROM np a JOIN np b ON a.scenario = b.scenario AND a.gram = b.gram WHERE a.label = 1 GROUP BY ALL)
SELECT pairs.*, coalesce(sh.score, 0.0) AS score FROM pairs LEFT JOIN sh USING (scenario, profile_host, scored_host, scored_label)"""


def ngram_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of match scores of infected and of normal hosts, from which the match threshold is chosen."""
    return histogram(ngram_score(spark, root), "scored_label", "score").withColumnRenamed("n", "n_pairs")


def fingerprint_eval(spark: SparkSession, root: str) -> DataFrame:
    """Pair-level confusion when a profile match above 0.99 predicts the scored host infected."""
    return SQ.pair_confusion(ngram_score(spark, root), ["scenario"], FINGERPRINT_THRESHOLD).select(
        "scenario", "n_pairs", "tp", "fp", "fn", "tn", "accuracy")


FINGERPRINT_EVAL_SQL = f"""WITH ns AS ({NGRAM_SCORE_SQL})
SELECT scenario, count(*) AS n_pairs,
  count(*) FILTER (WHERE score > {FINGERPRINT_THRESHOLD} AND scored_label = 1) AS tp,
  count(*) FILTER (WHERE score > {FINGERPRINT_THRESHOLD} AND scored_label <> 1) AS fp,
  count(*) FILTER (WHERE score <= {FINGERPRINT_THRESHOLD} AND scored_label = 1) AS fn,
  count(*) FILTER (WHERE score <= {FINGERPRINT_THRESHOLD} AND scored_label <> 1) AS tn,
  (count(*) FILTER (WHERE (score > {FINGERPRINT_THRESHOLD}) = (scored_label = 1))) / count(*) AS accuracy
FROM ns GROUP BY scenario"""


# ------------------------------------------------------------------ k-means symbols

def cluster_points(spark: SparkSession, root: str) -> DataFrame:
    """Labelled flows with the clustering features: raw sizes then Proto and Dir dummies (sorted)."""
    flows = labelled_flows(spark, root)
    vocab = {c: sorted(r[0] for r in flows.select(c).distinct().collect() if r[0] is not None)
             for c in ("Proto", "Dir")}
    dummies = [F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0) for c in ("Proto", "Dir") for v in vocab[c]]
    x = F.array(*[F.col(f).cast("double") for f in SIZE_FEATURES], *dummies)
    return flows.withColumn("x", x)


def _kmeans_assign(spark: SparkSession, root: str, k: int = 6, seed: int = 7) -> DataFrame:
    pts = cluster_points(spark, root)
    cents = KM.renumber(KM.kmeans(pts, [], "x", [k], seed))
    return KM.assign(pts, [], "x", cents)


def kmeans_discretize(spark: SparkSession, root: str) -> DataFrame:
    """Six k-means clusters of the labelled flows (a Lloyd fixed point); cluster sizes go to a run log."""
    assigned = _kmeans_assign(spark, root)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_flows"))
    append_run_log(spark, "kmeans_cluster_sizes", sizes, {"k": 6, "data": root})
    return assigned.select("flow_id", F.col("cluster").cast("int"), "centroid")


def elbow_curve(spark: SparkSession, root: str, ks: range = range(2, 20), seed: int = 7) -> DataFrame:
    """Within-cluster sum of squares for each cluster count 2..19, all counts fitted together."""
    fits = KM.kmeans(cluster_points(spark, root), [], "x", list(ks), seed)
    return spark.createDataFrame([(k, fit.within) for (_, k), fit in sorted(fits.items())], "k int, wssse double")


def nearest_centroid(spark: SparkSession, root: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Per scenario, cluster the top infected host's flows and assign every other flow to the nearest centroid."""
    pts = cluster_points(spark, root)
    counts = (pts.filter(F.col("label") == 1).groupBy("scenario", "SrcAddr").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("scenario").orderBy(F.desc("n"), F.asc("SrcAddr"))
    ref = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "scenario", F.col("SrcAddr").alias("_ref"))
    tagged = pts.join(ref, "scenario", "left").withColumn(
        "_is_ref", F.coalesce(F.col("SrcAddr") == F.col("_ref"), F.lit(False)))
    cents = KM.renumber(KM.kmeans(tagged.filter("_is_ref"), ["scenario"], "x", [k], seed))
    others = tagged.filter(~F.col("_is_ref") & F.col("_ref").isNotNull())
    out = KM.assign(others, ["scenario"], "x", cents)
    return out.select("flow_id", "scenario", F.col("cluster").cast("int"), "distance", "centroid")


def botnet_fingerprinting(spark: SparkSession, root: str) -> DataFrame:
    """Whole fingerprint job with k-means symbols: bigram profiles of infected hosts, pair hits at 0.99."""
    assigned = _kmeans_assign(spark, root)
    seqs = _sequences(assigned.withColumn("cluster", F.col("cluster").cast("bigint")), "cluster")
    grams = SQ.sliding_ngrams(seqs, UNIT, "pos", "symbol", 2)
    prof = SQ.ngram_profile(grams, UNIT)
    scores = SQ.profile_scores(prof, ["scenario"], "SrcAddr", "label")
    return SQ.pair_confusion(scores, ["scenario"], FINGERPRINT_THRESHOLD).select(
        "scenario", "n_pairs", "n_true", "tp", "fp", "fn", "tn", "accuracy")
