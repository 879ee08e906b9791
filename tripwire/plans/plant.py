"""Water-plant attack detection from per-second sensor logs.

Two detectors share one preparation: rows are numbered per plant and run, the
training set is the normal run plus the attack run before its first attack,
signals with under three distinct training values are dropped, and rows are
averaged over fixed-size blocks.

* PCA: z-scored 120-row blocks, the subspace that keeps 99% of the normal
  variance, and the squared residual outside it (flag at >= 7);
* forecasting: 900-row blocks, one ARMA model per signal, a multi-step forecast
  of the test blocks, two-sigma flags and a vote across signals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators import anomaly as A
from tripwire.operators import evaluate as V
from tripwire.sources.plant import plant_rows, to_long
from tripwire.sources.store import materialize, publish
from tripwire.sources.tables import PLANT_SIGNALS, read_table, table_path
from tripwire.session import stage_path

PCA_BLOCK = 120
ARMA_BLOCK = 900
WARMUP_BLOCKS = 35
VARIANCE_TARGET = 0.99
RESIDUAL_THRESHOLD = 7.0
VOTE_MARGIN = -16
SIGMAS = 2.0
MIN_DISTINCT = 3
SAMPLE_N = 50000
SAMPLE_SEED = 11
SWEEP = [i / 10 for i in range(10, 100)]

_SIGNAL_INDEX = {s: i for i, s in enumerate(PLANT_SIGNALS)}


# ------------------------------------------------------------------ preparation

def plant_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Both logs in long form: run, plant, row position t, signal and value, attack label."""
    return to_long(plant_rows(spark, root)).select(
        "run", "plant_id", "t", "line_no", "timestamp", "signal", "value", "label")


_ROWS_SQL = """rows AS (
  SELECT 'normal' AS run, * FROM plant_normal UNION ALL SELECT 'attack' AS run, * FROM plant_attack
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id, run ORDER BY line_no) - 1 AS t,
    CAST(CASE WHEN trim(status) IN ('Attack', 'A ttack') THEN 1 ELSE 0 END AS INTEGER) AS label,
    trim("Timestamp") AS ts FROM rows
), firsts AS (
  SELECT plant_id, min(t) FILTER (WHERE run = 'attack' AND label = 1) AS f FROM numbered GROUP BY plant_id
), splits AS (
  SELECT n.*, CASE WHEN n.run = 'normal' OR f.f IS NULL OR n.t < f.f THEN 'train' ELSE 'test' END AS split
  FROM numbered n JOIN firsts f USING (plant_id)
), long AS (
  SELECT * FROM (SELECT run, plant_id, t, line_no, ts, label, split, """ + ", ".join(PLANT_SIGNALS) + """ FROM splits)
  UNPIVOT INCLUDE NULLS (value FOR signal IN (""" + ", ".join(PLANT_SIGNALS) + """))
)"""

PLANT_LOG_INGEST_SQL = f"""WITH {_ROWS_SQL}
SELECT run, plant_id, t, line_no, ts AS timestamp, signal, value, label FROM long"""


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows with ``split``: train = normal run + attack run before its first attack."""
    rows = plant_rows(spark, root)
    plants = rows.groupBy("plant_id").agg(F.min(F.when((F.col("run") == "attack") & (F.col("label") == 1), F.col("t"))).alias("_f"),
                                          F.count(F.when(F.col("run") == "normal", 1)).alias("_nn"))
    # one row per plant, so the wide rows stay where they are, however few plants share them
    tagged = rows.join(F.broadcast(plants), "plant_id", "left").fillna(0, ["_nn"])
    is_train = (F.col("run") == "normal") | F.col("_f").isNull() | (F.col("t") < F.col("_f"))
    # training positions: the normal run, then the pre-attack rows; test positions from the first attack
    position = (F.when(F.col("run") == "normal", F.col("t"))
                .when(is_train, F.col("_nn") + F.col("t"))
                .otherwise(F.col("t") - F.col("_f")))
    return (tagged.withColumn("split", F.when(is_train, "train").otherwise("test"))
            .withColumn("position", position.cast("bigint")).drop("_f", "_nn"))


def split_at_first_attack(spark: SparkSession, root: str) -> DataFrame:
    """Split of every source row; train and test are also written as header CSV files per plant."""
    rows = split_rows(spark, root)
    out = stage_path(spark, "plant_split_csv", table_path(root, "plant_attack"))
    rows.drop("position").write.mode("overwrite").partitionBy("plant_id", "split").option("header", True).csv(out)
    return rows.select("run", "plant_id", "t", "split", "label")


SPLIT_AT_FIRST_ATTACK_SQL = f"WITH {_ROWS_SQL} SELECT run, plant_id, t, split, label FROM splits"


def _kept_signals(spark: SparkSession, root: str) -> DataFrame:
    train = to_long(split_rows(spark, root).filter(F.col("split") == "train"), keep=("plant_id",))
    return train.groupBy("plant_id", "signal").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("n_distinct")
    ).withColumn("kept", F.col("n_distinct") >= MIN_DISTINCT)


def drop_low_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Signals with under three distinct training values (a null counts as one), per plant."""
    return _kept_signals(spark, root).select("plant_id", "signal", "n_distinct", "kept")


DROP_LOW_CARDINALITY_SQL = f"""WITH {_ROWS_SQL}
SELECT plant_id, signal,
  count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct,
  count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= {MIN_DISTINCT} AS kept
FROM long WHERE split = 'train' GROUP BY ALL"""


def sensor_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered signal pair in the normal run, per plant (pairwise complete)."""
    normal = read_table(spark, root, "plant_normal")
    shift = normal.groupBy("plant_id").agg(*[F.avg(s).alias(s) for s in PLANT_SIGNALS])
    m = A.pairwise_moments(normal, ["plant_id"], PLANT_SIGNALS, shift=shift)
    r = A.pearson_from_moments(m, ["plant_id"])
    names = spark.createDataFrame(list(enumerate(PLANT_SIGNALS)), "i int, signal string")
    return (r.join(F.broadcast(names.withColumnRenamed("i", "a").withColumnRenamed("signal", "signal_a")), "a")
            .join(F.broadcast(names.withColumnRenamed("i", "b").withColumnRenamed("signal", "signal_b")), "b")
            .select("plant_id", "signal_a", "signal_b", "n", "r"))


SENSOR_CORRELATION_MATRIX_SQL = """WITH l AS (
  SELECT * FROM (SELECT plant_id, line_no, """ + ", ".join(PLANT_SIGNALS) + """ FROM plant_normal)
  UNPIVOT INCLUDE NULLS (value FOR signal IN (""" + ", ".join(PLANT_SIGNALS) + """))
), p AS (
  SELECT a.plant_id, a.signal AS signal_a, b.signal AS signal_b, a.value AS va, b.value AS vb
  FROM l a JOIN l b ON a.plant_id = b.plant_id AND a.line_no = b.line_no
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
), s AS (
  SELECT plant_id, signal_a, signal_b, count(*) AS n, corr(va, vb) AS c, min(va) = max(va) OR min(vb) = max(vb) AS const
  FROM p GROUP BY ALL
), names AS (SELECT DISTINCT signal FROM l), grid AS (
  SELECT DISTINCT l.plant_id, x.signal AS signal_a, y.signal AS signal_b FROM l, names x, names y
)
SELECT g.plant_id, g.signal_a, g.signal_b, coalesce(s.n, 0) AS n,
  CASE WHEN s.n >= 2 AND NOT s.const THEN greatest(-1.0, least(1.0, s.c)) END AS r
FROM grid g LEFT JOIN s USING (plant_id, signal_a, signal_b)"""


def block_mean(spark: SparkSession, root: str, size: int = PCA_BLOCK) -> DataFrame:
    """Means of consecutive blocks of ``size`` rows per plant, run and signal; attack if any row is."""
    keys = ["run", "plant_id", "block", "n_rows", "label"]
    return to_long(_average(plant_rows(spark, root), ["run", "plant_id"], "t", size), keep=keys).select(
        "run", "plant_id", "block", "signal", F.col("value").alias("mean"), "n_rows", "label")


def _average(rows: DataFrame, by: list[str], position: str, size: int) -> DataFrame:
    """Wide rows averaged over blocks of ``size`` positions, with n_rows and the highest label."""
    return rows.groupBy(*by, F.floor(F.col(position) / size).cast("bigint").alias("block")).agg(
        F.count("*").alias("n_rows"), F.max("label").cast("int").alias("label"), *[F.avg(s).alias(s) for s in PLANT_SIGNALS])


BLOCK_MEAN_SQL = f"""WITH {_ROWS_SQL}
SELECT run, plant_id, CAST(floor(t / {PCA_BLOCK}) AS BIGINT) AS block, signal, avg(value) AS mean, count(*) AS n_rows,
  CAST(max(label) AS INTEGER) AS label FROM long GROUP BY ALL"""


def zscore_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every value standardised with its plant and signal's training mean and population std."""
    long = to_long(split_rows(spark, root), keep=("run", "plant_id", "t", "split"))
    stats = (long.filter(F.col("split") == "train").groupBy("plant_id", "signal")
             .agg(F.avg("value").alias("_mu"), F.stddev_pop("value").alias("_sd")))
    # plants x signals rows
    z = F.when(F.col("value").isNull(), F.lit(None)).when(F.col("_sd") == 0, F.lit(0.0)).otherwise(
        (F.col("value") - F.col("_mu")) / F.col("_sd"))
    return long.join(stats, ["plant_id", "signal"], "left").select("run", "plant_id", "t", "split", "signal",
                                                                    z.alias("z"))


ZSCORE_NORMALIZE_SQL = f"""WITH {_ROWS_SQL},
st AS (SELECT plant_id, signal, avg(value) AS mu, stddev_pop(value) AS sd FROM long WHERE split = 'train' GROUP BY ALL)
SELECT run, plant_id, t, split, signal,
  CASE WHEN value IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (value - mu) / sd END AS z
FROM long LEFT JOIN st USING (plant_id, signal)"""


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, attack rows and first/last timestamp of each plant's train and test sets."""
    rows = split_rows(spark, root)
    key = F.struct(F.when(F.col("run") == "normal", 0).otherwise(1), F.col("t"))
    return rows.groupBy("plant_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("label").cast("bigint").alias("n_attack"),
        F.min_by("timestamp", key).alias("first_timestamp"), F.max_by("timestamp", key).alias("last_timestamp"))


SPLIT_SUMMARY_SQL = f"""WITH {_ROWS_SQL}
SELECT plant_id, split, count(*) AS n_rows, sum(label)::BIGINT AS n_attack,
  arg_min(ts, (CASE WHEN run = 'normal' THEN 0 ELSE 1 END) * 1000000000000 + t) AS first_timestamp,
  arg_max(ts, (CASE WHEN run = 'normal' THEN 0 ELSE 1 END) * 1000000000000 + t) AS last_timestamp
FROM splits GROUP BY ALL"""


def sample_rows(spark: SparkSession, root: str, n: int = SAMPLE_N, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) rows of the normal log, chosen by a seeded hash of line_no.

    The top-n by hash is computed per partition and merged, so no sort of the
    whole table happens; reruns and other partitionings draw the same rows.
    """
    normal = read_table(spark, root, "plant_normal")
    return (normal.orderBy(F.xxhash64(F.lit(seed), "line_no"), "line_no").limit(n)
            .select("line_no", "plant_id", F.trim("Timestamp").alias("timestamp"), "status"))


# ------------------------------------------------------------------ block features

def _blocks(spark: SparkSession, root: str, size: int) -> DataFrame:
    """Block means of kept signals by split position: (plant_id, split, block, signal, mean, label)."""
    kept = _kept_signals(spark, root).filter("kept").select("plant_id", "signal")
    blocks = to_long(_average(split_rows(spark, root), ["plant_id", "split"], "position", size),
                     keep=("plant_id", "split", "block", "label"))
    return blocks.withColumnRenamed("value", "mean").join(kept, ["plant_id", "signal"])


def _pca_blocks(spark: SparkSession, root: str) -> DataFrame:
    """120-row block means, stored for the jobs of the subspace detector."""
    return materialize(spark, "plant_blocks_120", [table_path(root, t) for t in ("plant_normal", "plant_attack")],
                       lambda: _blocks(spark, root, PCA_BLOCK), partition_by=["plant_id"])


def _standardised(spark: SparkSession, root: str, blocks: DataFrame) -> DataFrame:
    """One vector ``z`` per block, in signal order, scaled by the 120-row training blocks; none where a mean is null."""
    stats = (_pca_blocks(spark, root).filter(F.col("split") == "train").groupBy("plant_id", "signal")
             .agg(F.avg("mean").alias("_mu"), F.stddev_pop("mean").alias("_sd")))
    z = F.when(F.col("mean").isNull(), F.lit(None)).when(F.col("_sd") == 0, F.lit(0.0)).otherwise((F.col("mean") - F.col("_mu")) / F.col("_sd"))
    zb = blocks.join(stats, ["plant_id", "signal"]).withColumn("z", z)
    order = F.create_map(*[x for s, i in _SIGNAL_INDEX.items() for x in (F.lit(s), F.lit(i))])
    vec = (zb.groupBy("plant_id", "split", "block", "label")
           .agg(F.sort_array(F.collect_list(F.struct(order[F.col("signal")].alias("i"), F.col("z")))).alias("_v"),
                F.count(F.when(F.col("z").isNull(), 1)).alias("_nulls")))
    return vec.filter(F.col("_nulls") == 0).select("plant_id", "split", "block", "label", F.col("_v.z").alias("z"), F.col("_v.i").alias("idx"))


def _pca_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Standardised 120-row blocks after the warm-up cut."""
    vec = _standardised(spark, root, _pca_blocks(spark, root))
    return vec.filter((F.col("split") != "train") | (F.col("block") >= WARMUP_BLOCKS))


def _subspaces(spark: SparkSession, root: str) -> DataFrame:
    """Principal components of each plant's standardised training blocks, fitted once and stored."""
    def build():
        train = _pca_inputs(spark, root).filter(F.col("split") == "train")
        names = [f"z{i}" for i in range(len(PLANT_SIGNALS))]
        wide = train.select("plant_id", *[F.get(F.col("z"), i).alias(n) for i, n in enumerate(names)])
        return A.pca_subspaces(A.pairwise_moments(wide, ["plant_id"], names, extremes=False), VARIANCE_TARGET)
    return materialize(spark, "plant_subspaces", [table_path(root, t) for t in ("plant_normal", "plant_attack")], build)


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def _residuals(spark: SparkSession, root: str, judged: DataFrame | None = None) -> DataFrame:
    """Residuals of the ``judged`` standardised blocks, by default the 120-row blocks that the subspaces come from."""
    vec = _pca_inputs(spark, root) if judged is None else judged
    along = F.transform("comps", lambda c: _dot(c, F.col("z")))
    res = _dot(F.col("z"), F.col("z")) - _dot(along, along)
    return vec.join(_subspaces(spark, root).select("plant_id", "comps"), "plant_id").withColumn("residual", F.greatest(res, F.lit(0.0)))


def pca_subspace(spark: SparkSession, root: str) -> DataFrame:
    """Eigen-spectrum of the standardised normal blocks per plant, with the components kept for 99%."""
    up_to = F.aggregate(F.slice("ratios", F.lit(1), F.col("at") + 1), F.lit(0.0), lambda s, v: s + v)
    return _subspaces(spark, root).select("plant_id", "kept", "ratios", F.posexplode("ratios").alias("at", "variance_ratio")).select(
        "plant_id", (F.col("at") + 1).alias("component"), "variance_ratio", up_to.alias("cumulative_ratio"), (F.col("at") < F.col("kept")).alias("kept"))


def pca_residual_scores(spark: SparkSession, root: str) -> DataFrame:
    """Squared prediction error of every standardised block of both splits."""
    return _residuals(spark, root).select("plant_id", "split", "block", "residual", "label")


def pca_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Test blocks flagged when their residual outside the normal subspace is at least 7."""
    res = _residuals(spark, root).filter(F.col("split") == "test")
    return res.select("plant_id", "block", "residual",
                      (F.col("residual") >= RESIDUAL_THRESHOLD).cast("int").alias("flag"), "label")


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Detection rates of the residual detector for thresholds 1.0 .. 9.9, all plants pooled."""
    return V.threshold_confusion(pca_anomaly_detection(spark, root), "label", "residual", SWEEP)


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram of test residuals per plant and label; bins chosen as numpy's 'auto'."""
    res = pca_anomaly_detection(spark, root)
    stats = res.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("residual").alias("lo"), F.max("residual").alias("hi"),
        F.percentile("residual", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    spread = F.col("hi") - F.col("lo")
    sturges = spread / (F.log2("n") + 1)
    by_quartiles = 2 * (F.col("q")[1] - F.col("q")[0]) / F.cbrt("n")
    width = F.when(by_quartiles > 0, F.least(sturges, by_quartiles)).otherwise(sturges)
    bins = F.greatest(F.lit(1), F.ceil(spread / width)).cast("int")
    even = F.transform(F.sequence(F.lit(0), bins), lambda i: F.when(i == bins, F.col("hi")).otherwise(F.col("lo") + i * (spread / bins)))
    edges = F.when(spread == 0, F.array(F.col("lo") - 0.5, F.col("hi") + 0.5)).otherwise(even)
    j = res.join(stats.select("plant_id", edges.alias("edges")), "plant_id")
    inner = F.slice("edges", 2, F.size("edges") - 2)
    nb = F.size("edges") - 1
    b = F.least(F.size(F.filter(inner, lambda e: e <= F.col("residual"))), nb - 1)
    j = j.withColumn("bin", b.cast("int"))
    return (j.groupBy("plant_id", "bin", "label").agg(
        F.count(F.lit(1)).alias("n"), F.first(F.element_at("edges", F.col("bin") + 1)).alias("lower"),
        F.first(F.element_at("edges", F.col("bin") + 2)).alias("upper"))
        .select("plant_id", "bin", "lower", "upper", "label", "n"))


def alarm_signal_contributions(spark: SparkSession, root: str) -> DataFrame:
    """How much each signal adds to the residual of each flagged test block, to show where in the plant to look."""
    alarms = _residuals(spark, root).filter((F.col("split") == "test") & (F.col("residual") >= RESIDUAL_THRESHOLD))
    alarms = alarms.withColumn("_w", F.transform("comps", lambda c: _dot(c, F.col("z"))))
    rest = F.transform("z", lambda z, i: z - _dot(F.transform("comps", lambda c: F.get(c, i)), F.col("_w")))
    names = F.array(*[F.lit(s) for s in PLANT_SIGNALS])
    parts = F.arrays_zip(F.transform("idx", lambda i: F.get(names, i)).alias("signal"), rest.alias("e"))
    out = alarms.select("plant_id", "block", "residual", "label", F.inline(parts).alias("signal", "e"))
    square = F.col("e") * F.col("e")
    return out.select("plant_id", "block", "signal", square.alias("contribution"), (square / F.col("residual")).alias("share"), "label")


# ------------------------------------------------------------------ forecasting detector

def _arma_blocks(spark: SparkSession, root: str) -> DataFrame:
    """900-row block means, stored for the forecasters."""
    return materialize(spark, "plant_blocks_900", [table_path(root, t) for t in ("plant_normal", "plant_attack")],
                       lambda: _blocks(spark, root, ARMA_BLOCK), partition_by=["plant_id"])


def _flags(actuals: DataFrame, forecasts: DataFrame, train: DataFrame) -> DataFrame:
    sd = train.groupBy("plant_id", "signal").agg(F.stddev_samp("mean").alias("_sd"))
    j = actuals.join(forecasts, ["plant_id", "signal", "block"]).join(sd, ["plant_id", "signal"], "left")
    flag = F.when(F.col("_sd").isNull(), 0).when(
        F.abs(F.col("forecast") - F.col("actual")) > SIGMAS * F.col("_sd"), 1).otherwise(0)
    return j.withColumn("flag", flag.cast("int"))


def _mean_forecast_flags(spark: SparkSession, root: str) -> DataFrame:
    blocks = _arma_blocks(spark, root)
    train = blocks.filter(F.col("split") == "train")
    test = blocks.filter((F.col("split") == "test") & F.col("mean").isNotNull())
    fc = train.groupBy("plant_id", "signal").agg(F.avg("mean").alias("forecast"))
    actual = test.select("plant_id", "signal", "block", F.col("mean").alias("actual"), "label")
    forecasts = actual.select("plant_id", "signal", "block").join(fc, ["plant_id", "signal"])
    return _flags(actual, forecasts, train)


def forecast_flags(spark: SparkSession, root: str) -> DataFrame:
    """Two-sigma flags of test block means against a mean forecast, per plant, signal and block."""
    return _mean_forecast_flags(spark, root).select("plant_id", "signal", "block", "actual", "forecast", "flag")


_ARMA_SQL = f"""WITH {_ROWS_SQL},
pos AS (
  SELECT l.*, CASE WHEN run = 'normal' THEN t WHEN split = 'train' THEN nn + t ELSE t - f END AS position
  FROM long l JOIN (SELECT plant_id, count(*) FILTER (WHERE run = 'normal') AS nn,
                      min(t) FILTER (WHERE run = 'attack' AND label = 1) AS f FROM numbered GROUP BY 1) c USING (plant_id)
), kept AS (
  SELECT plant_id, signal FROM long WHERE split = 'train' GROUP BY ALL
  HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= {MIN_DISTINCT}
), blocks AS (
  SELECT plant_id, split, CAST(floor(position / {ARMA_BLOCK}) AS BIGINT) AS block, signal, avg(value) AS mean
  FROM pos JOIN kept USING (plant_id, signal) GROUP BY ALL
), labels AS (
  SELECT plant_id, split, CAST(floor(position / {ARMA_BLOCK}) AS BIGINT) AS block, CAST(max(label) AS INTEGER) AS label
  FROM pos GROUP BY ALL
), tr AS (
  SELECT plant_id, signal, avg(mean) AS forecast, stddev_samp(mean) AS sd FROM blocks WHERE split = 'train' GROUP BY ALL
), flags AS (
  SELECT b.plant_id, b.signal, b.block, b.mean AS actual, tr.forecast,
    CAST(CASE WHEN tr.sd IS NULL THEN 0 WHEN abs(tr.forecast - b.mean) > {SIGMAS} * tr.sd THEN 1 ELSE 0 END AS INTEGER) AS flag
  FROM blocks b JOIN tr USING (plant_id, signal) WHERE b.split = 'test' AND b.mean IS NOT NULL
)"""

FORECAST_FLAGS_SQL = _ARMA_SQL + " SELECT * FROM flags"


def _vote(flags: DataFrame, labels: DataFrame) -> DataFrame:
    votes = flags.groupBy("plant_id", "block").agg(
        F.sum("flag").cast("int").alias("ones"), F.sum(1 - F.col("flag")).cast("int").alias("zeros"))
    out = votes.join(labels, ["plant_id", "block"], "left")
    return out.select("plant_id", "block", "ones", "zeros",
                      ((F.col("ones") - F.col("zeros")) > VOTE_MARGIN).cast("int").alias("anomaly"),
                      F.coalesce("label", F.lit(0)).cast("int").alias("label"))


def _test_labels(spark: SparkSession, root: str) -> DataFrame:
    return (_arma_blocks(spark, root).filter(F.col("split") == "test")
            .groupBy("plant_id", "block").agg(F.max("label").cast("int").alias("label")))


def signal_vote(spark: SparkSession, root: str) -> DataFrame:
    """One anomaly decision per plant and test block: flagged minus unflagged signals above -16."""
    return _vote(_mean_forecast_flags(spark, root), _test_labels(spark, root))


SIGNAL_VOTE_SQL = _ARMA_SQL + f""",
v AS (SELECT plant_id, block, CAST(sum(flag) AS INTEGER) AS ones, CAST(sum(1 - flag) AS INTEGER) AS zeros
      FROM flags GROUP BY ALL),
lb AS (SELECT plant_id, block, max(label) AS label FROM labels WHERE split = 'test' GROUP BY ALL)
SELECT plant_id, block, ones, zeros, CAST(ones - zeros > {VOTE_MARGIN} AS INTEGER) AS anomaly,
  CAST(coalesce(lb.label, 0) AS INTEGER) AS label FROM v LEFT JOIN lb USING (plant_id, block)"""


def _arma_models(spark: SparkSession, root: str) -> DataFrame:
    """One model per plant and signal, fitted once and stored for all forecasts."""
    return materialize(spark, "plant_arma_models", [table_path(root, t) for t in ("plant_normal", "plant_attack")],
                       lambda: A.arma_fit_groups(_arma_blocks(spark, root).filter(F.col("split") == "train")))


def arma_fit(spark: SparkSession, root: str) -> DataFrame:
    """One ARMA(p, q) model per plant and signal on training block means, orders up to 5 by AICc."""
    return _arma_models(spark, root).drop("recent", "shocks")


def arma_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Multi-step forecasts of every test block per plant and signal; test values are never fed back."""
    return A.arma_forecast_groups(_arma_models(spark, root), _arma_blocks(spark, root).filter(F.col("split") == "test"))


def _arma_flags(spark: SparkSession, root: str) -> DataFrame:
    blocks = _arma_blocks(spark, root)
    train = blocks.filter(F.col("split") == "train")
    test = blocks.filter((F.col("split") == "test") & F.col("mean").isNotNull())
    fc = arma_forecast(spark, root).select("plant_id", "signal", "block", "forecast")
    actual = test.select("plant_id", "signal", "block", F.col("mean").alias("actual"))
    return _flags(actual, fc, train)


def arma_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Whole forecasting job; models and per-signal flags are stored as side tables."""
    flags = publish(spark, "plant_arma_flags", _arma_flags(spark, root), [table_path(root, "plant_attack")])
    return _vote(flags, _test_labels(spark, root))


def detector_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Confusion of the PCA detector against the forecasting vote, and of each against block labels.

    Both judge the 900-row test blocks; the PCA detector measures them against the subspace of its
    120-row training blocks.  Blocks that it cannot judge are left out of all comparisons.
    """
    judged = _standardised(spark, root, _arma_blocks(spark, root).filter("split = 'test'"))
    pca = _residuals(spark, root, judged).select(
        "plant_id", "block", (F.col("residual") >= RESIDUAL_THRESHOLD).cast("int").alias("pca"))
    vote = arma_anomaly_detection(spark, root).select("plant_id", "block", F.col("anomaly").alias("forecast"), "label")
    both = vote.join(pca, ["plant_id", "block"])
    parts = [V.confusion_counts(both, truth, found, ["plant_id"]).withColumn("comparison", F.lit(f"{found}_{truth}"))
             for found, truth in (("pca", "forecast"), ("pca", "label"), ("forecast", "label"))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("agreement", (F.col("tp") + F.col("tn")) / F.col("n")).select(
        "plant_id", "comparison", "n", "tp", "fp", "fn", "tn", "agreement")


def attack_spans(rows: DataFrame) -> DataFrame:
    """Unbroken runs of label-1 rows (plant_id, t, label) as plant_id, span (from 0 in time order), first_t, last_t."""
    hit = rows.filter("label = 1").select("plant_id", "t")
    ends = {"first_t": 1, "last_t": -1}  # a run starts where the row before is no hit, and ends where the next is none
    order = Window.partitionBy("plant_id").orderBy("t")
    first, last = (hit.join(hit.select("plant_id", (F.col("t") + step).alias("t")), ["plant_id", "t"], "left_anti")
                   .select("plant_id", (F.row_number().over(order) - 1).alias("span"), F.col("t").alias(name))
                   for name, step in ends.items())
    return first.join(last, ["plant_id", "span"])


def first_detections(spans: DataFrame, flagged: DataFrame, size: int, n_rows: DataFrame) -> DataFrame:
    """Adds to every span the first flagged block (plant_id, block) that holds a row of it, and the delay in rows.

    Blocks of ``size`` rows count from the plant's first attack row; ``n_rows`` (plant_id, n) gives the
    length of the run, where the last block may end early.
    """
    origin = spans.groupBy("plant_id").agg(F.min("first_t").alias("_f")).join(n_rows, "plant_id")
    spans = spans.join(origin, "plant_id")
    at = lambda t: F.floor((F.col(t) - F.col("_f")) / size)
    touched = spans.withColumn("block", F.explode(F.sequence(at("first_t"), at("last_t"))))
    found = touched.join(flagged.select("plant_id", "block"), ["plant_id", "block"]).groupBy("plant_id", "span").agg(
        F.min("block").alias("block"))
    end = F.when(F.col("block").isNotNull(), F.least(F.col("_f") + (F.col("block") + 1) * size, F.col("n")))
    return spans.join(found, ["plant_id", "span"], "left").select(
        "plant_id", "span", "first_t", "last_t", "block", (end - F.col("first_t")).alias("delay_rows"))


def plant_attack_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every attack with the first block in which each detector notices it: time to detect."""
    attack = plant_rows(spark, root).filter("run = 'attack'")
    spans = attack_spans(attack)
    n_rows = attack.groupBy("plant_id").agg(F.count("*").alias("n"))
    pca = first_detections(spans, pca_anomaly_detection(spark, root).filter("flag = 1"), PCA_BLOCK, n_rows)
    votes = first_detections(spans, arma_anomaly_detection(spark, root).filter("anomaly = 1"), ARMA_BLOCK, n_rows)
    both = pca.withColumn("detector", F.lit("pca")).unionByName(votes.withColumn("detector", F.lit("forecast")))
    return both.select("plant_id", "span", "detector", "first_t", "last_t", "block", "delay_rows")
