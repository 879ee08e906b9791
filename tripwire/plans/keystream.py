"""Key-stream summaries: exact counts, frequent items, Bloom filters, Count-Min.

The honeypot stream's keys are source addresses.  The jobs compare one-pass
summaries with exact answers: Misra-Gries against the true top keys, a Bloom
filter of the first half against the exact overlap of the halves, Count-Min
against true counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions.columns import safe_ratio, strip_ws, utc_date
from tripwire.operators import sketches as K
from tripwire.operators.ordering import integral_bucket, order_statistics
from tripwire.sources.honeypot import ingest_keys
from tripwire.sources.tables import read_table

BLOOM_P = 1e-6
BLOOM_SIZES = (500000, 1000000, 2000000, 4000000, 8000000, 10000000)
SKETCH_GRID = (0.0001, 0.001, 0.01)
MG_COUNTERS = (10, 100, 1000)
TOP_K = 10

_KEYS_SQL = """keys AS (
  SELECT seq, seen_at, trim(src_ip, ' ' || chr(9) || chr(13) || chr(10)) AS key FROM honeypot_hits
), kept AS (SELECT * FROM keys WHERE key IS NOT NULL AND length(key) > 0)"""

_SPLIT_SQL = _KEYS_SQL + """, numbered AS (
  SELECT *, row_number() OVER (ORDER BY seq) - 1 AS pos, count(*) OVER () AS n FROM kept
), split AS (
  SELECT seq, key, CASE WHEN pos < floor(n * 0.5) THEN 'train' ELSE 'test' END AS split FROM numbered
)"""


def honeypot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw honeypot lines to ordered keys (trimmed, empty lines dropped), stored in seq order."""
    return ingest_keys(spark, root).select("seq", "seen_at", "key")


HONEYPOT_INGEST_SQL = f"WITH {_KEYS_SQL} SELECT seq, seen_at, key FROM kept"


def key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact hits per key (map-side combined, so a hot key costs no more than a cold one)."""
    return ingest_keys(spark, root).groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def top_k_sources(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Exact k most frequent keys; ties by key in binary order."""
    top = key_counts(spark, root).orderBy(F.desc("n"), F.asc("key")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "n")


TOP_K_SOURCES_SQL = f"""WITH {_KEYS_SQL}
SELECT CAST(row_number() OVER (ORDER BY n DESC, key) AS INTEGER) AS rank, key, n
FROM (SELECT key, count(*) AS n FROM kept GROUP BY key) ORDER BY n DESC, key LIMIT {TOP_K}"""


def distinct_sources(spark: SparkSession, root: str) -> DataFrame:
    """Exact hits, distinct keys, and lines dropped as empty -- one scan of the raw lines."""
    raw = read_table(spark, root, "honeypot_hits").withColumn("key", strip_ws("src_ip"))
    kept = F.col("key").isNotNull() & (F.length("key") > 0)
    return raw.agg(F.count(F.when(kept, 1)).alias("n_hits"),
                   F.count_distinct(F.when(kept, F.col("key"))).alias("n_distinct"),
                   F.count(F.when(~kept | F.col("key").isNull(), 1)).alias("n_dropped"))


DISTINCT_SOURCES_SQL = f"""WITH {_KEYS_SQL}
SELECT (SELECT count(*) FROM kept) AS n_hits, (SELECT count(DISTINCT key) FROM kept) AS n_distinct,
  (SELECT count(*) FROM honeypot_hits) - (SELECT count(*) FROM kept) AS n_dropped"""


def approx_distinct_sources(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Hits and HyperLogLog++ distinct keys per UTC event-time day (late rows join their own day)."""
    keys = ingest_keys(spark, root)
    return keys.groupBy(utc_date("seen_at").alias("seen_date")).agg(
        F.count(F.lit(1)).alias("n_hits"), F.approx_count_distinct("key", rsd).alias("approx_distinct"))


def split_keys(spark: SparkSession, root: str, frac: float = 0.5) -> DataFrame:
    """Arrival-order split: the first floor(N*frac) keys are train, the rest test.

    The boundary is the seq at position floor(N*frac), found exactly by bucketing
    seq and ranking rows of the one bucket that holds it -- no global sort.
    """
    keys = ingest_keys(spark, root)
    n = keys.count()
    cut = int(n * frac)
    if cut >= n:
        return keys.withColumn("split", F.lit("train"))
    target = keys.sparkSession.createDataFrame([(cut,)], "k bigint")
    bound = order_statistics(keys, [], "seq", target, distinct_first=False,
                             bucket_of=integral_bucket(keys, "seq")).first()["stat"]
    return keys.withColumn("split", F.when(F.col("seq") < F.lit(bound), "train").otherwise("test"))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """First half of the key stream (by arrival) against the rest."""
    return split_keys(spark, root).select("seq", "key", "split")


TEMPORAL_SPLIT_SQL = f"WITH {_SPLIT_SQL} SELECT seq, key, split FROM split"


def _half_counts(spark: SparkSession, root: str) -> DataFrame:
    return (split_keys(spark, root).groupBy("key").agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("n_test")))


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys seen in both halves, with their hits in each."""
    return _half_counts(spark, root).filter((F.col("n_train") > 0) & (F.col("n_test") > 0))


KEY_OVERLAP_SQL = f"""WITH {_SPLIT_SQL}
SELECT key, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test
FROM split GROUP BY key HAVING n_train > 0 AND n_test > 0"""


def _bloom_inputs(spark: SparkSession, root: str):
    halves = _half_counts(spark, root)
    train = halves.filter(F.col("n_train") > 0).select("key")
    test = halves.filter(F.col("n_test") > 0).select("key", (F.col("n_train") > 0).alias("in_train"))
    return train, test, train.count()


def bloom_build(spark: SparkSession, root: str) -> DataFrame:
    """Bloom filter of the first-half keys sized for a one-in-a-million false-positive rate."""
    train, _, n = _bloom_inputs(spark, root)
    m, k = K.bloom_size(n, BLOOM_P)
    bits = K.bloom_bits(train, "key", m, k)
    return bits.select(F.lit(m).cast("bigint").alias("m"), F.lit(k).cast("int").alias("k"), "bit")


def bloom_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Second-half keys probed against the first-half filter, beside the exact overlap."""
    train, test, n = _bloom_inputs(spark, root)
    m, k = K.bloom_size(n, BLOOM_P)
    words = K.bloom_words(K.bloom_bits(train, "key", m, k))
    probed = K.bloom_probe(test, "key", words, m, k)
    return probed.agg(
        F.count(F.lit(1)).alias("n_test_distinct"),
        F.sum(F.col("present").cast("int")).cast("bigint").alias("n_reported"),
        F.sum(F.col("in_train").cast("int")).cast("bigint").alias("n_overlap"),
        F.sum(F.when(F.col("in_train") & ~F.col("present"), 1).otherwise(0)).cast("bigint").alias("_missed"),
    ).withColumn("n_false_positive", F.col("n_reported") - F.col("n_overlap")).drop("_missed")


def bloom_fpr_report(spark: SparkSession, root: str) -> DataFrame:
    """Measured false-positive rate of filters of several sizes against the theoretical rate.

    All sizes are built and probed in one job: the setting is a column of the bit
    and probe rows, so the filters share one scan of the keys.
    """
    train, test, n = _bloom_inputs(spark, root)
    settings = [(m, K.bloom_hashes(m, n)) for m in BLOOM_SIZES]
    grid = F.array(*[F.struct(F.lit(m).cast("bigint").alias("m"), F.lit(k).alias("k")) for m, k in settings])
    bits = K.bloom_bits(train.select("key", F.inline(grid)), "key", F.col("m"), F.col("k"))
    words = K.bloom_words(bits, by=["m", "k"])
    negatives = test.filter(~F.col("in_train")).select("key", F.inline(grid))
    probed = K.bloom_probe(negatives, "key", words, F.col("m"), F.col("k"), by=["m", "k"])
    counted = probed.groupBy("m", "k").agg(
        F.sum(F.col("present").cast("int")).cast("bigint").alias("fp"),
        F.sum((~F.col("present")).cast("int")).cast("bigint").alias("tn"))
    theory = spark.createDataFrame([(m, k, n, K.bloom_theoretical_fpr(m, k, n)) for m, k in settings],
                                   "m bigint, k int, n bigint, theoretical_fpr double")
    out = theory.join(counted, ["m", "k"], "left").fillna(0, ["fp", "tn"])
    return out.select("m", "k", "n", "fp", "tn", safe_ratio("fp", F.col("fp") + F.col("tn")).alias("measured_fpr"),
                      "theoretical_fpr")


def _countmin_settings() -> list[dict]:
    out = []
    for eps in SKETCH_GRID:
        for delta in SKETCH_GRID:
            w, d = K.countmin_size(eps, delta)
            out.append({"eps": eps, "delta": delta, "w": w, "d": d})
    return out


def countmin_build(spark: SparkSession, root: str) -> DataFrame:
    """Count-Min sketches of the whole stream for every eps and delta in the grid."""
    cells = K.countmin_cells(key_counts(spark, root), "key", "n", _countmin_settings())
    return cells.select("eps", "delta", F.col("w").cast("int"), F.col("d").cast("int"), "row", "col", "n")


def countmin_estimate(spark: SparkSession, root: str, eps: float = 0.01, delta: float = 0.01) -> DataFrame:
    """Count-Min estimate of every distinct key beside its true count."""
    w, d = K.countmin_size(eps, delta)
    counts = key_counts(spark, root)
    cells = K.countmin_cells(counts, "key", "n", [{"eps": eps, "delta": delta, "w": w, "d": d}])
    est = K.countmin_lookup(counts, "key", cells, w, d)
    return counts.join(est, "key").select("key", F.col("n").alias("n_true"), "estimate")


def countmin_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Summed absolute error of each sketch's top ten against the true top ten, matched by rank."""
    counts = key_counts(spark, root)
    settings = _countmin_settings()
    true_top = top_k_sources(spark, root).select("rank", F.col("key").alias("true_key"), F.col("n").alias("true_n"))
    cells = K.countmin_cells(counts, "key", "n", settings)
    setting = ["eps", "delta", "w", "d"]
    best_first = Window.partitionBy(*setting).orderBy(F.desc("estimate"), F.asc("key"))
    top = (K.countmin_estimates(counts, "key", cells, settings)
           .withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= TOP_K))
    errors = top.join(F.broadcast(true_top), "rank").groupBy(*setting).agg(  # ten rows
        F.sum(F.abs(F.col("estimate") - F.col("true_n"))).cast("bigint").alias("abs_error"),
        F.sum((F.col("key") == F.col("true_key")).cast("int")).cast("int").alias("keys_matched"))
    return spark.range(1).select(F.inline(K.countmin_grid(settings))).join(errors, setting, "left")


def misra_gries_summary(spark: SparkSession, root: str) -> DataFrame:
    """Frequent-items summaries with 10, 100 and 1000 counters.

    Exact per-key counts (a map-side combined aggregation) reduced by the
    Misra-Gries merge step; every reported estimate is within N/(c+1) below the
    true count and every key above N/(c+1) is reported.
    """
    counts = key_counts(spark, root)
    grid = F.array(*[F.lit(c) for c in MG_COUNTERS])
    per_c = counts.select("key", "n", F.explode(grid).alias("counters"))
    parts = [K.reduce_summary(per_c.filter(F.col("counters") == c), "key", "n", c, by=["counters"])
             for c in MG_COUNTERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("counters").cast("int"), "key", "estimate")


def heavy_hitter_report(spark: SparkSession, root: str) -> DataFrame:
    """Each summary's top ten beside the true top ten, rank by rank."""
    summ = misra_gries_summary(spark, root)
    w = Window.partitionBy("counters").orderBy(F.desc("estimate"), F.asc("key"))
    est = (summ.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= TOP_K)
           .select("counters", "rank", F.col("key").alias("est_key"), F.col("estimate").alias("est_count")))
    true_top = top_k_sources(spark, root).select("rank", F.col("key").alias("true_key"), F.col("n").alias("true_count"))
    slots = spark.createDataFrame([(c, r) for c in MG_COUNTERS for r in range(1, TOP_K + 1)],
                                  "counters int, rank int")
    return (slots.join(true_top, "rank", "left").join(est, ["counters", "rank"], "left")
            .select("counters", "rank", "true_key", "true_count", "est_key", "est_count"))
