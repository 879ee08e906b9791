"""Streaming versions of the key-stream summaries, read from the honeypot table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import sketches as K
from tripwire.plans.keystream import BLOOM_P, _bloom_inputs, split_keys
from tripwire.streaming import keystream as S


def stream_countmin(spark: SparkSession, root: str) -> DataFrame:
    """Count-Min sketch (eps = delta = 0.01) maintained over the stream; equal to the batch sketch."""
    return S.stream_countmin_cells(spark, root)


def stream_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Misra-Gries summary with 100 counters kept across micro-batches with bounded state."""
    return S.stream_heavy_hitter_summary(spark, root, counters=100)


def stream_seen_before(spark: SparkSession, root: str) -> DataFrame:
    """Second-half keys, streamed, tagged by the first-half Bloom filter."""
    train, _, n = _bloom_inputs(spark, root)
    m, k = K.bloom_size(n, BLOOM_P)
    words = K.bloom_words(K.bloom_bits(train, "key", m, k)).cache()
    first_test = split_keys(spark, root).filter(F.col("split") == "test").agg(F.min("seq")).first()[0]
    if first_test is None:
        return spark.createDataFrame([], "seq bigint, key string, seen boolean")
    return S.stream_tags(spark, root, words, m, k, int(first_test))


def stream_hourly_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits per source address and hour of event time, kept up to date over the stream, to spot bursts."""
    return S.stream_hourly_counts(spark, root)
