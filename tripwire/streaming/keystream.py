"""Key-stream summaries kept up to date by Structured Streaming.

All read the honeypot table as a file stream and run with an
``availableNow`` trigger, so a call consumes whatever is new and stops; the
checkpoint folder (in the shared storage root, keyed by the input) makes a
rerun resume after the last committed micro-batch.  Sinks are written per
batch id with overwrite, so a retried batch replaces its own output and every
row lands exactly once.

* Count-Min: a streaming aggregation over (row, col); its state is at most
  d x w rows whatever the stream length.
* Misra-Gries: every micro-batch's counts per key are merged into the summary of
  the batches before it, which holds at most ``counters`` keys.
* Seen-before tags: a stateless probe of each micro-batch against a Bloom filter
  built from history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.columns import strip_ws
from tripwire.functions.murmur import murmur3_seeds
from tripwire.operators import sketches as K
from tripwire.session import stage_path
from tripwire.sources.store import is_folder, path_exists
from tripwire.sources.tables import HONEYPOT_SCHEMA, table_path


BATCH_BYTES = 256 << 20  # of files in a micro-batch: each batch has costs of its own, however few rows it brings


def key_stream(spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The honeypot table as a stream of (seq, seen_at, key), lines trimmed, empty ones dropped."""
    reader = spark.readStream.schema(HONEYPOT_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
    table = table_path(root, "honeypot_hits")
    if is_folder(spark, table):  # a table of many part files
        raw = reader.parquet(table)
    else:
        raw = reader.option("pathGlobFilter", "honeypot_hits*.parquet").parquet(root)
    keyed = raw.select("seq", "seen_at", strip_ws("src_ip").alias("key"))
    return keyed.filter(F.col("key").isNotNull() & (F.length("key") > 0))


def _locations(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    base = stage_path(spark, f"stream_{name}", table_path(root, "honeypot_hits"))
    return os.path.join(base, "checkpoint"), os.path.join(base, "out")


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_countmin_cells(spark: SparkSession, root: str, eps: float = 0.01, delta: float = 0.01,
                          stream: DataFrame | None = None, name: str = "countmin") -> DataFrame:
    """Count-Min cells (row, col, n) after consuming the stream; equals the batch sketch."""
    w, d = K.countmin_size(eps, delta)
    keys = stream if stream is not None else key_stream(spark, root)
    cells = (keys.select(F.posexplode(murmur3_seeds("key", d)).alias("row", "_h"))
             .select(F.col("row").cast("int").alias("row"),
                     F.pmod(F.col("_h").cast("bigint"), F.lit(w)).cast("int").alias("col"))
             .groupBy("row", "col").agg(F.count(F.lit(1)).alias("n")))
    checkpoint, out = _locations(spark, name, root)

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        # complete output: the whole (bounded) sketch, replaced atomically per batch
        batch.write.mode("overwrite").parquet(out)

    _run(cells.writeStream.outputMode("complete").foreachBatch(snapshot), checkpoint)
    return spark.read.parquet(out).select("row", "col", F.col("n").cast("bigint"))


def stream_heavy_hitter_summary(spark: SparkSession, root: str, counters: int = 100,
                                stream: DataFrame | None = None, name: str = "heavy_hitters") -> DataFrame:
    """Misra-Gries summary (key, estimate) of everything consumed so far, at most ``counters`` keys.

    Every micro-batch is counted per key, added to the summary that the batch before it left,
    and reduced again.  A repeated batch starts from the same earlier summary, so it counts once.
    """
    keys = stream if stream is not None else key_stream(spark, root)
    checkpoint, out = _locations(spark, name, root)

    def summary_of(batch_id: int) -> str:
        return os.path.join(out, f"batch_id={batch_id}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("key").agg(F.count("*").alias("n"))
        if batch_id > 0:
            before = batch.sparkSession.read.schema("key string, estimate bigint").parquet(summary_of(batch_id - 1))
            counts = counts.unionByName(before.withColumnRenamed("estimate", "n")).groupBy("key").agg(F.sum("n").alias("n"))
        K.reduce_summary(counts, "key", "n", counters).write.mode("overwrite").parquet(summary_of(batch_id))

    _run(keys.select("key").writeStream.foreachBatch(merge), checkpoint)
    if not path_exists(spark, out):
        return spark.createDataFrame([], "key string, estimate bigint")
    summaries = spark.read.schema("key string, estimate bigint, batch_id bigint").parquet(out)
    last = summaries.agg(F.max("batch_id")).first()[0]
    return summaries.filter(F.col("batch_id") == F.lit(last)).select("key", "estimate")


def stream_tags(spark: SparkSession, root: str, words: DataFrame, m: int, k: int, from_seq: int,
                stream: DataFrame | None = None, name: str = "seen_before") -> DataFrame:
    """Tag each streamed key at or after ``from_seq`` with membership in a Bloom filter (stateless)."""
    keys = stream if stream is not None else key_stream(spark, root)
    tail = keys.filter(F.col("seq") >= F.lit(from_seq)).select("seq", "key")
    checkpoint, out = _locations(spark, name, root)

    def probe(batch: DataFrame, batch_id: int) -> None:
        tags = K.bloom_probe(batch.select("key").distinct(), "key", words, m, k)  # a frequent key is probed once
        tagged = batch.join(tags, "key").select("seq", "key", F.col("present").alias("seen"))
        tagged.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    _run(tail.writeStream.foreachBatch(probe), checkpoint)
    if not path_exists(spark, out):
        return spark.createDataFrame([], "seq bigint, key string, seen boolean")
    return spark.read.parquet(out).select("seq", "key", "seen")


def stream_hourly_counts(spark: SparkSession, root: str, stream: DataFrame | None = None, name: str = "hourly_hits") -> DataFrame:
    """Hits per UTC hour of event time and key after consuming the stream; late hits count in their own hour.

    Every micro-batch stores the counts of its own hits, and a repeated batch replaces them.  Their sums are
    current after each batch, so the stream keeps no state and its batches don't grow with what came before.
    """
    keys = stream if stream is not None else key_stream(spark, root)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("seen_at") / 3600) * 3600)
    checkpoint, out = _locations(spark, name, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour", "key").agg(F.count("*").alias("n"))
        counts.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    _run(keys.select(hour.alias("hour"), "key").writeStream.foreachBatch(sink), checkpoint)
    if not path_exists(spark, out):
        return spark.createDataFrame([], "hour timestamp, key string, n bigint")
    return spark.read.parquet(out).groupBy("hour", "key").agg(F.sum("n").alias("n"))
