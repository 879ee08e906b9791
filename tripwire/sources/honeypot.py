"""Honeypot key stream: raw lines to ordered keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.columns import strip_ws
from tripwire.sources.store import materialize
from tripwire.sources.tables import read_table, table_path


def keys_from_lines(raw: DataFrame) -> DataFrame:
    """Strip line endings and blanks around each line; drop lines left empty.

    Inner characters are untouched: no case folding, no Unicode normalisation.
    """
    keyed = raw.select("seq", "seen_at", strip_ws("src_ip").alias("key"))
    return keyed.filter(F.col("key").isNotNull() & (F.length("key") > 0))


def ingest_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keyed stream table, stored once in arrival (seq) order and reused by the sketch jobs."""
    return materialize(spark, "honeypot_keys", [table_path(root, "honeypot_hits")],
                       lambda: keys_from_lines(read_table(spark, root, "honeypot_hits")).orderBy("seq"))
