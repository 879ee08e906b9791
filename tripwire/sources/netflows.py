"""NetFlow exports: raw read, label mapping, the cleaned per-scenario flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.columns import flow_label
from tripwire.sources.store import materialize
from tripwire.sources.tables import read_table, table_path

FLOW_COLUMNS = ["flow_id", "scenario", "StartTime", "Dur", "Proto", "SrcAddr", "Sport", "Dir", "DstAddr",
                "Dport", "State", "sTos", "dTos", "TotPkts", "TotBytes", "SrcBytes", "label"]


def clean_flows(raw: DataFrame) -> DataFrame:
    """Label flows (1 botnet, 0 normal, 2 background), keep labelled flows with both endpoints and ports.

    Ports stay text (``0x0303`` and ``771`` differ); ``Dir`` loses its padding.
    """
    df = raw.withColumn("label", flow_label("Label")).withColumn("Dir", F.trim("Dir"))
    kept = df.filter(F.col("label").isin(0, 1) & F.col("SrcAddr").isNotNull() & F.col("DstAddr").isNotNull()
                     & F.col("Sport").isNotNull() & F.col("Dport").isNotNull())
    return kept.select(*FLOW_COLUMNS)


def ingest_flows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flows, stored partitioned by scenario and reused when rerun."""
    return materialize(spark, "netflows_clean", [table_path(root, "netflows")],
                       lambda: clean_flows(read_table(spark, root, "netflows")), partition_by=["scenario"])


def labelled_flows(spark: SparkSession, root: str) -> DataFrame:
    """Botnet and normal flows with only the label filter: endpoint nulls do not drop rows."""
    raw = read_table(spark, root, "netflows")
    return (raw.withColumn("label", flow_label("Label")).filter(F.col("label").isin(0, 1))
            .withColumn("Dir", F.trim("Dir")))
