"""Declared schemas of the raw tables and their readers.

Raw tables are read with a declared schema (no inference), so a changed export
fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 51 plant signals in log column order: flow (FIT), level (LIT), analyser
# (AIT), pressure (PIT, DPIT), valves (MV), pumps (P) and UV units, by stage.
PLANT_SIGNALS = [
    "FIT101", "LIT101", "MV101", "P101", "P102",
    "AIT201", "AIT202", "AIT203", "FIT201", "MV201", "P201", "P202", "P203", "P204", "P205", "P206",
    "DPIT301", "FIT301", "LIT301", "MV301", "MV302", "MV303", "MV304", "P301", "P302",
    "AIT401", "AIT402", "FIT401", "LIT401", "P401", "P402", "P403", "P404", "UV401",
    "AIT501", "AIT502", "AIT503", "AIT504", "FIT501", "FIT502", "FIT503", "FIT504", "P501", "P502",
    "PIT501", "PIT502", "PIT503",
    "FIT601", "P601", "P602", "P603",
]

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("txid", T.LongType()),
    T.StructField("bookingdate", T.TimestampType()),
    T.StructField("issuercountrycode", T.StringType()),
    T.StructField("txvariantcode", T.StringType()),
    T.StructField("bin", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currencycode", T.StringType()),
    T.StructField("shoppercountrycode", T.StringType()),
    T.StructField("shopperinteraction", T.StringType()),
    T.StructField("simple_journal", T.StringType()),
    T.StructField("cardverificationcodesupplied", T.BooleanType()),
    T.StructField("cvcresponsecode", T.IntegerType()),
    T.StructField("creationdate", T.TimestampType()),
    T.StructField("accountcode", T.StringType()),
    T.StructField("mail_id", T.StringType()),
    T.StructField("ip_id", T.StringType()),
    T.StructField("card_id", T.StringType()),
])

PLANT_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()),
     T.StructField("plant_id", T.LongType()),
     T.StructField("Timestamp", T.StringType())]
    + [T.StructField(s, T.DoubleType()) for s in PLANT_SIGNALS]
    + [T.StructField("status", T.StringType())]
)

NETFLOWS_SCHEMA = T.StructType([
    T.StructField("flow_id", T.LongType()),
    T.StructField("StartTime", T.StringType()),
    T.StructField("Dur", T.DoubleType()),
    T.StructField("Proto", T.StringType()),
    T.StructField("SrcAddr", T.StringType()),
    T.StructField("Sport", T.StringType()),
    T.StructField("Dir", T.StringType()),
    T.StructField("DstAddr", T.StringType()),
    T.StructField("Dport", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("sTos", T.DoubleType()),
    T.StructField("dTos", T.DoubleType()),
    T.StructField("TotPkts", T.LongType()),
    T.StructField("TotBytes", T.LongType()),
    T.StructField("SrcBytes", T.LongType()),
    T.StructField("Label", T.StringType()),
    T.StructField("scenario", T.LongType()),
])

HONEYPOT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("seen_at", T.TimestampType()),
    T.StructField("src_ip", T.StringType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "plant_normal": PLANT_SCHEMA,
    "plant_attack": PLANT_SCHEMA,
    "netflows": NETFLOWS_SCHEMA,
    "honeypot_hits": HONEYPOT_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw Parquet table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
