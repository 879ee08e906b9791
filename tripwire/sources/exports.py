"""Payments, flows and plant logs read from the text files in which they are exported.

The lines of all files lie in one table (line_id, path, line).  Each file names its
columns in a header of its own, in any order; fields are separated by commas and never
quoted.  A line with another number of fields than its header is no row: it goes to a
quarantine table with its path, so that a damaged export can be traced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.functions.columns import attack_label
from tripwire.sources.store import materialize
from tripwire.sources.tables import NETFLOWS_SCHEMA, PAYMENTS_SCHEMA, PLANT_SIGNALS, read_table, table_path


def split_lines(lines: DataFrame, names: Sequence[str], preamble: bool = False) -> DataFrame:
    """Every line below a header as (line_id, path, line, whole, fields); blank lines are left out.

    ``fields`` follows the order of ``names``, null where a field is empty or the file has no
    such column; ``whole`` tells whether the line has as many fields as its header.  The header
    is a file's first line that is not blank, after its very first line if ``preamble`` is set.
    Header names lose surrounding blanks, fields keep them.
    """
    lines = lines.select("line_id", "path", F.regexp_replace("line", r"\r\z", "").alias("line"))
    if preamble:
        first = lines.groupBy("path").agg(F.min("line_id").alias("_first"))
        lines = lines.join(first, "path").filter("line_id > _first").drop("_first")
    lines = lines.filter(F.trim("line", F.lit(" \t\r")) != "")
    headers = lines.groupBy("path").agg(F.min(F.struct("line_id", "line")).alias("_h"))
    headers = headers.select("path", F.col("_h.line_id").alias("_top"),
                             F.transform(F.split("_h.line", ",", -1), lambda h: F.trim(h)).alias("_names"))
    places = F.array(*[F.array_position("_names", n).cast("int") - 1 for n in names])
    headers = headers.select("path", "_top", F.size("_names").alias("_width"), places.alias("_places"))
    found = lines.join(headers, "path").filter("line_id > _top").withColumn("_f", F.split("line", ",", -1))
    return found.select("line_id", "path", "line", (F.size("_f") == F.col("_width")).alias("whole"),
                        F.transform("_places", lambda i: F.nullif(F.get("_f", i), F.lit(""))).alias("fields"))


def typed(text: Column, kind: T.DataType) -> Column:
    """Text as a value of type ``kind``: times in UTC, booleans True or False; null where it is none."""
    if isinstance(kind, T.BooleanType):
        return F.when(text == "True", True).when(text == "False", False)
    if isinstance(kind, T.TimestampType):
        return F.concat(text, F.lit("Z")).try_cast(kind)
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def _read(spark: SparkSession, root: str, name: str, files: Column, names: Sequence[str], preamble: bool = False) -> DataFrame:
    """Whole lines of the chosen files, one column per name; other lines are stored as stage ``<name>_quarantine``."""
    lines = split_lines(read_table(spark, root, "export_lines").filter(files), names, preamble)
    materialize(spark, f"{name}_quarantine", [table_path(root, "export_lines")],
                lambda: lines.filter("not whole").select("line_id", "path", "line"))
    return lines.filter("whole").select("line_id", "path", *[F.col("fields")[i].alias(n) for i, n in enumerate(names)])


def quarantined(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lines (line_id, path, line) that the last read of ``payments``, ``flows`` or ``sensors`` left out."""
    return materialize(spark, f"{name}_quarantine", [table_path(root, "export_lines")], _not_read)


def _not_read() -> DataFrame:
    raise LookupError("these exports have not been read yet")


def payments_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """Payments of all files payments/*.csv, typed as the payments table; NA counts as missing."""
    files = F.col("path").startswith("payments/") & F.col("path").endswith(".csv")
    rows = _read(spark, root, "payments", files, PAYMENTS_SCHEMA.names)
    return rows.select("line_id", *[typed(F.nullif(F.col(f.name), F.lit("NA")), f.dataType).alias(f.name) for f in PAYMENTS_SCHEMA])


def flows_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """Flows of all files *.binetflow, typed as the flow table; the scenario comes from the folder."""
    kept = [f for f in NETFLOWS_SCHEMA if f.name not in ("flow_id", "scenario")]
    rows = _read(spark, root, "flows", F.col("path").endswith(".binetflow"), [f.name for f in kept])
    scenario = F.regexp_extract("path", r"flows/([0-9]+)/", 1).try_cast("bigint")
    return rows.select("line_id", scenario.alias("scenario"), *[typed(F.col(f.name), f.dataType).alias(f.name) for f in kept])


def sensors_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all plant logs plant/<plant>/*: time as text, the 51 signals, label 1 during an attack."""
    rows = _read(spark, root, "sensors", F.col("path").startswith("plant/"), ["Timestamp", *PLANT_SIGNALS, "Normal/Attack"],
                 preamble=True)
    plant = F.regexp_extract("path", r"^plant/([0-9]+)/", 1).try_cast("bigint")
    return rows.select("line_id", plant.alias("plant_id"), F.trim("Timestamp").alias("Timestamp"),
                       *[F.col(s).try_cast("double").alias(s) for s in PLANT_SIGNALS],
                       attack_label(F.col("`Normal/Attack`")).alias("label"))
