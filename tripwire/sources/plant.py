"""Water-plant sensor logs: numbered rows per plant and run, and the long (signal, value) form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.columns import attack_label
from tripwire.operators.ordering import integral_bucket, positions
from tripwire.sources.store import materialize
from tripwire.sources.tables import PLANT_SIGNALS, read_table, table_path

RUNS = (("normal", "plant_normal"), ("attack", "plant_attack"))


def check_same_columns(a: DataFrame, b: DataFrame) -> None:
    """Both logs must carry the same column list (names compared trimmed, in order)."""
    ca, cb = [c.strip() for c in a.columns], [c.strip() for c in b.columns]
    if ca != cb:
        raise ValueError(f"plant logs differ in columns: {ca} vs {cb}")


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows of both runs with run, t (0-based position by line_no within plant and run) and label."""
    check_same_columns(*[spark.read.parquet(table_path(root, t)) for _, t in RUNS])  # the files' own columns
    normal, attack = (read_table(spark, root, t) for _, t in RUNS)
    both = (normal.withColumn("run", F.lit("normal"))
            .unionByName(attack.withColumn("run", F.lit("attack"))))
    both = both.select("run", "plant_id", "line_no", F.trim("Timestamp").alias("timestamp"),
                       attack_label("status").alias("label"), *[F.col(s).alias(s.strip()) for s in PLANT_SIGNALS])
    return positions(both, ["plant_id", "run"], ["line_no"], integral_bucket(both, "line_no")(F.col("line_no")), "t")


def plant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Numbered wide rows, stored partitioned by plant and reused when rerun."""
    return materialize(spark, "plant_rows", [table_path(root, t) for _, t in RUNS],
                       lambda: number_rows(spark, root), partition_by=["plant_id"])


def to_long(rows: DataFrame, signals=PLANT_SIGNALS, keep=("run", "plant_id", "t", "line_no", "timestamp", "label")) -> DataFrame:
    """One row per source row and signal, value as stored (null kept)."""
    cells = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value")) for s in signals])
    return rows.select(*keep, F.inline(cells))
