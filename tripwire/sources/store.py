"""Stored stages, run logs and text exports.

A stored stage is a Parquet table in the shared storage folder, keyed by the
stage name and a digest of its inputs.  Rerunning a job reads the stored table
instead of recomputing it, and a finished write also cuts the lineage: later
stages plan against the stored files, so a lost executor only recomputes from
there.

Every write makes a version of its own, in a folder that no other run touches.
A small notice published after the last file makes the version the current one,
so readers never see a half-written table, and results of earlier runs stay
readable.  Old versions may be deleted once no job reads them any more.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.session import stage_path


def _input_signature(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Each path with its size and time of change, read from the store that holds it."""
    sig = []
    for p in paths:
        if path_exists(spark, p):
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
            fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            p = f"{p}:{fs.getContentSummary(hpath).getLength()}:{fs.getFileStatus(hpath).getModificationTime()}"
        sig.append(p)
    return sig


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system API, so shared stores (HDFS, object stores) work."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and holds files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _notices(spark: SparkSession, folder: str) -> list[str]:
    """Published versions of a stage, oldest first."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "published"))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().toString() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def publish(spark: SparkSession, stage: str, table: DataFrame, inputs: Sequence[str] = (),
            partition_by: Sequence[str] = (), params: object = "") -> DataFrame:
    """Write ``table`` as a new version of a stage, make it the current one, and read it back.

    The result keeps reading this version, whatever other runs publish later.
    """
    folder = stage_path(spark, stage, *_input_signature(spark, inputs), params)
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    writer = table.write.partitionBy(*partition_by) if partition_by else table.write
    writer.parquet(os.path.join(folder, "versions", version))
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "published", version))
    notice = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, False)
    # the schema keeps partition columns typed as built (discovery would guess)
    notice.write(bytearray(table.schema.json().encode()))
    notice.close()
    return _read_version(spark, folder, version)


def _read_version(spark: SparkSession, folder: str, version: str) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(spark.read.text(os.path.join(folder, "published", version), wholetext=True).first()[0]))
    return spark.read.schema(schema).parquet(os.path.join(folder, "versions", version))


def materialize(spark: SparkSession, stage: str, inputs: Sequence[str],
                build: Callable[[], DataFrame], partition_by: Sequence[str] = (),
                params: object = "") -> DataFrame:
    """Read the current version of ``stage`` for these inputs, or build and publish the first one."""
    folder = stage_path(spark, stage, *_input_signature(spark, inputs), params)
    notices = _notices(spark, folder)
    if notices:
        return _read_version(spark, folder, os.path.basename(notices[-1]))
    return publish(spark, stage, build(), inputs, partition_by, params)


def append_run_log(spark: SparkSession, log_name: str, rows: DataFrame, params: dict) -> DataFrame:
    """Append result rows to a Parquet run log, stamped with a run id, the time and the run's parameters.

    Returns the rows of this run as the log holds them, without the stamps.
    """
    run = uuid.uuid4().hex
    stamped = rows.withColumn("run_id", F.lit(run)).withColumn("run_at", F.current_timestamp())
    for k, v in sorted(params.items()):
        stamped = stamped.withColumn(f"param_{k}", F.lit(str(v)))
    stamped.write.mode("append").partitionBy("run_id").parquet(_log_path(spark, log_name))
    return read_run_log(spark, log_name, run_id=run).select(*rows.columns)


def _log_path(spark: SparkSession, log_name: str) -> str:
    return os.path.join(stage_path(spark, "run_logs", log_name), "runs")


def read_run_log(spark: SparkSession, log_name: str, **filters: object) -> DataFrame:
    """Read a run log back, optionally filtered by column values (e.g. run_id, scenario, level)."""
    df = spark.read.option("mergeSchema", True).parquet(_log_path(spark, log_name))
    for k, v in filters.items():
        df = df.filter(F.col(k) == F.lit(v))
    return df


def export_feature_text(df: DataFrame, features: Sequence[str], label: str, path: str) -> None:
    """Write feature rows as space-separated text with the label last."""
    line = F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("nan")) for c in [*features, label]])
    df.select(line.alias("value")).write.mode("overwrite").text(path)
