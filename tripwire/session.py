"""Session settings and the shared storage folder used for stored stages."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC wall clock, adaptive execution with
# skew-join splitting, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value, so Python workers need not import this package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tripwire", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stored stages.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder (as in tests); a cluster
    session without it is a configuration error, because a machine-local folder
    would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tripwire-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def stage_path(spark: SparkSession, stage: str, *inputs: object) -> str:
    """Folder of a stored stage, keyed by its name and a digest of its inputs."""
    digest = hashlib.sha1("|".join(map(str, inputs)).encode()).hexdigest()[:16]
    return os.path.join(storage_root(spark), "stages", stage, digest)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    Used between rounds of iterative jobs so plans do not grow with the rounds
    and a lost executor recomputes from the last checkpoint only.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks, workers: int = 4) -> list:
    """Run independent driver-side fits (each launching its own Spark jobs) from a thread pool.

    Spark schedules the jobs of all threads together, so many small iterative
    fits (one per fold) overlap instead of waiting on each other's job latency.
    Results come back in task order.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
