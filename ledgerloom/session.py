"""Spark session settings and the shared scratch folder.

Jobs that cut lineage or write intermediate tables use the folder named by the
cluster's ``spark.checkpoint.dir``. It must be shared storage visible to every
executor, so a job never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the ledger jobs are tuned for: results do not depend on the
# session's time zone; AQE re-plans joins (broadcasting a side only when its
# measured size is under the threshold), splits skewed join partitions and
# coalesces small ones towards 256 MB; file splits are 256 MB so a very large
# table does not become millions of tasks; streaming state (the ids already
# seen by the deduplicating streams) lives in RocksDB, off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the cluster.

    A session in local mode has no other machines, so a temporary folder serves
    where none is configured. On a cluster that raises: scratch data in a local
    folder would be lost with the executor that wrote it.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and re.fullmatch(r"local(\[.*\])?", context.master):
            root = tempfile.mkdtemp(prefix="ledgerloom-")
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running ledger jobs")
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that do not need each other at the same time; their results, in order.

    Small Spark jobs spend most of their time being planned and started, so four at a time keep the cluster busy.
    """
    with ThreadPoolExecutor(4) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/ledgerloom-output/{job}/{uuid.uuid4().hex}"
