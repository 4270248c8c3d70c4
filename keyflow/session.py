"""Session helpers: a session for the command-line jobs and the shared state folder.

Jobs that must survive executor loss cut lineage or keep progress in the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is read
from the session; the library never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the command-line jobs start with.  Adaptive execution re-plans
# joins and aggregates from runtime sizes and splits skewed shuffle
# partitions; RocksDB keeps streaming state off the JVM heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) the session a named application runs in."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, progress and published tables.

    Taken from the ``spark.checkpoint.dir`` setting, else from the
    SparkContext's checkpoint directory.  Raises when neither is set,
    because a machine-local fallback would not survive the loss of an
    executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def materialize(df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Later actions read the written data instead of recomputing it, and a
    lost executor does not force the whole plan to run again.

    With ``keep_partitioning`` the written data remembers the hash
    partitioning it was written with, so joins, aggregates and windows on
    those columns read it without another shuffle.  Adaptive execution hides
    that partitioning from the checkpoint, so it is switched off for the
    duration of the write only.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(state_root(spark))
    if not keep_partitioning:
        return df.checkpoint(eager=True)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared state root for one run of a job."""
    return f"{state_root(spark)}/keyflow/{name}-{uuid.uuid4().hex[:12]}"
