"""Running continuous jobs: triggers, progress folders and tables published per batch.

A job's progress (source offsets and operator state) lives in its
checkpoint folder, so a stopped job resumes where it left off.  Sinks that
keep a *table* current cannot append, so each micro-batch writes the rows
it changed into a folder named by its batch id.  A batch that is retried
after a failure overwrites its own folder, which makes the write
idempotent; the table is the latest row per key over all batch folders,
and a deleted key is a row with ``_deleted`` set.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keyflow.sources.files import exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BATCH_COLUMN = "batch_id"
DELETED_COLUMN = "_deleted"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap, spilling to local disk, checkpointed).

    Changelog checkpointing uploads each batch's changes instead of a full
    snapshot, which keeps commit time flat as state grows.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def drop_copies(stream: DataFrame, ids: list[str], copy_horizon: str | None = None) -> DataFrame:
    """Drop copies of a record that arrive in any later batch.

    Without ``copy_horizon`` every record identity is remembered: exact, with
    state that grows with the number of distinct records (kept in RocksDB).
    With a horizon such as ``"3 days"`` an identity is forgotten once event
    time has moved that far past the record, which bounds the state; a record
    arriving more than the horizon behind the newest event time is then
    dropped as late, so the horizon must exceed the log's worst lateness.
    Copies carry the same record time, so adding it to the identity is exact.
    """
    if copy_horizon is None:
        return stream.dropDuplicates(ids)
    return stream.withWatermark("timestamp", copy_horizon).dropDuplicates([*ids, "timestamp"])


def publish_batch(changes: DataFrame, table_dir: str, batch_id: int, keys: list[str] | None = None,
                  compact_every: int = 100) -> None:
    """Write one batch's changed rows into ``table_dir/batch_id=<id>``, replacing a previous attempt.

    ``keys`` are those of a table that holds the last row for each key.  After
    every ``compact_every`` batches such a table is compacted.
    """
    changes.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}")
    if keys and (batch_id + 1) % compact_every == 0:
        compact_table(changes.sparkSession, table_dir, keys)


def start_with_partitions(writer, spark: SparkSession, state_partitions: int | None):
    """Start a stream writer with ``state_partitions`` shuffle partitions (the stream keeps its own copy)."""
    if not state_partitions:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def partitions_of_batches(spark: SparkSession) -> int:
    """As many partitions as the cluster has cores, or fewer if the session says so.

    A session's ``spark.sql.shuffle.partitions`` suits whole tables.  A batch is
    far smaller, and every partition costs each of its steps a task, and a state store.
    """
    return min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


COMPACTED = "_compacted"


def _last_snapshot(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """The last batch id folded into a finished snapshot and the snapshot's folder, if any."""
    try:
        row = spark.read.parquet(f"{table_dir}/{COMPACTED}/_manifest").agg(F.max(F.struct("upto", "folder"))).first()[0]
    except AnalysisException:
        return None
    return row and (row["upto"], row["folder"])


def _contents(spark: SparkSession, table_dir: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """The last row per key over the newest finished snapshot and the batches after it (up to ``upto``)."""
    rows = spark.read.parquet(table_dir)
    if upto is not None:
        rows = rows.filter(F.col(BATCH_COLUMN) <= upto)
    last = _last_snapshot(spark, table_dir)
    if last is not None and (upto is None or last[0] <= upto):
        snapshot_at, folder = last
        snapshot = spark.read.parquet(f"{table_dir}/{COMPACTED}/{folder}").withColumn(
            BATCH_COLUMN, F.lit(snapshot_at))
        rows = rows.filter(F.col(BATCH_COLUMN) > snapshot_at).unionByName(snapshot, allowMissingColumns=True)
    value_cols = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    last = F.max(F.struct(F.col(BATCH_COLUMN).cast("long"), *[F.col(c) for c in value_cols])).alias("_last")
    current = rows.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols])
    if DELETED_COLUMN in value_cols:
        current = current.filter(~F.coalesce(F.col(DELETED_COLUMN), F.lit(False))).drop(DELETED_COLUMN)
    return current


def read_table(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """The current contents of a table published per batch: the last row per key, deletions dropped.

    When the table has been compacted, the newest finished snapshot stands
    for every batch up to it, and only later batch folders are read.
    """
    return _contents(spark, table_dir, keys)


def compact_table(spark: SparkSession, table_dir: str, keys: list[str]) -> int | None:
    """Fold every finished batch into one snapshot so readers stop scanning all batch folders.

    A batch is finished once its folder has the marker that Spark writes
    last, so one that is being written is left for the next time.  Each
    snapshot gets a folder of its own below ``_compacted``, and readers only
    use those recorded in the manifest, so a compaction that stops half-way
    is never read.  Nothing is deleted: batch folders up to the snapshot are
    simply no longer read.  Returns the snapshot's batch id, or None if no
    batch is finished.
    """
    batches = [r[0] for r in spark.read.parquet(table_dir).select(BATCH_COLUMN).distinct()
               .orderBy(F.desc(BATCH_COLUMN)).limit(2).collect()]
    finished = [b for b in batches if exists(spark, f"{table_dir}/{BATCH_COLUMN}={b}/_SUCCESS")]
    if not finished:
        return None
    upto, folder = int(finished[0]), f"upto={finished[0]}-{uuid.uuid4().hex[:12]}"
    _contents(spark, table_dir, keys, upto).write.parquet(f"{table_dir}/{COMPACTED}/{folder}")
    spark.createDataFrame([(upto, folder)], "upto long, folder string").write.mode("append").parquet(
        f"{table_dir}/{COMPACTED}/_manifest")
    return upto


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows appended per batch (for append-only outputs such as quarantines and topics)."""
    return spark.read.parquet(table_dir).drop(BATCH_COLUMN)


def run_until_caught_up(stream: DataFrame, checkpoint: str, name: str,
                        handler: Callable[[DataFrame, int], None] | None = None,
                        output_mode: str = "append", sink: tuple[str, str] | None = None,
                        available_now: bool = True, processing_time: str | None = None,
                        state_partitions: int | None = None):
    """Start a query with a stable name and checkpoint and, for ``available_now``, wait until it has caught up.

    ``handler(batch_df, batch_id)`` makes a ``foreachBatch`` sink; ``sink``
    (format, path) makes a file sink instead.  With ``available_now`` the
    query processes everything present at start (in as many batches as the
    source limits allow) and stops; otherwise it keeps running on the given
    processing-time trigger and the running query is returned.  A new query
    gets ``state_partitions`` state partitions, by default the session's
    ``spark.sql.shuffle.partitions``; a resumed one keeps its own.
    """
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    elif sink is not None:
        writer = writer.format(sink[0]).option("path", sink[1])
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = start_with_partitions(writer, stream.sparkSession, state_partitions)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
