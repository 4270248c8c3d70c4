"""The orders application as continuous jobs over the orders log read as a stream.

* ``run_orders_ingest_stream`` decodes the log once into a table of typed
  orders and quarantined records, committed exactly once per batch.
* ``run_orders_revenue_stream`` reads that table as a stream and keeps the
  count-and-revenue table per (order type, store) current.
* ``run_orders_by_type_stream`` writes the orders of each type into a table
  of its own, within a budget of undecodable records.
* ``run_orders_count_from_latest`` starts at the log end on its first run and
  afterwards resumes from its saved progress.

Copies of a record can arrive in different batches; a stateful
de-duplication on (partition, offset) drops them before anything is
counted.  Its state grows with the number of distinct records in the log
and lives in the state store (RocksDB), not on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keyflow.plans.orders import (
    BRANCH_TOPICS, ORDER_ID_COLS, ORDERS_LOG, classify_orders, order_rejects, revenue_by_type_location, routed_orders,
    valid_orders,
)
from keyflow.schemas import ENVELOPE, ORDER_COLUMNS
from keyflow.session import run_folder
from keyflow.sources.files import exists
from keyflow.sources.logs import merge_logs, read_log, read_log_stream, table_path
from keyflow.streaming.error_budget import settle_rejects
from keyflow.streaming.runtime import (
    BATCH_COLUMN, drop_copies, partitions_of_batches, publish_batch, read_table, run_until_caught_up, start_with_partitions,
    use_rocksdb_state,
)

GROUP_KEYS = ["order_type", "location_id"]


def _deduplicated(stream: DataFrame, copy_horizon: str | None) -> DataFrame:
    return drop_copies(stream, ORDER_ID_COLS, copy_horizon)


def decoded_schema(spark: SparkSession):
    """Schema of the decoded-orders table (typed fields, raw value and reason of rejects, status)."""
    return classify_orders(spark.createDataFrame([], ENVELOPE)).schema


def run_orders_ingest_stream(spark: SparkSession, log_path: str, out_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             every: str | None = None, copy_horizon: str | None = None) -> dict[str, str]:
    """Decode the orders log continuously into the ``orders_decoded`` table, partitioned by status.

    ``status=valid`` holds the typed orders and ``status=rejected`` the
    quarantine (raw value and reason).  The table is written by Spark's file
    sink, which commits each batch's files exactly once, so a retried batch
    or a restart never adds a row twice, and later jobs can read the table
    as a stream of committed files.
    """
    use_rocksdb_state(spark)
    paths = {"orders_decoded": f"{out_dir}/orders_decoded"}
    staged = classify_orders(_deduplicated(read_log_stream(spark, log_path, max_files_per_trigger), copy_horizon))
    writer = (staged.writeStream.queryName("orders-ingest").format("parquet").partitionBy("status")
              .option("path", paths["orders_decoded"]).option("checkpointLocation", f"{out_dir}/_progress/ingest")
              .outputMode("append"))
    _run(spark, writer, available_now, every)
    return paths


def _run(spark: SparkSession, writer, available_now: bool, every: str | None, state_partitions: int | None = None):
    if available_now:
        query = start_with_partitions(writer.trigger(availableNow=True), spark, state_partitions)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    writer = writer.trigger(processingTime=every) if every else writer
    return start_with_partitions(writer, spark, state_partitions)


def typed_orders(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The valid, typed orders written by the ingest stream."""
    return spark.read.parquet(paths["orders_decoded"]).filter(F.col("status") == "valid").select(*ORDER_COLUMNS)


def quarantined_orders(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The rejected records written by the ingest stream: partition, offset, raw value and reason."""
    rows = spark.read.parquet(paths["orders_decoded"]).filter(F.col("status") == "rejected")
    return rows.select("partition", "offset", "value", "reason")


def run_orders_revenue_stream(spark: SparkSession, log_path: str, out_dir: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              every: str | None = None, copy_horizon: str | None = None) -> dict[str, str]:
    """Keep ``orders_revenue`` (order_count, revenue per type and store) current, with a quarantine.

    Two stages: the ingest stream de-duplicates and decodes the log once into
    the decoded-orders table (valid orders and quarantine); the revenue
    query reads that table's committed files as a stream and keeps a
    streaming aggregation whose changed groups are published per batch.
    Each stage has its own progress folder, so either can be stopped and
    resumed without loss or double counting.
    """
    paths = run_orders_ingest_stream(spark, log_path, out_dir, max_files_per_trigger, available_now, every,
                                     copy_horizon)
    paths["orders_revenue"] = f"{out_dir}/orders_revenue"
    decoded = (spark.readStream.schema(decoded_schema(spark)).parquet(paths["orders_decoded"])
               .filter(F.col("status") == "valid"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, paths["orders_revenue"], batch_id, GROUP_KEYS)

    run_until_caught_up(revenue_by_type_location(decoded.select(*ORDER_COLUMNS)), f"{out_dir}/_progress/revenue",
                        "orders-revenue", handler=publish, output_mode="update", available_now=available_now,
                        processing_time=every)
    return paths


def run_orders_by_type_stream(spark: SparkSession, log: str | DataFrame, out_dir: str, max_rejects: int | None = None,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              every: str | None = None, copy_horizon: str | None = None,
                              state_partitions: int | None = None) -> dict[str, str]:
    """Write each valid order into the table of its type, ``general_orders`` or ``restaurant_orders``.

    ``log`` is a landed log or any stream of envelope rows.  Rejected records
    go to ``rejects`` with their raw value and reason.  Once the rejects of
    all batches exceed ``max_rejects`` the job fails with
    ``ErrorBudgetExceeded``, before it writes valid orders of that batch.  It
    takes up that batch again when it is restarted.

    A batch appears in both tables at once: ``read_orders_by_type`` reads the
    batches listed in ``batches``, where each is entered last.  One that
    stopped between the tables is written again under its own id.

    A new job gets ``state_partitions``, by default as ``partitions_of_batches`` says, and keeps them.
    """
    use_rocksdb_state(spark)
    paths = {name: f"{out_dir}/{name}" for name in (*BRANCH_TOPICS.values(), "rejects", "reject_counts", "batches")}
    stream = _deduplicated(read_log_stream(spark, log, max_files_per_trigger), copy_horizon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = classify_orders(batch).persist()
        try:
            settle_rejects(order_rejects(staged), paths["rejects"], paths["reject_counts"], batch_id, max_rejects)
            for order_type, name in BRANCH_TOPICS.items():
                publish_batch(valid_orders(staged).filter(F.col("order_type") == order_type), paths[name], batch_id)
        finally:
            staged.unpersist()
        publish_batch(spark.range(0, 1, 1, 1).select(F.current_timestamp().alias("finished")), paths["batches"], batch_id)

    run_until_caught_up(stream, f"{out_dir}/_progress/by-type", "orders-by-type", handler=handle,
                        available_now=available_now, processing_time=every,
                        state_partitions=state_partitions or partitions_of_batches(spark))
    return paths


def read_orders_by_type(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The orders of all finished batches, with ``target_table`` and ``batch_id``."""
    finished = spark.read.parquet(paths["batches"]).select(BATCH_COLUMN)
    tables = [spark.read.parquet(paths[name]).withColumn("target_table", F.lit(name)) for name in BRANCH_TOPICS.values()]
    return merge_logs(*tables).join(F.broadcast(finished), BATCH_COLUMN).select("target_table", *ORDER_COLUMNS, BATCH_COLUMN)


def run_orders_upsert_stream(spark: SparkSession, log_path: str, out_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             every: str | None = None) -> dict[str, str]:
    """Keep ``orders_by_id`` holding the current version of each order id, upserting changed ids per batch.

    The current version is the valid record with the greatest (timestamp,
    partition, offset); a streaming maximum per order id keeps it, so copies,
    replays and late records in any batch leave the same table as one merge
    of the whole log.  Invalid records never replace a version.  The decoded
    stream is observed per batch (records, rejects), which also keeps the
    validity filter from being evaluated inside the scan a second time.
    """
    use_rocksdb_state(spark)
    paths = {"orders_by_id": f"{out_dir}/orders_by_id"}
    keep = [c for c in ORDER_COLUMNS if c not in ("order_id", "key")]
    decoded = classify_orders(read_log_stream(spark, log_path, max_files_per_trigger)).observe(
        "orders-upsert-decoded", F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "rejected").alias("rejects"))
    orders = valid_orders(decoded)
    version = F.struct("timestamp", "partition", "offset", *[c for c in keep if c not in
                                                             ("timestamp", "partition", "offset")])
    latest = (orders.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.max(version).alias("_v")).select("order_id", *[F.col(f"_v.{c}").alias(c) for c in keep]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, paths["orders_by_id"], batch_id, ["order_id"])

    run_until_caught_up(latest, f"{out_dir}/_progress/upsert", "orders-upsert", handler=publish,
                        output_mode="update", available_now=available_now, processing_time=every)
    return paths


def log_end(spark: SparkSession, log_dir: str, saved_dir: str) -> tuple[DataFrame, list[str]]:
    """Where the log ended when this was first called: the last offset of each partition, and the files there were.

    Both come from one listing of the log and are saved in ``saved_dir``.
    """
    offsets, files = f"{saved_dir}/start_offsets", f"{saved_dir}/start_files"
    if not exists(spark, f"{offsets}/_SUCCESS"):
        try:
            current = read_log(spark, log_dir)
        except AnalysisException:  # nothing has landed yet
            current = spark.createDataFrame([], ENVELOPE).withColumn("_metadata", F.struct(F.lit("").alias("file_path")))
        current.select(F.col("_metadata.file_path").alias("file")).distinct().write.mode("overwrite").parquet(files)
        (current.groupBy("topic", "partition").agg(F.max("offset").alias("_floor"))
         .write.mode("overwrite").parquet(offsets))
    return spark.read.parquet(offsets), [row["file"] for row in spark.read.parquet(files).collect()]


def run_orders_count_from_latest(spark: SparkSession, log_dir: str, out_dir: str,
                                 available_now: bool = True,
        every: str | None = None, copy_horizon: str | None = None) -> dict[str, str]:
    """Count orders per (order type, store) for records that arrive after the job's first start.

    On the first start the job saves where the log ends beside its progress.
    The files there are by then are never opened, and copies of their records
    in later files are skipped by offset.  Later starts resume from saved
    progress.  With a Kafka source the same behaviour is
    ``startingOffsets=latest``.
    """
    use_rocksdb_state(spark)
    paths = {"orders_count": f"{out_dir}/orders_count"}
    floors, old_files = log_end(spark, log_dir, f"{out_dir}/_progress")
    stream = read_log_stream(spark, log_dir).filter(~F.col("_metadata.file_path").isin(old_files))
    later = (stream.join(F.broadcast(floors), ["topic", "partition"], "left")
             .filter(F.col("_floor").isNull() | (F.col("offset") > F.col("_floor"))).drop("_floor"))
    staged = classify_orders(_deduplicated(later, copy_horizon)).observe(
        "orders-count-decoded", F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "rejected").alias("rejects"))
    counts = (routed_orders(valid_orders(staged)).filter(F.col("location_id").isNotNull())
              .groupBy(F.col("branch").alias("order_type"), "location_id")
              .agg(F.count(F.lit(1)).alias("order_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, paths["orders_count"], batch_id, GROUP_KEYS)

    run_until_caught_up(counts, f"{out_dir}/_progress/count", "orders-count", handler=publish,
                        output_mode="update",
                        available_now=available_now, processing_time=every)
    return paths


# ---------------------------------------------------------------------------
# Queries over a folder of landed logs (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def orders_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream over the orders log; return the typed orders it wrote."""
    paths = run_orders_ingest_stream(spark, table_path(data_dir, ORDERS_LOG), run_folder(spark, "orders-ingest"))
    return typed_orders(spark, paths)


def orders_stream_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the revenue stream over the orders log; return the published revenue table."""
    paths = run_orders_revenue_stream(spark, table_path(data_dir, ORDERS_LOG), run_folder(spark, "orders-revenue"))
    return read_table(spark, paths["orders_revenue"], GROUP_KEYS)


def orders_by_type_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the orders log by type as a continuous job; return the rows of both tables."""
    paths = run_orders_by_type_stream(spark, table_path(data_dir, ORDERS_LOG), run_folder(spark, "orders-by-type"))
    return read_orders_by_type(spark, paths).drop(BATCH_COLUMN)


def orders_upsert_by_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert job over the orders log; return the table of current versions per order id."""
    paths = run_orders_upsert_stream(spark, table_path(data_dir, ORDERS_LOG), run_folder(spark, "orders-upsert"))
    return read_table(spark, paths["orders_by_id"], ["order_id"])
