"""Continuous word jobs: per-key word statistics and the materialised words table.

``run_word_stats_stream`` keeps count, hyphen concatenation and distinct set
per key current.  Records can arrive out of offset order across batches,
so state is kept per (key, offset chunk): each chunk's words in offset
order and its distinct words.  Batches publish their changed chunks and
readers combine a key's chunks in chunk order, so no state row and no
batch's work grows with a hot key.

``run_word_table_stream`` keeps the filtered words table in the
``words-store`` table.  The latest value per key is a streaming maximum,
so copies or replays of a record change nothing and no de-duplication
state is needed; a key whose latest value is a tombstone or too short is
published as a deletion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import longer_than
from keyflow.operators.tables import filtered_changes
from keyflow.plans.word_table import MIN_LENGTH, PRINT_LABEL, STORE_NAME, WORD_UPDATES_LOG
from keyflow.operators.scan import offset_chunk
from keyflow.plans.words import CHUNK_OFFSETS, SEPARATOR, WORD_EVENTS_LOG, WORD_ID, word_facts
from keyflow.session import run_folder
from keyflow.sources.files import make_folder
from keyflow.sources.logs import read_log_stream, table_path
from keyflow.sources.sinks import print_lines, print_to_console
from keyflow.streaming.runtime import (
    BATCH_COLUMN, DELETED_COLUMN, drop_copies, publish_batch, read_table, run_until_caught_up,
    use_rocksdb_state,
)

# The tables of the word aggregation and their columns beside the key.
STATS_TABLES = {"count": ["record_count"], "reduce-words": ["reduced"], "aggregate-store": ["value_list", "running_count"]}


def run_word_stats_stream(spark: SparkSession, log: str | DataFrame, out_dir: str, chunk_offsets: int = CHUNK_OFFSETS,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          every: str | None = None, copy_horizon: str | None = None) -> dict[str, str]:
    """Keep the tables ``count``, ``reduce-words`` and ``aggregate-store`` current, with one row for each key.

    State is kept per key and range of ``chunk_offsets`` offsets, so no state
    row grows with a hot key.  Each batch writes, for every chunk it changed,
    the chunk's record count, its upper-cased words joined in offset order,
    its first word and its distinct words.  Then it publishes the rows of the
    keys it changed.  Records may arrive out of offset order: a late record
    updates its own chunk, and chunks are joined in chunk order.
    """
    use_rocksdb_state(spark)
    paths = {name: f"{out_dir}/{name}" for name in ("word-chunks", *STATS_TABLES)}
    facts = drop_copies(word_facts(read_log_stream(spark, log, max_files_per_trigger)), WORD_ID, copy_horizon)
    state = facts.withColumn("chunk", offset_chunk("offset", chunk_offsets)).groupBy("key", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_list(F.struct("offset", "partition", "value")).alias("_values"),
        F.collect_set("value").alias("_set"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ordered = F.sort_array(F.col("_values"))
        parts = batch.select(
            "key", "chunk", "n",
            F.array_join(F.transform(ordered, lambda x: F.upper(x["value"])), SEPARATOR).alias("part"),
            ordered[0]["value"].alias("first"),
            F.array_sort("_set").alias("value_set"))
        publish_batch(parts, paths["word-chunks"], batch_id, ["key", "chunk"])
        changed = spark.read.parquet(f"{paths['word-chunks']}/{BATCH_COLUMN}={batch_id}").select("key").distinct()
        chunks = read_table(spark, paths["word-chunks"], ["key", "chunk"])
        stats = combine_chunks(chunks.join(changed, "key", "left_semi")).persist()
        for name, columns in STATS_TABLES.items():
            publish_batch(stats.select("key", *columns), paths[name], batch_id, ["key"])
        stats.unpersist()

    run_until_caught_up(state, f"{out_dir}/_progress", "word-aggregates-app", handler=handle,
                        output_mode="update", available_now=available_now, processing_time=every)
    return paths


def combine_chunks(chunks: DataFrame) -> DataFrame:
    """key, record_count, reduced, value_list and running_count from the chunks of each key."""
    stats = chunks.groupBy("key").agg(
        F.sum("n").alias("record_count"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "part"))), lambda x: x["part"]),
                     SEPARATOR).alias("_joined"),
        F.min_by("first", "chunk").alias("_first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("value_set")))).alias("value_list"))
    reduced = F.when(F.col("record_count") == 1, F.col("_first")).otherwise(F.col("_joined"))
    return stats.select("key", F.col("record_count").cast("long"), reduced.alias("reduced"), "value_list",
                        F.col("record_count").cast("long").alias("running_count"))


def read_word_stats(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """key, record_count, reduced, value_list and running_count from the published tables."""
    count, reduced, aggregate = (read_table(spark, paths[name], ["key"]) for name in STATS_TABLES)
    return count.join(reduced, "key").join(aggregate, "key")


def run_word_table_stream(spark: SparkSession, log: str | DataFrame, out_dir: str, min_length: int = MIN_LENGTH,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
        every: str | None = None) -> dict[str, str]:
    """Keep the ``words-store`` table equal to the filtered words table: upserts and deletions per batch."""
    use_rocksdb_state(spark)
    paths = {STORE_NAME: f"{out_dir}/{STORE_NAME}"}
    records = read_log_stream(spark, log, max_files_per_trigger).filter(F.col("key").isNotNull())
    latest = records.groupBy("key").agg(F.max(F.struct("offset", "partition", "value")).alias("_last"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        value = F.when(longer_than(F.col("_last.value"), min_length), F.col("_last.value"))
        changes = batch.select("key", value.alias("value"), value.isNull().alias(DELETED_COLUMN))
        publish_batch(changes, paths[STORE_NAME], batch_id, ["key"])

    run_until_caught_up(latest, f"{out_dir}/_progress", "words-table-app", handler=handle,
                        output_mode="update",
                        available_now=available_now, processing_time=every)
    return paths


def read_word_store(spark: SparkSession, out_dir: str, batch_id: int | None = None, min_length: int = MIN_LENGTH) -> DataFrame:
    """The words store as the job of ``run_word_table_stream`` remembers it: ``key`` and ``value`` after a batch.

    Reads the state that the job saved in ``out_dir`` with its progress, and
    neither the log nor the published table; the job may be running.  Without
    ``batch_id`` it is the state after the last batch.  Spark keeps the last
    hundred batches unless ``spark.sql.streaming.minBatchesToRetain`` says otherwise.
    """
    state = spark.read.format("statestore")
    if batch_id is not None:
        state = state.option("batchId", batch_id)
    value = F.col("value.max.value")
    return state.load(f"{out_dir}/_progress").filter(longer_than(value, min_length)).select(
        F.col("key.key").alias("key"), value.alias("value"))


def last_batch(spark: SparkSession, out_dir: str) -> int:
    """The last batch whose state the job in ``out_dir`` has saved."""
    return spark.read.format("state-metadata").load(f"{out_dir}/_progress").agg(F.max("maxBatchId")).first()[0]


def store_changes(spark: SparkSession, out_dir: str, earlier: int, later: int) -> DataFrame:
    """key, earlier_value and current_value for every key that the store held after either of two batches."""
    before = read_word_store(spark, out_dir, earlier).withColumnRenamed("value", "earlier_value")
    after = read_word_store(spark, out_dir, later).withColumnRenamed("value", "current_value")
    return before.join(after, "key", "full_outer")


def run_coalesced_changes_stream(spark: SparkSession, log: str | DataFrame, out_dir: str, interval: str = "5 seconds",
                                 min_length: int = MIN_LENGTH, max_files_per_trigger: int | None = None,
                                 available_now: bool = True, every: str | None = None) -> dict[str, str]:
    """Publish the filtered table's changes to ``word-changes``, at most one for each key in every ``interval``.

    Two queries share the work.  One keeps each key's latest record and lands
    the changes of its batches, as often as the log or ``every`` makes it.
    The other takes what has landed since its last turn, one turn for each
    interval of processing time, and publishes each key's last change: its
    partition, offset and value, null if the key has left the table.

    With ``available_now`` each query runs until it has caught up; otherwise
    both keep running, and ``spark.streams`` lists them.
    """
    use_rocksdb_state(spark)
    paths = {"landed": f"{out_dir}/landed-changes", "word-changes": f"{out_dir}/word-changes"}
    order = F.struct("offset", "partition", "value")
    records = read_log_stream(spark, log, max_files_per_trigger).filter(F.col("key").isNotNull())
    latest = records.groupBy("key").agg(F.max(order).alias("_last")).select("key", "_last.*")
    make_folder(spark, paths["landed"])

    def land(batch: DataFrame, batch_id: int) -> None:
        publish_batch(filtered_changes(batch, longer_than("value", min_length)), paths["landed"], batch_id)

    def publish(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy("key").agg(F.max(order).alias("_last"))
        publish_batch(last.select("key", "_last.partition", "_last.offset", "_last.value"), paths["word-changes"], batch_id)

    run_until_caught_up(latest, f"{out_dir}/_progress/landing", "word-changes-landing", handler=land, output_mode="update",
                        available_now=available_now, processing_time=every)
    # A batch that is landed again replaces its files; the new ones hold the same changes.
    landed = spark.readStream.schema("key string, offset bigint, partition int, value string").option(
        "ignoreMissingFiles", "true").parquet(paths["landed"])
    run_until_caught_up(landed, f"{out_dir}/_progress/publishing", "word-changes-publishing", handler=publish,
                        available_now=available_now, processing_time=interval)
    return paths


def run_word_changelog_console(spark: SparkSession, log_path: str, out_dir: str, min_length: int = MIN_LENGTH,
                               label: str = PRINT_LABEL, max_files_per_trigger: int | None = None,
                               available_now: bool = True, every: str | None = None):
    """Print the filtered words change stream as ``[label]: key, value`` lines.

    Every line of a batch is printed on the console of the task that has it.
    """
    records = read_log_stream(spark, log_path, max_files_per_trigger).filter(F.col("key").isNotNull())
    changes = filtered_changes(records, longer_than("value", min_length))
    lines = changes.select(print_lines(changes, label).alias("line"))
    writer = (lines.writeStream.queryName("words-table-print").foreachBatch(lambda batch, _: print_to_console(batch))
              .option("checkpointLocation", f"{out_dir}/_progress_print"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every or "0 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Queries over a folder of landed logs (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def word_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word aggregation continuously; return the published statistics per key."""
    paths = run_word_stats_stream(spark, table_path(data_dir, WORD_EVENTS_LOG), run_folder(spark, "word-stats"))
    return read_word_stats(spark, paths)


def word_table_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the words store continuously; return the store's current contents."""
    paths = run_word_table_stream(spark, table_path(data_dir, WORD_UPDATES_LOG), run_folder(spark, "words-store"))
    return read_table(spark, paths[STORE_NAME], ["key"])


def word_table_coalesced_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the words table's changes continuously; return each key's last published change."""
    paths = run_coalesced_changes_stream(spark, table_path(data_dir, WORD_UPDATES_LOG), run_folder(spark, "word-changes"))
    return read_table(spark, paths["word-changes"], ["key"]).select("key", "partition", "offset", "value")
