"""The greetings application as a continuous job over both greeting logs read as streams.

Both logs are read as file streams and merged; copies of a record that
arrive in different batches are dropped by a stateful de-duplication on
(topic, partition, offset).  Each batch quarantines its rejects first and
publishes their number as a one-row count under its batch id; the sum of
those counts is the reject total so far, which survives restarts, counts a
retried batch once (its folder is replaced) and costs one tiny read per
batch.  Once the total exceeds the budget the batch fails before it
publishes any good row.
Kept greetings are published as Greetings JSON with their source identity,
one folder per batch, so a retried batch never publishes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json import greeting_json
from keyflow.operators.transforms import peek
from keyflow.plans.greetings import (
    GREETING_LOGS, OUTPUT_TOPIC, ErrorBudgetExceeded, classify_greetings, greeting_rejects, topic_metrics,
    uppercase, valid_greetings,
)
from keyflow.schemas import RECORD_ID
from keyflow.session import run_folder
from keyflow.sources.logs import merge_logs, read_log_stream, table_path
from keyflow.streaming.error_budget import settle_rejects
from keyflow.streaming.runtime import drop_copies, publish_batch, read_appended, run_until_caught_up, use_rocksdb_state


def run_greetings_stream(spark: SparkSession, log_paths: list[str], out_dir: str, max_rejects: int | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
        every: str | None = None, copy_horizon: str | None = None) -> dict[str, str]:
    """Run the greetings application continuously; returns the folders it writes.

    ``greetings_uppercase`` holds the published records, ``rejects`` the
    quarantine and ``metrics`` the per-topic metrics of every batch.
    """
    use_rocksdb_state(spark)
    paths = {OUTPUT_TOPIC: f"{out_dir}/{OUTPUT_TOPIC}", "rejects": f"{out_dir}/rejects",
             "reject_counts": f"{out_dir}/reject_counts", "metrics": f"{out_dir}/metrics"}
    merged = merge_logs(*[read_log_stream(spark, p, max_files_per_trigger) for p in log_paths])
    observed, _ = peek(merged, "greetings-input", F.count(F.lit(1)).alias("records"))
    stream = drop_copies(observed, RECORD_ID, copy_horizon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = classify_greetings(batch).persist()
        try:
            settle_rejects(greeting_rejects(staged), paths["rejects"], paths["reject_counts"], batch_id, max_rejects)
        except ErrorBudgetExceeded:
            staged.unpersist()
            raise
        greetings = valid_greetings(staged)
        kept = uppercase(greetings).withColumn("value", greeting_json())
        publish_batch(kept, paths[OUTPUT_TOPIC], batch_id)
        publish_batch(topic_metrics(greetings), paths["metrics"], batch_id)
        staged.unpersist()

    run_until_caught_up(stream, f"{out_dir}/_progress", "greetings-app", handler=handle,
                        available_now=available_now, processing_time=every)
    return paths


def greetings_stream_uppercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the greetings stream over both logs (no reject limit); return what it published."""
    paths = run_greetings_stream(spark, [table_path(data_dir, n) for n in GREETING_LOGS],
                                 run_folder(spark, "greetings-stream"))
    return read_appended(spark, paths[OUTPUT_TOPIC]).select(
        "topic", "partition", "offset", "key", "message", "time_stamp")
