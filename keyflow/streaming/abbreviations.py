"""The joins application as continuous jobs over the abbreviation and description logs.

* ``run_table_join_stream`` keeps the table-to-table join current: per key,
  the latest record of each side (a streaming maximum by offset, so copies
  and replays change nothing); a changed key is published as its joined
  pair or as a deletion.
* ``run_window_join_stream`` is the five-second full outer join of the two
  streams.  Matched pairs are emitted at once and unmatched records once no
  partner can come; records behind the watermark are dropped and counted.
* ``run_lookup_stream`` enriches facts from a replicated description table.
  New descriptions are merged into it before a batch, so updates appear
  while the job runs.
* ``run_asof_stream`` is the stream-to-table as-of join: facts wait until
  event time passes them, are then paired with the description current at
  their time, and only the versions a later fact can still need are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.abbreviations import ABBREVIATIONS_LOG, DESCRIPTIONS_LOG, JOIN_WINDOW_SECONDS
from keyflow.session import run_folder
from keyflow.sources.logs import keyed, read_log_stream, table_path
from keyflow.streaming.asof_join import asof_join_step, facts_and_versions, read_asof_join
from keyflow.streaming.lookup_table import current_table
from keyflow.streaming.runtime import (
    DELETED_COLUMN, drop_copies, partitions_of_batches, publish_batch, read_appended, read_table, run_until_caught_up,
    use_rocksdb_state,
)
from keyflow.streaming.window_join import both_sides, read_window_join, window_join_step

RECORD_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def run_table_join_stream(spark: SparkSession, abbreviations_path: str, descriptions_path: str, out_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
        every: str | None = None) -> dict[str, str]:
    """Keep the ``abbreviation_pairs`` table (key, abbreviation, description) current."""
    use_rocksdb_state(spark)
    paths = {"abbreviation_pairs": f"{out_dir}/abbreviation_pairs"}
    left = read_log_stream(spark, abbreviations_path, max_files_per_trigger).select(
        *RECORD_COLUMNS, F.lit(1).alias("_left"))
    right = read_log_stream(spark, descriptions_path, max_files_per_trigger).select(
        *RECORD_COLUMNS, F.lit(0).alias("_left"))
    merged = left.unionByName(right).filter(F.col("key").isNotNull())
    version = F.struct("offset", "partition", "value")
    latest = merged.groupBy("key").agg(
        F.max(F.when(F.col("_left") == 1, version)).alias("_l"),
        F.max(F.when(F.col("_left") == 0, version)).alias("_r"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        both = F.col("_l.value").isNotNull() & F.col("_r.value").isNotNull()
        changes = batch.select("key", F.when(both, F.col("_l.value")).alias("abbreviation"),
                               F.when(both, F.col("_r.value")).alias("description"), (~both).alias(DELETED_COLUMN))
        publish_batch(changes, paths["abbreviation_pairs"], batch_id, ["key"])

    run_until_caught_up(latest, f"{out_dir}/_progress", "joins-table-app", handler=handle,
                        output_mode="update",
                        available_now=available_now, processing_time=every)
    return paths


def run_window_join_stream(spark: SparkSession, abbreviations: str | DataFrame, descriptions: str | DataFrame, out_dir: str,
                           window_seconds: float = JOIN_WINDOW_SECONDS, grace_seconds: float = 0,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           every: str | None = None) -> dict[str, str]:
    """Full outer join of facts and descriptions at most ``window_seconds`` apart, as ``keyflow.streaming.window_join`` does it.

    Each side is a landed log or a streaming DataFrame of envelope rows.
    ``read_window_pairs`` reads the result.
    """
    left = read_log_stream(spark, abbreviations, max_files_per_trigger)
    right = read_log_stream(spark, descriptions, max_files_per_trigger)
    paths = {"abbreviation_window_join": f"{out_dir}/abbreviation_window_join"}
    run_until_caught_up(both_sides(left, right), f"{out_dir}/_progress", "joins-window-app",
                        handler=window_join_step(paths["abbreviation_window_join"], window_seconds, grace_seconds),
                        available_now=available_now, processing_time=every, state_partitions=partitions_of_batches(spark))
    return paths


def read_window_pairs(spark: SparkSession, paths: dict[str, str], released_only: bool = False) -> DataFrame:
    """The joined pairs, and each record without partner beside nulls; ``released_only`` leaves out those that may still find one."""
    joined = read_window_join(spark, paths["abbreviation_window_join"], released_only)
    return joined.select(F.coalesce("l_key", "r_key").alias("key"),
                         F.col("l_offset").alias("left_offset"), F.col("r_offset").alias("right_offset"),
                         F.col("l_value").alias("abbreviation"), F.col("r_value").alias("description"),
                         F.col("l_timestamp").alias("left_timestamp"), F.col("r_timestamp").alias("right_timestamp"))


def run_lookup_stream(spark: SparkSession, abbreviations: str | DataFrame, descriptions: str | DataFrame, out_dir: str,
                      refresh_batches: int = 1, max_files_per_trigger: int | None = None, available_now: bool = True,
                      every: str | None = None, copy_horizon: str | None = None) -> dict[str, str]:
    """Enrich each fact from the description table as it stands when its batch runs.

    The table is brought up to date every ``refresh_batches`` batches (every
    batch by default).  That reads the descriptions that have arrived since and
    the table itself, never the whole log again.
    """
    use_rocksdb_state(spark)
    paths = {"enriched_abbreviations": f"{out_dir}/enriched_abbreviations"}
    facts = drop_copies(keyed(read_log_stream(spark, abbreviations, max_files_per_trigger)),
                        ["partition", "offset"], copy_horizon)
    refresh = current_table(spark, descriptions, f"{out_dir}/_descriptions", f"{out_dir}/_progress/descriptions")
    current: dict = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if "table" not in current or batch_id - current["built_at"] >= refresh_batches:
            current.update(table=refresh(), built_at=batch_id)
        side = current["table"].select(F.col("key").alias("code"), F.col("value").alias("description"))
        out = batch.join(side, batch["key"] == side["code"]).select(
            "key", "offset", F.col("value").alias("abbreviation"), "description")
        publish_batch(out, paths["enriched_abbreviations"], batch_id)

    run_until_caught_up(facts, f"{out_dir}/_progress/facts", "joins-lookup-app", handler=handle,
                        available_now=available_now, processing_time=every)
    return paths


def run_asof_stream(spark: SparkSession, abbreviations: str | DataFrame, descriptions: str | DataFrame, out_dir: str,
                    lateness_seconds: float = 0, max_files_per_trigger: int | None = None, available_now: bool = True,
                    every: str | None = None) -> dict[str, str]:
    """Pair each fact with its code's description at the fact's time, once event time has passed it.

    Done as ``keyflow.streaming.asof_join`` describes; ``read_asof_pairs`` reads the result.
    """
    paths = {"abbreviation_asof_join": f"{out_dir}/abbreviation_asof_join"}
    merged = facts_and_versions(read_log_stream(spark, abbreviations, max_files_per_trigger),
                                read_log_stream(spark, descriptions, max_files_per_trigger))
    run_until_caught_up(merged, f"{out_dir}/_progress", "joins-asof-app",
                        handler=asof_join_step(paths["abbreviation_asof_join"], lateness_seconds),
                        available_now=available_now, processing_time=every)
    return paths


def read_asof_pairs(spark: SparkSession, paths: dict[str, str], released_only: bool = False) -> DataFrame:
    """The paired facts; those that event time has not passed are paired as of now, or left out with ``released_only``."""
    joined = read_asof_join(spark, paths["abbreviation_asof_join"], released_only)
    return joined.select("key", "offset", "timestamp", F.col("value").alias("abbreviation"),
                         F.col("asof_value").alias("description"))


# The continuous joins by name, as in the batch application.
JOIN_STREAMS = {"asof": run_asof_stream, "lookup": run_lookup_stream, "table": run_table_join_stream,
                "window": run_window_join_stream}


# ---------------------------------------------------------------------------
# Queries over a folder of landed logs (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, ABBREVIATIONS_LOG), table_path(data_dir, DESCRIPTIONS_LOG)


def abbreviation_table_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table-to-table join continuously; return the published joined table."""
    paths = run_table_join_stream(spark, *_paths(data_dir), run_folder(spark, "joins-table"))
    return read_table(spark, paths["abbreviation_pairs"], ["key"])


def abbreviation_window_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-second outer join continuously; return the pairs and released records."""
    paths = run_window_join_stream(spark, *_paths(data_dir), run_folder(spark, "joins-window"))
    return read_window_pairs(spark, paths)


def abbreviation_global_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookup enrichment continuously; return the enriched facts."""
    paths = run_lookup_stream(spark, *_paths(data_dir), run_folder(spark, "joins-lookup"))
    return read_appended(spark, paths["enriched_abbreviations"])


def abbreviation_asof_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the as-of join continuously; return the paired facts, the newest of them as of the job's end."""
    paths = run_asof_stream(spark, *_paths(data_dir), run_folder(spark, "joins-asof"))
    return read_asof_pairs(spark, paths)
