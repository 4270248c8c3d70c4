"""A table that follows a log while a job uses it for lookups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.tables import latest_values
from keyflow.sources.files import make_folder, remove_folder
from keyflow.sources.logs import read_log_stream
from keyflow.streaming.runtime import BATCH_COLUMN, publish_batch, run_until_caught_up

VERSION = "key string, value string, offset bigint, partition int"


def current_table(spark: SparkSession, log: str | DataFrame, table_dir: str, progress: str) -> Callable[[], DataFrame]:
    """A function that brings the table in ``table_dir`` up to date with ``log`` and returns it: ``key`` and ``value``.

    Each call reads the records that have arrived since the last one, merges
    them into the table and writes it anew; without new records it reads and
    writes nothing.  Deleted keys stay in the files with a null value, so that
    an older record that comes late can't bring them back.
    """
    records = read_log_stream(spark, log).filter(F.col("key").isNotNull()).select("key", "value", "offset", "partition")
    mine: list[int] = []  # snapshots written in this run, oldest first

    def read() -> DataFrame:
        return spark.read.schema(f"{VERSION}, {BATCH_COLUMN} bigint").parquet(table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            batch = batch.unionByName(read().filter(F.col(BATCH_COLUMN) == batch_id - 1).drop(BATCH_COLUMN))
        publish_batch(latest_values(batch, keep=["offset", "partition"]), table_dir, batch_id)
        if batch_id not in mine:
            mine.append(batch_id)
        while len(mine) > 2:  # the last one is needed if this batch is tried again
            remove_folder(spark, f"{table_dir}/{BATCH_COLUMN}={mine.pop(0)}")

    def refresh() -> DataFrame:
        make_folder(spark, table_dir)
        run_until_caught_up(records, progress, "lookup-table", handler=merge)
        last = read().agg(F.max(BATCH_COLUMN)).first()[0]
        return read().filter((F.col(BATCH_COLUMN) == F.lit(last)) & F.col("value").isNotNull()).select("key", "value")

    return refresh
