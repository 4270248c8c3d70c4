"""The as-of join of a stream of facts with a stream of versions.

Event time is the newest time of both streams less the lateness allowed.  A
fact waits until event time has passed it, because an older version may still
arrive.  Then it is paired with the version its key had at its time.  Facts
that arrive behind event time are dropped and counted; versions never are, as
one may still be its key's current version.

Of the versions that event time has passed, each key keeps the last.  A batch
works on its new records, the waiting facts and the versions kept.  Keys are
cut into spans of time as in the batch join, so a hot key is spread over tasks.

Each batch writes the tables below under its own id, from those of the batch
before it, so a batch that is tried again replaces what it had written:

* ``pairs``: the facts released, with ``asof_value``, ``asof_offset`` and ``asof_timestamp``;
* ``open``: the facts that wait and the versions that are kept;
* ``progress``: the newest time so far, and how many facts were ``received`` and ``dropped``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.joins import asof_join
from keyflow.operators.tables import latest_values
from keyflow.sources.files import remove_folder
from keyflow.sources.logs import keyed
from keyflow.streaming.runtime import BATCH_COLUMN, publish_batch

COLUMNS = ["side", "key", "value", "partition", "offset", "timestamp"]
OPEN = "side string, key string, value string, partition int, offset bigint, timestamp timestamp"
PROGRESS = "newest bigint, received bigint, dropped bigint"


def facts_and_versions(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """One stream of both, with ``side``.  Facts need a key and a value; a version without a value ends the one before it."""
    facts = keyed(facts).withColumn("side", F.lit("fact"))
    versions = versions.filter(F.col("key").isNotNull()).withColumn("side", F.lit("version"))
    return facts.select(*COLUMNS).unionByName(versions.select(*COLUMNS))


def _pairs(records: DataFrame, stage: bool) -> DataFrame:
    sides = [records.filter(F.col("side") == side) for side in ("fact", "version")]
    return asof_join(*sides, stage=stage)


def asof_join_step(out_dir: str, lateness_seconds: float = 0) -> Callable[[DataFrame, int], None]:
    """What a continuous job does with each batch of ``facts_and_versions``.  Copies of a record count once."""
    lateness = int(round(lateness_seconds * 1_000_000))
    micros = F.unix_micros("timestamp")
    is_fact = F.col("side") == "fact"
    mine: list[int] = []  # batches of this run whose open records are still there

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = None
        if batch_id > 0:
            newest = spark.read.schema(PROGRESS).parquet(f"{out_dir}/progress/{BATCH_COLUMN}={batch_id - 1}").first()["newest"]
        late = F.lit(False) if newest is None else is_fact & (micros < newest - lateness)
        arrived = batch.dropDuplicates(["side", "partition", "offset"]).withColumn("late", late).persist()
        seen = arrived.agg(F.max(micros).alias("newest"), F.count_if(is_fact).alias("received"),
                           F.count_if("late").alias("dropped")).first()
        newest = max((time for time in (newest, seen["newest"]) if time is not None), default=None)

        records = arrived.filter(~F.col("late")).drop("late")
        if batch_id > 0:
            before = spark.read.schema(OPEN).parquet(f"{out_dir}/open/{BATCH_COLUMN}={batch_id - 1}")
            records = records.unionByName(before).dropDuplicates(["side", "partition", "offset"])
        records = records.persist()
        passed = F.lit(False) if newest is None else micros < newest - lateness
        settled = records.filter(passed)
        publish_batch(_pairs(settled, stage=False), f"{out_dir}/pairs", batch_id)
        current = latest_values(settled.filter(~is_fact), order=["timestamp", "offset", "partition"],
                                keep=["side", "partition", "offset", "timestamp"])
        publish_batch(records.filter(~passed).unionByName(current), f"{out_dir}/open", batch_id)
        records.unpersist()
        arrived.unpersist()
        publish_batch(spark.createDataFrame([(newest, seen["received"], seen["dropped"])], PROGRESS).coalesce(1),
                      f"{out_dir}/progress", batch_id)
        if batch_id not in mine:
            mine.append(batch_id)
        while len(mine) > 2:  # the last one is needed if this batch is tried again
            remove_folder(spark, f"{out_dir}/open/{BATCH_COLUMN}={mine.pop(0)}")

    return step


def read_asof_join(spark: SparkSession, out_dir: str, released_only: bool = False) -> DataFrame:
    """All pairs.  Facts that still wait are paired with the versions known now, unless ``released_only`` leaves them out."""
    pairs = spark.read.parquet(f"{out_dir}/pairs").drop(BATCH_COLUMN)
    if released_only:
        return pairs
    last = spark.read.schema(f"{PROGRESS}, {BATCH_COLUMN} bigint").parquet(f"{out_dir}/progress").agg(F.max(BATCH_COLUMN)).first()[0]
    waiting = spark.read.schema(OPEN).parquet(f"{out_dir}/open/{BATCH_COLUMN}={last}")
    return pairs.unionByName(_pairs(waiting, stage=False))
