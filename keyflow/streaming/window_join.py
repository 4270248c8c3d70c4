"""The full outer join of two streams within a time window, with late records counted.

A batch's new records meet each other and the records still *open*: those a
later record could pair with.  They meet on the key and a time bucket, so a
hot key compares only records that are close in time.

Event time has passed a point once both sides have: the watermark of a batch
is the lesser of the newest times that earlier batches held of each side,
minus window and grace.  Records before it are dropped, and counted by side.
Records that no later one can reach are forgotten, and released if they have
had no partner.

Each batch writes the tables below under its own id, from those of the batch
before it, so a batch that is tried again replaces what it had written:

* ``pairs``: the pairs found, with columns prefixed ``l_`` and ``r_``;
* ``records``: open records (``open=true``) and those released without partner;
* ``progress``: for each side the newest time so far and how many records were ``received`` and ``dropped``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.joins import window_matches
from keyflow.sources.files import remove_folder
from keyflow.streaming.runtime import BATCH_COLUMN, publish_batch

SIDE_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]
IDENTITY = ["side", "partition", "offset"]
RECORDS = ("side string, key string, value string, partition int, offset bigint, timestamp timestamp, "
           f"matched boolean, {BATCH_COLUMN} bigint, open boolean")
PROGRESS = "side string, newest bigint, received bigint, dropped bigint"


def both_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """One stream of both, with ``side``; records without a value are left out."""
    sides = [df.filter(F.col("value").isNotNull()).select(F.lit(side).alias("side"), *SIDE_COLUMNS)
             for side, df in (("left", left), ("right", right))]
    return sides[0].unionByName(sides[1])


def _side(records: DataFrame, side: str) -> DataFrame:
    return records.filter(F.col("side") == side).select(*SIDE_COLUMNS)


def window_join_step(out_dir: str, window_seconds: float, grace_seconds: float = 0) -> Callable[[DataFrame, int], None]:
    """What a continuous job does with each batch of ``both_sides``.

    Copies of a record count once, within a batch and against open records.
    A copy of a forgotten record is behind the watermark and counts as dropped.
    """
    window, grace = (int(round(seconds * 1_000_000)) for seconds in (window_seconds, grace_seconds))
    micros = F.unix_micros("timestamp")
    mine: set[int] = set()  # batches of this run whose open records are still there

    def watermark(newest: dict[str, int]) -> int | None:
        return min(newest.values()) - window - grace if len(newest) == 2 else None

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest: dict[str, int] = {}
        still_open = None
        if batch_id > 0:
            earlier = spark.read.schema(PROGRESS).parquet(f"{out_dir}/progress/{BATCH_COLUMN}={batch_id - 1}")
            newest = {row["side"]: row["newest"] for row in earlier.collect() if row["newest"] is not None}
            still_open = _read_records(spark, out_dir, batch_id - 1).filter("open").select(
                *IDENTITY, "key", "value", "timestamp", "matched")
        closed = watermark(newest)
        late = F.lit(False) if closed is None else micros < closed
        arrived = batch.dropDuplicates(IDENTITY).withColumn("late", late).persist()
        seen = {row["side"]: row for row in arrived.groupBy("side").agg(
            F.max(micros).alias("newest"), F.count("*").alias("received"), F.count_if("late").alias("dropped")).collect()}
        newest = {side: max(newest.get(side, row["newest"]), row["newest"]) for side, row in seen.items()} | {
            side: time for side, time in newest.items() if side not in seen}

        new = arrived.filter(~F.col("late")).drop("late")
        pairs = None
        if still_open is None:
            pairs = window_matches(_side(new, "left"), _side(new, "right"), window_seconds)
            records = new.withColumn("matched", F.lit(False))
        else:
            new = new.join(still_open.select(*IDENTITY), IDENTITY, "left_anti")
            records = new.withColumn("matched", F.lit(False)).unionByName(still_open)
            pairs = window_matches(_side(new, "left"), _side(records, "right"), window_seconds).unionByName(
                window_matches(_side(still_open, "left"), _side(new, "right"), window_seconds))
        publish_batch(pairs, f"{out_dir}/pairs", batch_id)

        written = spark.read.schema(pairs.schema).parquet(f"{out_dir}/pairs/{BATCH_COLUMN}={batch_id}")
        found = written.select(F.lit("left").alias("side"), F.col("l_partition").alias("partition"), F.col("l_offset").alias("offset"))
        found = found.union(written.select(F.lit("right"), "r_partition", "r_offset")).distinct()
        closing = watermark(newest)
        marked = records.join(found.withColumn("found", F.lit(True)), IDENTITY, "left").select(
            *[c for c in records.columns if c != "matched"], (F.col("matched") | F.col("found").isNotNull()).alias("matched"),
            (F.lit(True) if closing is None else micros >= closing - window).alias("open"))
        (marked.filter("open or not matched").write.mode("overwrite").partitionBy("open")
         .parquet(f"{out_dir}/records/{BATCH_COLUMN}={batch_id}"))
        arrived.unpersist()
        counts = [(side, newest.get(side), *((seen[side]["received"], seen[side]["dropped"]) if side in seen else (0, 0)))
                  for side in ("left", "right")]
        publish_batch(spark.createDataFrame(counts, PROGRESS).coalesce(1), f"{out_dir}/progress", batch_id)
        # The next batch needs this one's open records, and this one those before it if it is tried again.
        mine.add(batch_id)
        for old in [done for done in mine if done < batch_id - 1]:
            remove_folder(spark, f"{out_dir}/records/{BATCH_COLUMN}={old}/open=true")
            mine.remove(old)

    return step


def _read_records(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """The records of all batches, or of one, whose folder alone is then listed."""
    folder = f"{out_dir}/records"
    return spark.read.schema(RECORDS).option("basePath", folder).parquet(
        folder if batch_id is None else f"{folder}/{BATCH_COLUMN}={batch_id}")


def read_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """For each batch and side: ``newest`` (microseconds), ``received`` and ``dropped`` records."""
    return spark.read.schema(f"{PROGRESS}, {BATCH_COLUMN} bigint").parquet(f"{out_dir}/progress")


def read_window_join(spark: SparkSession, out_dir: str, released_only: bool = False) -> DataFrame:
    """All pairs, and each record without partner beside nulls.

    Records that may still find a partner are shown without one, unless
    ``released_only`` leaves them out.
    """
    pairs = spark.read.parquet(f"{out_dir}/pairs").drop(BATCH_COLUMN)
    last = read_progress(spark, out_dir).agg(F.max(BATCH_COLUMN)).first()[0]
    waiting = F.lit(False) if released_only else F.col(BATCH_COLUMN) == last
    alone = _read_records(spark, out_dir).filter(~F.col("matched") & (~F.col("open") | waiting))
    for side in ("left", "right"):
        renamed = _side(alone, side).select(*[F.col(c).alias(f"{side[0]}_{c}") for c in SIDE_COLUMNS])
        pairs = pairs.unionByName(renamed, allowMissingColumns=True)
    return pairs
