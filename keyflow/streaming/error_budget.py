"""A limit on undecodable records that holds over all batches and restarts of a continuous job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.plans.greetings import ErrorBudgetExceeded
from keyflow.streaming.runtime import BATCH_COLUMN, publish_batch


def settle_rejects(rejected: DataFrame, rejects_dir: str, counts_dir: str, batch_id: int, max_rejects: int | None) -> int:
    """Quarantine a batch's rejects and return how many there have been so far.

    Raises ``ErrorBudgetExceeded`` if they are more than ``max_rejects``
    (None: no limit), so call this before writing anything else of the batch.
    Both the rejects and their number are written under the batch's id: a
    batch that is tried again replaces them and counts once.
    """
    spark = rejected.sparkSession
    publish_batch(rejected, rejects_dir, batch_id)
    publish_batch(spark.range(0, 1, 1, 1).select(F.lit(rejected.count()).cast("long").alias("rejects")), counts_dir, batch_id)
    counts = spark.read.schema(f"rejects long, {BATCH_COLUMN} long").parquet(counts_dir).filter(F.col(BATCH_COLUMN) <= batch_id)
    rejects = counts.agg(F.sum("rejects")).first()[0]
    if max_rejects is not None and rejects > max_rejects:
        raise ErrorBudgetExceeded(f"{rejects} undecodable records exceed the budget of {max_rejects}")
    return rejects
