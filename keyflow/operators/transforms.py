"""Record transforms and routing over keyed records.

Callbacks are Spark ``Column`` expressions (a caller may pass a
``pandas_udf`` where the built-ins cannot express the rule), so every
transform stays inside the JVM and none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def map_records(records: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Rewrite several columns (key and value) together; every expression sees the original record."""
    return records.withColumns(new_columns)


def flat_map_values(records: DataFrame, values: Column, name: str = "value",
                    position: str | None = None, drop: list[str] | None = None) -> DataFrame:
    """Emit one record per element of the array ``values``, keeping the other columns.

    ``position`` names a 1-based element index column when given.  Records
    whose array is empty or null emit nothing.
    """
    out = records.drop(*(drop or []))
    if position:
        out = out.select("*", F.posexplode(values).alias("_pos", name))
        return out.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return out.select("*", F.explode(values).alias(name))


def flat_map_records(records: DataFrame, pairs: Column, position: str | None = None,
                     drop: list[str] | None = None) -> DataFrame:
    """Emit one record per element of ``pairs`` (an array of structs), spreading each struct into columns."""
    out = records.drop(*(drop or []))
    if position:
        out = out.select("*", F.posexplode(pairs).alias("_pos", "_pair"))
        out = out.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    else:
        out = out.select("*", F.explode(pairs).alias("_pair"))
    return out.select("*", "_pair.*").drop("_pair")


def peek(records: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation | None]:
    """Observe records without changing them.

    Returns the same records and, in batch, an ``Observation`` whose metrics
    (Column aggregates such as ``count``) are filled in when the records are
    consumed by an action.  A streaming query reports the metrics of every
    micro-batch under ``name`` in its progress (``observedMetrics``), so no
    ``Observation`` is returned for a stream.
    """
    if records.isStreaming:
        return records.observe(name, *metrics), None
    observation = Observation(name)
    return records.observe(observation, *metrics), observation


def branch(records: DataFrame, branches: list[tuple[str, Column]], name: str = "branch") -> DataFrame:
    """Label each record with the first branch whose predicate holds; drop records matching none."""
    label = None
    for branch_name, predicate in branches:
        label = F.when(predicate, F.lit(branch_name)) if label is None else label.when(predicate, F.lit(branch_name))
    return records.withColumn(name, label).filter(F.col(name).isNotNull())


def guarded_map(records: DataFrame, failure: Column, value: Column, name: str = "value") -> DataFrame:
    """Apply ``value`` to records where ``failure`` is false and drop the records where it holds.

    The failing records are what :func:`failures` returns, so together the
    two cover every input record.
    """
    return records.filter(~F.coalesce(failure, F.lit(False))).withColumn(name, value)


def failures(records: DataFrame, failure: Column) -> DataFrame:
    """The records ``guarded_map`` drops as failures."""
    return records.filter(F.coalesce(failure, F.lit(False)))
