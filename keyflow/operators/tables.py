"""Reading a keyed log as a table: latest value per key, filters, change streams.

A table is the latest value per key; a null value (tombstone) deletes the
key.  "Latest" follows the log order given by the ordering columns, not the
record time.  The latest value is a maximum, so copies of a record change
nothing and partial aggregation combines a hot key map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.sources.logs import epoch_bucket


def latest_values(records: DataFrame, keys: list[str] | None = None, order: list[str] | None = None,
                  value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Per key, the value of the last record in ``order`` (null when that record is a tombstone).

    ``keep`` names further columns of that last record to return.
    """
    keys = keys or ["key"]
    order = order or ["offset", "partition"]
    keep = keep or []
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_value"),
                          *[F.col(c).alias(f"_keep_{c}") for c in keep])).alias("_last")
    out = records.groupBy(*keys).agg(last)
    return out.select(*keys, F.col("_last._value").alias(value),
                      *[F.col(f"_last._keep_{c}").alias(c) for c in keep])


def table_snapshot(records: DataFrame, keys: list[str] | None = None, order: list[str] | None = None,
                   value: str = "value") -> DataFrame:
    """The current table: one row per non-null key whose latest record is not a tombstone."""
    keys = keys or ["key"]
    with_key = records.filter(F.col(keys[0]).isNotNull()) if len(keys) == 1 else records
    return latest_values(with_key, keys, order, value).filter(F.col(value).isNotNull())


def table_filter(snapshot: DataFrame, condition: Column) -> DataFrame:
    """Keep the keys whose *current* value passes ``condition``.

    Apply it after reducing to the latest value: filtering the log first
    would bring back an older value that passed.
    """
    return snapshot.filter(condition)


def filtered_changes(records: DataFrame, condition: Column, value: str = "value") -> DataFrame:
    """Change stream of a filtered table: each update's new value, or null when the key leaves the table.

    A failing update is a deletion, not a silent drop; otherwise consumers
    of the change stream would keep the stale row.
    """
    return records.withColumn(value, F.when(F.col(value).isNotNull() & condition, F.col(value)))


def coalesce_changes(changes: DataFrame, keys: list[str], ts: str, order: list[str], interval_seconds: int,
                     value_columns: list[str]) -> DataFrame:
    """Keep each key's last change per epoch-aligned interval of record time.

    Returns keys, ``interval_start`` and the ``value_columns`` of the last
    change in the interval (by ``order``).
    """
    bucket = epoch_bucket(ts, interval_seconds).alias("interval_start")
    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in value_columns]))
    out = changes.groupBy(*keys, bucket).agg(last.alias("_last"))
    return out.select(*keys, "interval_start", *[F.col(f"_last._v_{c}").alias(c) for c in value_columns])
