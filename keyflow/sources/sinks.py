"""Writing keyed logs and tables: topic logs, console lines and bulk backfills."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def to_envelope(df: DataFrame, key: Column, value: Column, topic: str | Column,
                partition: int | Column | None = None, timestamp: Column | None = None) -> DataFrame:
    """Shape rows into a log record: key, value, topic, partition, timestamp.

    Offsets are assigned by the log on append, so they are not part of what
    a producer writes.
    """
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    cols = [key.alias("key"), value.alias("value"), topic_col.alias("topic")]
    if partition is not None:
        part = F.lit(partition) if isinstance(partition, int) else partition
        cols.append(part.cast("int").alias("partition"))
    if timestamp is not None:
        cols.append(timestamp.alias("timestamp"))
    return df.select(*cols)


def append_to_log(records: DataFrame, path: str) -> None:
    """Append records to a landed log folder (a batch write, one job).

    Records are grouped by topic inside the folder so that each topic can be
    read back on its own.
    """
    records.write.mode("append").partitionBy("topic").parquet(path)


def write_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish records to Kafka topics named in the ``topic`` column (batch).

    Needs the spark-sql-kafka package on the classpath.  Spark's Kafka sink
    takes no timestamp column, so record times are set by the broker.
    """
    (records.select("key", "value", "topic", *([c for c in ["partition"] if c in records.columns]))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())


def print_lines(records: DataFrame, label: str, key: Column | None = None, value: Column | None = None) -> DataFrame:
    """Render records as ``[label]: key, value`` console lines.

    A null key or value is written as ``null``; nothing is escaped or
    trimmed.  Struct values are rendered as JSON.
    """
    key = F.col("key") if key is None else key
    value = F.col("value") if value is None else value
    return F.concat(F.lit(f"[{label}]: "), _text_or_null(key), F.lit(", "), _text_or_null(value))


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def bulk_publish(records: DataFrame, topic: str = "", partition: int = 0, delay_seconds: float = 0,
                 key: Column | None = None, value: Column | None = None,
                 timestamp: Column | None = None) -> DataFrame:
    """Backfill rows into a keyed log: a fixed target partition and shifted record times.

    Every row becomes one record on ``topic``/``partition`` whose time is the
    source record time plus ``delay_seconds`` (which may be negative).
    """
    key = F.col("key") if key is None else key
    value = F.col("value") if value is None else value
    timestamp = F.col("timestamp") if timestamp is None else timestamp
    micros = int(round(delay_seconds * 1_000_000))
    shifted = F.timestamp_micros(F.unix_micros(timestamp) + F.lit(micros))
    return to_envelope(records, key, value, topic, partition, shifted)


def print_rows(rows: Iterable[Row]) -> None:
    """Print the first column of each row."""
    for row in rows:
        print(row[0])


def print_to_console(lines: DataFrame) -> None:
    """Print every line, untruncated, on the console of the task that has it; nothing is sent to the driver."""
    lines.foreachPartition(print_rows)
