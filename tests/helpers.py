"""Small builders for log records used across the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from keyflow.schemas import ENVELOPE

EPOCH = datetime.datetime(2026, 10, 5, 0, 0, 0)


def at(seconds: float) -> datetime.datetime:
    """A record time ``seconds`` after a fixed instant (UTC, session time zone is UTC)."""
    return EPOCH + datetime.timedelta(seconds=seconds)


def log(spark: SparkSession, topic: str, rows: list[tuple]) -> DataFrame:
    """Envelope rows from (key, value, partition, offset, seconds) tuples."""
    return spark.createDataFrame([(k, v, topic, p, o, at(s)) for k, v, p, o, s in rows], ENVELOPE)


def numbered(spark: SparkSession, topic: str, pairs: list[tuple], partition: int = 0, step: float = 1.0) -> DataFrame:
    """Envelope rows from (key, value) pairs, numbered in order: offsets 0.. and times 0, step, ..."""
    return log(spark, topic, [(k, v, partition, i, i * step) for i, (k, v) in enumerate(pairs)])


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    """The selected columns as sorted tuples (None sorts first)."""
    picked = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(picked, key=lambda t: tuple((x is not None, x) for x in t))
