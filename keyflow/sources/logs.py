"""Reading keyed logs, in batch and as streams.

A log is a set of envelope rows (``keyflow.schemas.ENVELOPE``).  Landed logs
are parquet files or folders; a live log is a Kafka topic.  Readers always
pass the schema, so nothing is inferred and the scan can prune columns and
push filters into parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.schemas import ENVELOPE, RECORD_ID
from keyflow.sources.files import is_file


def table_path(data_dir: str, name: str) -> str:
    """Where a landed table called ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed log (parquet file or folder) with the envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_log_stream(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed log as a stream of files.

    ``path`` may be a folder that receives new parquet files, or a single
    parquet file (its folder is watched with a filter on its name).  A
    streaming DataFrame of envelope rows, such as ``read_kafka`` gives, is
    returned as it is, so that every continuous job also runs on live topics.
    """
    if isinstance(path, DataFrame):
        return path.select(*ENVELOPE.names)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True,
               starting_offsets: str = "latest") -> DataFrame:
    """Read a Kafka topic into the envelope (key and value as text).

    Needs the spark-sql-kafka package on the classpath; ``starting_offsets``
    applies only when the query has no saved progress yet, which is how a
    job starts at the log end on its first run and resumes afterwards.
    """
    source = spark.readStream if streaming else spark.read
    raw = (source.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def merge_logs(*logs: DataFrame) -> DataFrame:
    """UNION ALL by column name: keeps every record, no order between inputs."""
    out = logs[0]
    for other in logs[1:]:
        out = out.unionByName(other)
    return out


def spread_for_decode(log: DataFrame, id_columns: list[str] | None = None) -> DataFrame:
    """Hash-partition raw records on their identity.

    Decoding is CPU-bound, and record identities spread evenly however the
    log was landed.  A later de-duplication on the same columns needs no
    shuffle of its own.
    """
    return log.repartition(*[F.col(c) for c in (id_columns or RECORD_ID)])


def keyed(log: DataFrame) -> DataFrame:
    """Records that carry both a key and a value."""
    return log.filter(F.col("key").isNotNull() & F.col("value").isNotNull())


def epoch_bucket(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)
