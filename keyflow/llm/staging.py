"""Tables and files that the text operators write under the shared state folder.

Everything goes below ``spark.checkpoint.dir``, which every executor can
reach, so that a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.session import run_folder


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later steps read columns from the files instead of recomputing the plan,
    and Spark knows the table's size in bytes when it chooses joins.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# How stores that Spark names in its own way are called by Arrow, which tasks write files with.
ARROW_SCHEMES = {"file": "file", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "viewfs": "viewfs",
                 "abfs": "abfs", "abfss": "abfss"}


def arrow_uri(path: str) -> str:
    """A path or URI of Spark as Arrow knows it; raises ``ValueError`` for a store that Arrow can't reach."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return f"file://{path}"
    if scheme == "dbfs":  # mounted on every machine of a cluster that has it
        return f"file:///dbfs/{rest.lstrip('/')}"
    if scheme not in ARROW_SCHEMES:
        raise ValueError(f"Python tasks can't write files to {scheme}: name another folder in spark.checkpoint.dir")
    return f"{ARROW_SCHEMES[scheme]}://{rest.removeprefix('//')}"


def file_folder(spark: SparkSession, name: str) -> str:
    """A fresh shared folder for files that tasks write themselves, as a URI for Arrow."""
    return arrow_uri(run_folder(spark, name))
