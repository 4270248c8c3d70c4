"""Clean a table of documents and turn it into tokens, stage by stage.

Each stage takes (spark, docs, sf_dir): the documents that the stage before
it kept, and the folder with the other tables.  Its result is written as
Parquet and read again for the next one, so a failure repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.byte_bpe import encode_texts
from keyflow.llm.decontaminate import drop_contaminated
from keyflow.llm.divergence import drop_unusual
from keyflow.llm.simhash import drop_near_duplicates
from keyflow.llm.staging import stage_table
from keyflow.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones calls toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and unusual documents."""
    return drop_unusual(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the byte-level tokens of each text as ``ids``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
