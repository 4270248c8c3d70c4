"""Sinks: bulk publishing with a target partition and shifted times, console lines, log folders."""

from __future__ import annotations

import datetime
import json
import tempfile

from pyspark.sql import functions as F

from keyflow.functions.json import greeting_json
from keyflow.plans import greetings
from keyflow.sources.sinks import append_to_log, bulk_publish, print_lines

from helpers import at, numbered, rows


def test_bulk_publish_sets_partition_and_shifts_time(spark):
    raw = numbered(spark, "greetings", [("k1", json.dumps({"message": "Hello", "timeStamp": None})),
                                        ("k2", json.dumps({"message": "Hi", "timeStamp": "2026-10-05T10:00"}))],
                   partition=1)
    kept = greetings.transformed(greetings.valid_greetings(greetings.stage_greetings(raw)))
    out = bulk_publish(kept, topic="backfill", partition=3, delay_seconds=-1.5, value=greeting_json())
    got = sorted(out.collect(), key=lambda r: r["key"])
    assert [(r["key"], r["topic"], r["partition"]) for r in got] == [("k1", "backfill", 3), ("k2", "backfill", 3)]
    assert got[0]["timestamp"] == at(0) - datetime.timedelta(seconds=1.5)
    assert json.loads(got[0]["value"]) == {"message": "HELLO", "timeStamp": None}
    assert json.loads(got[1]["value"]) == {"message": "HI", "timeStamp": "2026-10-05T10:00:00.000000"}


def test_console_lines_write_null_and_keep_text(spark):
    df = spark.createDataFrame([("w1", " padded "), ("w2", None), (None, "x")], "key string, value string")
    lines = [r[0] for r in df.select(print_lines(df, "words-ktable")).collect()]
    assert lines == ["[words-ktable]: w1,  padded ", "[words-ktable]: w2, null", "[words-ktable]: null, x"]


def test_append_to_log_keeps_topics_apart(spark, scratch):
    folder = tempfile.mkdtemp(prefix="log-", dir=scratch)
    records = spark.createDataFrame([("a", "1", "left"), ("b", "2", "right")], "key string, value string, topic string")
    append_to_log(records, folder)
    append_to_log(records.filter(F.col("topic") == "left"), folder)
    back = spark.read.parquet(folder)
    assert rows(back.groupBy("topic").count(), "topic", "count") == [("left", 2), ("right", 1)]
