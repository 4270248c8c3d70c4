"""The command-line entry point starts a named application and publishes its tables."""

from __future__ import annotations

import os
import tempfile

from keyflow import apps
from keyflow.plans import word_table
from keyflow.sources.logs import read_log
from keyflow.streaming.runtime import read_table

from tables import data_dir
from helpers import rows


def test_words_table_application_from_the_command_line(spark, scratch):
    log = os.path.join(data_dir("sf0.001"), "word_updates.parquet")
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch)
    apps.main(["words-table", "--log", log, "--out", out])
    store = spark.read.parquet(f"{out}/words-store")
    assert rows(store, "key", "value") == rows(word_table.snapshot(read_log(spark, log)), "key", "value")


def test_words_table_stream_from_the_command_line(spark, scratch):
    log = os.path.join(data_dir("sf0.001"), "word_updates.parquet")
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch)
    apps.main(["words-table", "--stream", "--log", log, "--out", out])
    assert rows(read_table(spark, f"{out}/words-store", ["key"]), "key", "value") == rows(
        word_table.filtered(read_log(spark, log)), "key", "value")


def test_words_change_lines_print_from_every_batch(spark, scratch):
    from keyflow.streaming.words import run_word_changelog_console
    log = os.path.join(data_dir("sf0.001"), "word_updates.parquet")
    query = run_word_changelog_console(spark, log, tempfile.mkdtemp(prefix="print-", dir=scratch))
    assert query.exception() is None
    assert sum(p["numInputRows"] for p in query.recentProgress) > 0
