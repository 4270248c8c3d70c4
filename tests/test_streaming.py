"""Continuous jobs: after all input is processed they equal the batch results.

Logs are split into several files read one per micro-batch, copies of
records arrive in later files, and jobs are stopped and restarted from
their saved progress part-way through.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.plans import abbreviations, greetings, orders, word_table
from keyflow.sources.logs import read_log
from keyflow.streaming import abbreviations as abbreviation_streams
from keyflow.streaming import greetings as greeting_streams
from keyflow.streaming import orders as order_streams
from keyflow.streaming import words as word_streams
from keyflow.streaming.runtime import compact_table, read_appended, read_table

from tables import data_dir
from helpers import log, rows

SMALL = "sf0.001"


def land_in_parts(records: DataFrame, parts: int, order_col: str = "offset", reverse: bool = False,
                  copies: float = 0.1) -> list[DataFrame]:
    """Split small test logs into ``parts`` ranges of ``order_col``; the last part also carries copies of records."""
    order = F.col(order_col).desc() if reverse else F.col(order_col)
    bounded = records.withColumn("_part", F.ntile(parts).over(Window.orderBy(order, "partition")))
    pieces = [bounded.filter(F.col("_part") == i + 1).drop("_part") for i in range(parts)]
    pieces[-1] = pieces[-1].unionByName(records.sample(fraction=copies, seed=5))
    return pieces


def write_part(piece: DataFrame, folder: str) -> None:
    piece.coalesce(1).write.mode("append").parquet(folder)


def fresh(scratch: str, name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def table(name: str) -> str:
    return os.path.join(data_dir(SMALL), f"{name}.parquet")


def test_orders_revenue_stream_with_restart(spark, scratch):
    raw = read_log(spark, table("order_records"))
    run = fresh(scratch, "orders-revenue")
    pieces = land_in_parts(raw, 4)
    for piece in pieces[:2]:
        write_part(piece, f"{run}/log")
    order_streams.run_orders_revenue_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1)
    for piece in pieces[2:]:
        write_part(piece, f"{run}/log")
    paths = order_streams.run_orders_revenue_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1)
    streamed = read_table(spark, paths["orders_revenue"], ["order_type", "location_id"])
    batch = orders.revenue_by_type_location(orders.valid_orders(orders.stage_orders(raw)))
    cols = ["order_type", "location_id", "order_count", "revenue"]
    assert rows(streamed, *cols) == rows(batch, *cols)
    quarantined = order_streams.quarantined_orders(spark, paths)
    assert quarantined.count() == orders.order_rejects(orders.stage_orders(raw)).count()


def test_orders_ingest_stream_matches_batch(spark, scratch):
    raw = read_log(spark, table("order_records"))
    run = fresh(scratch, "orders-ingest")
    for piece in land_in_parts(raw, 3):
        write_part(piece, f"{run}/log")
    paths = order_streams.run_orders_ingest_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1)
    staged = orders.stage_orders(raw)
    assert rows(order_streams.typed_orders(spark, paths), "partition", "offset") == rows(
        orders.valid_orders(staged), "partition", "offset")
    assert rows(order_streams.quarantined_orders(spark, paths), "partition", "offset", "reason") == rows(
        orders.order_rejects(staged), "partition", "offset", "reason")


def test_greetings_stream_publishes_each_greeting_once(spark, scratch):
    raw = read_log(spark, table("greeting_records")).unionByName(read_log(spark, table("spanish_greeting_records")))
    run = fresh(scratch, "greetings")
    for piece in land_in_parts(raw, 3):
        write_part(piece, f"{run}/log")
    paths = greeting_streams.run_greetings_stream(spark, [f"{run}/log"], f"{run}/job", max_files_per_trigger=1)
    published = read_appended(spark, paths["greetings_uppercase"])
    batch = greetings.uppercase(greetings.valid_greetings(greetings.stage_greetings(raw)))
    cols = ["topic", "partition", "offset", "key", "message"]
    assert rows(published, *cols) == rows(batch, *cols)


def test_greetings_stream_stops_past_the_budget(spark, scratch):
    # Broken payloads made up for the test.
    good = [("k1", '{"message":"Hello"}', 0, 0, 1)]
    bad = [("k2", "{broken", 0, 1, 2), ("k3", "", 0, 2, 3), ("k4", "not json", 0, 3, 4)]
    run = fresh(scratch, "budget")
    write_part(log(spark, "greetings", good), f"{run}/log")
    write_part(log(spark, "greetings", bad), f"{run}/log")
    with pytest.raises(Exception, match="exceed the budget"):
        greeting_streams.run_greetings_stream(spark, [f"{run}/log"], f"{run}/job", max_rejects=2,
                                              max_files_per_trigger=1)
    published = read_appended(spark, f"{run}/job/greetings_uppercase")
    assert rows(published, "key") == [("k1",)]


def test_words_store_stream_with_restart(spark, scratch):
    raw = read_log(spark, table("word_updates"))
    run = fresh(scratch, "words-store")
    pieces = land_in_parts(raw, 3, reverse=True)
    write_part(pieces[0], f"{run}/log")
    word_streams.run_word_table_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1)
    for piece in pieces[1:]:
        write_part(piece, f"{run}/log")
    paths = word_streams.run_word_table_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1)
    assert rows(read_table(spark, paths["words-store"], ["key"]), "key", "value") == rows(
        word_table.filtered(raw), "key", "value")


def test_table_join_stream_matches_batch(spark, scratch):
    left = read_log(spark, table("abbreviation_records"))
    right = read_log(spark, table("alphabet_records"))
    run = fresh(scratch, "table-join")
    for piece in land_in_parts(left, 2):
        write_part(piece, f"{run}/left")
    for piece in land_in_parts(right, 2, reverse=True):
        write_part(piece, f"{run}/right")
    paths = abbreviation_streams.run_table_join_stream(spark, f"{run}/left", f"{run}/right", f"{run}/job",
                                                       max_files_per_trigger=1)
    cols = ["key", "abbreviation", "description"]
    assert rows(read_table(spark, paths["abbreviation_pairs"], ["key"]), *cols) == rows(
        abbreviations.current_pairs(left, right), *cols)


def test_lookup_stream_matches_batch(spark, scratch):
    left = read_log(spark, table("abbreviation_records"))
    right_path = table("alphabet_records")
    run = fresh(scratch, "lookup")
    for piece in land_in_parts(left, 2):
        write_part(piece, f"{run}/left")
    paths = abbreviation_streams.run_lookup_stream(spark, f"{run}/left", right_path, f"{run}/job",
                                                   max_files_per_trigger=1)
    cols = ["key", "offset", "abbreviation", "description"]
    assert rows(read_appended(spark, paths["enriched_abbreviations"]), *cols) == rows(
        abbreviations.global_lookup(left, read_log(spark, right_path)), *cols)


def _in_order_pair(spark):
    """Two small in-order logs (no late records) plus far-future sentinels that close every window."""
    left = [("A", "Apple", 0, 0, 10), ("B", "Bus", 0, 1, 20), ("C", "Cat", 0, 2, 30), ("A", "Ant", 0, 3, 44),
            ("S", "sentinel", 0, 4, 10_000)]
    right = [("A", "A desc", 0, 0, 5), ("B", "B desc", 0, 1, 26), ("A", "A desc 2", 0, 2, 40),
             ("A", None, 0, 3, 45), ("S", "sentinel", 0, 4, 10_000)]
    return log(spark, "abbr", left), log(spark, "alphabets", right)


def test_window_join_stream_releases_unmatched_records(spark, scratch):
    left, right = _in_order_pair(spark)
    run = fresh(scratch, "window-join")
    write_part(left, f"{run}/left")
    write_part(right, f"{run}/right")
    paths = abbreviation_streams.run_window_join_stream(spark, f"{run}/left", f"{run}/right", f"{run}/job")
    streamed = abbreviation_streams.read_window_pairs(spark, paths).filter(F.col("key") != "S")
    batch = abbreviations.window_pairs(left, right).filter(F.col("key") != "S")
    cols = ["key", "left_offset", "right_offset"]
    assert rows(streamed, *cols) == rows(batch, *cols)


def test_asof_stream_matches_batch_once_event_time_passes(spark, scratch):
    left, right = _in_order_pair(spark)
    run = fresh(scratch, "asof")
    write_part(left, f"{run}/left")
    write_part(right, f"{run}/right")
    paths = abbreviation_streams.run_asof_stream(spark, f"{run}/left", f"{run}/right", f"{run}/job")
    streamed = abbreviation_streams.read_asof_pairs(spark, paths, released_only=True)
    batch = abbreviations.asof_pairs(left, right).filter(F.col("key") != "S")
    cols = ["key", "offset", "abbreviation", "description"]
    assert rows(streamed, *cols) == rows(batch, *cols)


def test_orders_revenue_stream_with_bounded_copy_state(spark, scratch):
    raw = read_log(spark, table("order_records"))
    run = fresh(scratch, "orders-horizon")
    for piece in land_in_parts(raw, 3):
        write_part(piece, f"{run}/log")
    paths = order_streams.run_orders_revenue_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1,
                                                    copy_horizon="3 days")
    streamed = read_table(spark, paths["orders_revenue"], ["order_type", "location_id"])
    batch = orders.revenue_by_type_location(orders.valid_orders(orders.stage_orders(raw)))
    cols = ["order_type", "location_id", "order_count", "revenue"]
    assert rows(streamed, *cols) == rows(batch, *cols)


def test_greetings_budget_counts_rejects_across_restarts(spark, scratch):
    # Broken payloads made up for the test.
    first = [("k1", '{"message":"Hello"}', 0, 0, 1), ("k2", "{broken", 0, 1, 2), ("k3", "", 0, 2, 3)]
    second = [("k4", '{"message":"Hi again"}', 0, 3, 4), ("k5", "not json", 0, 4, 5), ("k6", "[1]", 0, 5, 6)]
    run = fresh(scratch, "budget-restart")
    write_part(log(spark, "greetings", first), f"{run}/log")
    greeting_streams.run_greetings_stream(spark, [f"{run}/log"], f"{run}/job", max_rejects=3)
    write_part(log(spark, "greetings", second), f"{run}/log")
    with pytest.raises(Exception, match="4 undecodable records exceed the budget of 3"):
        greeting_streams.run_greetings_stream(spark, [f"{run}/log"], f"{run}/job", max_rejects=3)
    published = read_appended(spark, f"{run}/job/greetings_uppercase")
    assert rows(published, "key") == [("k1",)]


def test_compacted_store_reads_the_same(spark, scratch):
    raw = read_log(spark, table("word_updates"))
    run = fresh(scratch, "words-compact")
    pieces = land_in_parts(raw, 4, reverse=True)
    for piece in pieces[:2]:
        write_part(piece, f"{run}/log")
    paths = word_streams.run_word_table_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1)
    before = rows(read_table(spark, paths["words-store"], ["key"]), "key", "value")
    compact_table(spark, paths["words-store"], ["key"])
    assert rows(read_table(spark, paths["words-store"], ["key"]), "key", "value") == before
    for piece in pieces[2:]:
        write_part(piece, f"{run}/log")
    word_streams.run_word_table_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1)
    compact_table(spark, paths["words-store"], ["key"])
    write_part(pieces[0], f"{run}/log")
    word_streams.run_word_table_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1)
    assert rows(read_table(spark, paths["words-store"], ["key"]), "key", "value") == rows(
        word_table.filtered(raw), "key", "value")


def test_orders_upsert_stream_equals_one_merge(spark, scratch):
    raw = read_log(spark, table("order_records"))
    run = fresh(scratch, "orders-upsert")
    pieces = land_in_parts(raw, 3, reverse=True)
    write_part(pieces[0], f"{run}/log")
    order_streams.run_orders_upsert_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1)
    for piece in pieces[1:]:
        write_part(piece, f"{run}/log")
    paths = order_streams.run_orders_upsert_stream(spark, f"{run}/log", f"{run}/job", max_files_per_trigger=1)
    cols = ["order_id", "partition", "offset", "final_amount", "order_type", "location_id"]
    assert rows(read_table(spark, paths["orders_by_id"], ["order_id"]), *cols) == rows(
        orders.latest_by_order_id(orders.valid_orders(orders.decoded_orders(raw))), *cols)
