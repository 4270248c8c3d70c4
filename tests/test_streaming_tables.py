"""Continuous jobs that route, count, coalesce or join: late records, hot keys, restarts and batches that are tried again."""

from __future__ import annotations

import json
import pathlib
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keyflow.operators.transforms import peek
from keyflow.plans import abbreviations, orders, word_table
from keyflow.sources.logs import read_log, read_log_stream
from keyflow.streaming import abbreviations as abbreviation_streams
from keyflow.streaming import orders as order_streams
from keyflow.streaming import words as word_streams
from keyflow.streaming import runtime
from keyflow.streaming.asof_join import asof_join_step, facts_and_versions, read_asof_join
from keyflow.streaming.lookup_table import current_table
from keyflow.streaming.runtime import read_appended, read_table
from keyflow.streaming.window_join import both_sides, read_progress, read_window_join, window_join_step

from helpers import log, rows
from test_streaming import fresh, land_in_parts, table, write_part

PAIR = ["key", "left_offset", "right_offset", "abbreviation", "description"]


def test_window_join_of_a_hot_key_over_several_batches(spark, scratch):
    rng = random.Random(11)

    def side(name):  # most records have one key, and some none
        keys = rng.choices(["hot", "b", "c", None], [20, 2, 2, 1], k=400)
        return log(spark, name, [(k, f"{name} {i}", 0, i, rng.randrange(0, 12_000) / 4) for i, k in enumerate(keys)])

    left, right = side("abbr"), side("alphabets")
    run = fresh(scratch, "window-hot")
    for name, records in (("left", left), ("right", right)):
        for piece in land_in_parts(records, 3):
            write_part(piece, f"{run}/{name}")
    streams = [read_log_stream(spark, f"{run}/{name}", 1) for name in ("left", "right")]
    paths = abbreviation_streams.run_window_join_stream(spark, *streams, f"{run}/job", grace_seconds=3600)
    assert rows(abbreviation_streams.read_window_pairs(spark, paths), *PAIR) == rows(abbreviations.window_pairs(left, right), *PAIR)


def test_window_join_drops_and_counts_late_records(spark, scratch):
    out = fresh(scratch, "window-late")
    step = window_join_step(out, window_seconds=5, grace_seconds=10)
    batches = [
        # (left, right): the first batch has no watermark, the second one at 100 - 15 s, the third at 200 - 15 s
        ([("A", "early", 0, 0, 20), ("A", "one", 0, 1, 100)], [("A", "desc", 0, 0, 104), ("B", "alone", 0, 1, 130)]),
        ([("A", "late", 0, 2, 84), ("A", "in time", 0, 3, 99), ("B", "too far", 0, 4, 200)], [("C", None, 0, 2, 10), ("A", "desc", 0, 0, 104)]),
        ([("D", "late", 0, 5, 60)], [("D", "late", 0, 3, 60), ("D", "last", 0, 4, 300)]),
    ]
    for number, (left, right) in enumerate(batches):
        for _ in range(2):  # every batch is tried twice
            step(both_sides(log(spark, "abbr", left), log(spark, "alphabets", right)), number)
    joined = read_window_join(spark, out)
    assert rows(joined, "l_offset", "r_offset") == [(None, 1), (None, 4), (0, None), (1, 0), (3, 0), (4, None)]
    assert rows(read_window_join(spark, out, released_only=True), "l_offset", "r_offset") == [(None, 1), (0, None), (1, 0), (3, 0)]
    assert rows(read_progress(spark, out), "batch_id", "side", "dropped") == [
        (0, "left", 0), (0, "right", 0), (1, "left", 1), (1, "right", 0), (2, "left", 1), (2, "right", 1)]


ORDER = '{"orderId": %d, "finalAmount": 1.5, "orderType": "%s"}'


def test_orders_by_type_after_a_stop_between_the_tables(spark, scratch, monkeypatch):
    run = fresh(scratch, "by-type")
    first = [(None, ORDER % (i, "GENERAL" if i % 3 else "RESTAURANT"), 0, i, i) for i in range(9)]
    write_part(log(spark, "orders", first), f"{run}/log")
    paths = order_streams.run_orders_by_type_stream(spark, f"{run}/log", f"{run}/job")
    write_part(log(spark, "orders", first[:2] + [(None, ORDER % (i, "RESTAURANT"), 1, i, i) for i in range(4)]
                   + [(None, ORDER % (9, "GENERAL"), 1, 9, 9)]), f"{run}/log")

    def stop_at_second_table(changes, table_dir, batch_id):
        if table_dir.endswith("restaurant_orders"):
            raise OSError("stopped for the test")
        runtime.publish_batch(changes, table_dir, batch_id)

    monkeypatch.setattr(order_streams, "publish_batch", stop_at_second_table)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        order_streams.run_orders_by_type_stream(spark, f"{run}/log", f"{run}/job")
    assert order_streams.read_orders_by_type(spark, paths).count() == 9  # neither table shows the unfinished batch
    monkeypatch.undo()
    order_streams.run_orders_by_type_stream(spark, f"{run}/log", f"{run}/job")
    assert rows(order_streams.read_orders_by_type(spark, paths), "target_table", "partition", "offset") == sorted(
        [("general_orders" if i % 3 else "restaurant_orders", 0, i) for i in range(9)]
        + [("restaurant_orders", 1, i) for i in range(4)] + [("general_orders", 1, 9)])


def test_orders_budget_stops_before_valid_orders_are_written(spark, scratch):
    run = fresh(scratch, "orders-budget")
    # Broken payloads made up for the test.
    write_part(log(spark, "orders", [(None, ORDER % (1, "GENERAL"), 0, 0, 0), (None, "{broken", 0, 1, 1)]), f"{run}/log")
    observed, _ = peek(read_log_stream(spark, f"{run}/log"), "orders-input", F.count("*").alias("records"))  # any stream will do
    paths = order_streams.run_orders_by_type_stream(spark, observed, f"{run}/job", max_rejects=2)
    write_part(log(spark, "orders", [(None, ORDER % (2, "GENERAL"), 0, 2, 2), (None, "", 0, 3, 3), (None, None, 0, 4, 4),
                                     (None, "{broken", 0, 1, 1)]), f"{run}/log")
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="3 undecodable records exceed the budget of 2"):
            order_streams.run_orders_by_type_stream(spark, f"{run}/log", f"{run}/job", max_rejects=2)
    assert rows(read_appended(spark, paths["general_orders"]), "offset") == [(0,)]
    order_streams.run_orders_by_type_stream(spark, f"{run}/log", f"{run}/job", max_rejects=3)
    assert rows(read_appended(spark, paths["general_orders"]), "offset") == [(0,), (2,)]
    assert rows(read_appended(spark, paths["rejects"]), "offset") == [(1,), (3,), (4,)]


def test_coalesced_changes_after_restarts_and_out_of_order(spark, scratch):
    raw = read_log(spark, table("word_updates"))
    run = fresh(scratch, "word-changes")
    for piece in land_in_parts(raw, 3, reverse=True):
        write_part(piece, f"{run}/log")
        paths = word_streams.run_coalesced_changes_stream(spark, f"{run}/log", f"{run}/job")
    last = read_table(spark, paths["word-changes"], ["key"])
    assert rows(last.filter("value is not null"), "key", "value") == rows(word_table.filtered(raw), "key", "value")
    assert last.count() == raw.filter("key is not null").select("key").distinct().count()
    per_interval = spark.read.parquet(paths["word-changes"]).groupBy("batch_id", "key").count()
    assert per_interval.filter("count > 1").count() == 0


def test_store_read_from_the_state_of_its_job(spark, scratch):
    run = fresh(scratch, "words-store-state")
    write_part(log(spark, "words", [("a", "apple", 0, 0, 0), ("b", "bean", 0, 1, 1), ("c", "cherry", 0, 2, 2)]), f"{run}/log")
    word_streams.run_word_table_stream(spark, f"{run}/log", f"{run}/job")
    first = word_streams.last_batch(spark, f"{run}/job")
    write_part(log(spark, "words", [("a", "avocado", 0, 3, 3), ("b", None, 0, 4, 4), ("d", "date", 0, 5, 5), ("e", "é", 0, 6, 6)]),
               f"{run}/log")
    word_streams.run_word_table_stream(spark, f"{run}/log", f"{run}/job")
    changes = word_streams.store_changes(spark, f"{run}/job", first, word_streams.last_batch(spark, f"{run}/job"))
    assert rows(changes, "key", "earlier_value", "current_value") == [
        ("a", "apple", "avocado"), ("b", "bean", None), ("c", "cherry", "cherry"), ("d", None, "date")]
    assert rows(word_streams.read_word_store(spark, f"{run}/job"), "key") == [("a",), ("c",), ("d",)]


def test_asof_join_of_a_hot_key_over_several_batches(spark, scratch):
    rng = random.Random(5)

    def side(name, n):  # most records have one key, some have none, and some versions delete their key
        keys = rng.choices(["hot", "b", "c", None], [20, 2, 2, 1], k=n)
        return log(spark, name, [(k, rng.choice([f"{name} {i}"] * 5 + [None]), 0, i, rng.randrange(0, 40_000) / 4)
                                 for i, k in enumerate(keys)])

    left, right = side("abbr", 400), side("alphabets", 200)
    run = fresh(scratch, "asof-hot")
    for name, records in (("left", left), ("right", right)):
        for piece in land_in_parts(records, 3):
            write_part(piece, f"{run}/{name}")
    streams = [read_log_stream(spark, f"{run}/{name}", 1) for name in ("left", "right")]
    paths = abbreviation_streams.run_asof_stream(spark, *streams, f"{run}/job", lateness_seconds=20_000)
    columns = ["key", "offset", "abbreviation", "description"]
    assert rows(abbreviation_streams.read_asof_pairs(spark, paths), *columns) == rows(abbreviations.asof_pairs(left, right), *columns)


def test_asof_join_waits_for_event_time_and_keeps_needed_versions(spark, scratch):
    out = fresh(scratch, "asof-late")
    step = asof_join_step(out, lateness_seconds=10)
    batches = [  # (facts, versions): event time is at 25 s after the first batch, at 50 s after the second, at 90 s after the third
        ([("K", "f15", 0, 0, 15), ("K", "f30", 0, 1, 30), ("K", "f35", 0, 2, 35)],
         [("K", "d10", 0, 0, 10), ("K", "d5", 0, 1, 5), ("K", "d30", 0, 2, 30), ("K", "again", 0, 3, 30)]),
        ([("K", "late", 0, 3, 24), ("K", "f30", 0, 1, 30), ("K", "f60", 0, 4, 60)], [("K", None, 0, 4, 33), ("L", "old", 0, 5, 1)]),
        ([("L", "f100", 0, 5, 100), ("L", "f80", 0, 6, 80)], []),
    ]
    released = [[(0, "d10")], [(0, "d10"), (1, "again")], [(0, "d10"), (1, "again"), (6, "old")]]
    for number, (facts, versions) in enumerate(batches):
        for _ in range(2):  # every batch is tried twice
            step(facts_and_versions(log(spark, "abbr", facts), log(spark, "alphabets", versions)), number)
        assert rows(read_asof_join(spark, out, released_only=True), "offset", "asof_value") == released[number]
    assert rows(read_asof_join(spark, out), "offset", "asof_value")[-2:] == [(5, "old"), (6, "old")]
    assert rows(spark.read.parquet(f"{out}/open/batch_id=2"), "side", "key", "value") == [
        ("fact", "L", "f100"), ("version", "K", None), ("version", "L", "old")]
    assert rows(spark.read.parquet(f"{out}/progress"), "batch_id", "dropped") == [(0, 0), (1, 1), (2, 0)]


def test_lookup_table_follows_its_log(spark, scratch):
    run = fresh(scratch, "lookup-table")
    parts = [[("a", "1", 0, 0, 0), ("b", "1", 0, 1, 0), (None, "x", 0, 2, 0)], [("a", None, 0, 4, 0), ("c", "1", 0, 5, 0)],
             [("a", "older", 0, 3, 9), ("b", "2", 0, 6, 0)], [("d", "1", 0, 7, 0)]]
    want = [[("a", "1"), ("b", "1")], [("b", "1"), ("c", "1")], [("b", "2"), ("c", "1")], [("b", "2"), ("c", "1"), ("d", "1")]]
    write_part(log(spark, "t", []), f"{run}/log")
    refresh = current_table(spark, f"{run}/log", f"{run}/table", f"{run}/progress")
    assert refresh().count() == 0
    for number, (records, table_now) in enumerate(zip(parts, want)):
        write_part(log(spark, "t", records), f"{run}/log")
        if number == 2:  # a restart
            refresh = current_table(spark, f"{run}/log", f"{run}/table", f"{run}/progress")
        assert rows(refresh(), "key", "value") == table_now == rows(refresh(), "key", "value")


def test_job_from_the_log_end_never_opens_old_files(spark, scratch):
    records = read_log(spark, table("order_records")).dropDuplicates(["partition", "offset"])
    run = fresh(scratch, "from-end")
    early, late = (records.filter(c) for c in (F.col("offset") < 300, F.col("offset") >= 300))
    write_part(early, f"{run}/log")
    order_streams.log_end(spark, f"{run}/log", f"{run}/job/_progress")
    for old in pathlib.Path(f"{run}/log").glob("*.parquet"):
        old.write_bytes(b"unreadable, made so for this test")
    write_part(late.unionByName(early.limit(50)), f"{run}/log")  # with copies of old records
    for _ in range(2):
        paths = order_streams.run_orders_count_from_latest(spark, f"{run}/log", f"{run}/job")
    counted = read_table(spark, paths["orders_count"], ["order_type", "location_id"])
    want = orders.revenue_by_type_location(orders.valid_orders(orders.stage_orders(late)))
    columns = ["order_type", "location_id", "order_count"]
    assert rows(counted, *columns) == rows(want, *columns) != []


@pytest.mark.parametrize("name", ["by-type", "window"])
def test_batches_get_no_more_partitions_than_cores(spark, scratch, name):
    """Each partition costs every batch tasks and a state store, so a session's many partitions are for whole tables."""
    log_dir, out = f"{scratch}/partitions-{name}-log", f"{scratch}/partitions-{name}"
    log(spark, "t", [("k", "v", 0, 0, 0)]).write.parquet(log_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        if name == "window":
            abbreviation_streams.run_window_join_stream(spark, log_dir, log_dir, out)
        else:
            order_streams.run_orders_by_type_stream(spark, log_dir, out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    progress = f"{out}/_progress" + ("" if name == "window" else "/by-type")
    started = spark.read.text(f"{progress}/offsets/0").filter("value like '%batchWatermarkMs%'").first()[0]
    assert int(json.loads(started)["conf"]["spark.sql.shuffle.partitions"]) <= spark.sparkContext.defaultParallelism
