"""Logs in any store stream whole, and payloads that are almost right are rejected."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import Row

from keyflow.functions.json import accepted, decode_orders, order_json
from keyflow.sources.logs import read_log, read_log_stream
from keyflow.sources.sinks import print_rows
from keyflow.streaming.runtime import compact_table, publish_batch, read_table

from helpers import numbered, rows
from tables import data_dir


def test_a_log_folder_streams_whole_without_local_file_checks(spark, scratch, monkeypatch):
    log = read_log(spark, os.path.join(data_dir("sf0.001"), "order_records.parquet"))
    folder = f"{tempfile.mkdtemp(prefix='store-', dir=scratch)}/order_records.parquet"
    log.repartition(3).write.parquet(folder)
    for check in ("isdir", "isfile", "exists"):  # a remote store is invisible to these
        monkeypatch.setattr(os.path, check, lambda path: False)
    query = (read_log_stream(spark, f"file://{folder}").writeStream.format("memory").queryName("whole_log")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("whole_log").count() == log.count() > 0


ORDER = {"orderId": 1, "locationId": "s", "finalAmount": 2.5, "orderType": "GENERAL",
         "orderLineItems": [{"item": "a", "count": 1, "amount": 2.5}, None], "orderedDateTime": "2026-10-05T10:00:00"}
WHOLE = json.dumps(ORDER)


def changed(**fields) -> str:
    return json.dumps({**ORDER, **fields})


# Deliberately damaged payloads, made up for this test.
@pytest.mark.parametrize("text", [
    WHOLE + "] junk", WHOLE + "]", WHOLE + "],[1", WHOLE + "," + WHOLE, WHOLE + ' ,"x"', WHOLE + " junk",
    changed(finalAmount=True), changed(orderId=True), changed(orderId=7.9), changed(orderId="7.9"),
    changed(orderLineItems=[{"item": "a", "count": 99999999999}]),
    changed(orderLineItems=[{"item": "a", "count": 99999999999}, {"item": "b", "count": True}]),
    changed(orderLineItems=[{"item": "a", "count": True}]), changed(orderLineItems=[{"amount": True}]),
    changed(orderLineItems=[{"item": "a", "amount": 1e30}]), changed(orderLineItems=[{"item": "a", "amount": 10 ** 17}]),
    changed(orderLineItems=[{"item": "a", "amount": 1e30}, {"item": 7, "amount": 1}]),
])
def test_almost_right_orders_are_rejected(spark, text):
    decoded = decode_orders(numbered(spark, "orders", [(None, text)])).first()
    assert decoded["reject_reason"] is not None


def test_right_orders_are_accepted_and_null_items_survive_a_round_trip(spark):
    texts = [WHOLE, WHOLE + " \n\t", changed(orderId="12"), changed(finalAmount=3), changed(orderLineItems=None)]
    orders = accepted(decode_orders(numbered(spark, "orders", [(None, t) for t in texts])))
    assert orders.count() == len(texts)
    again = accepted(decode_orders(orders.select("offset", order_json().alias("value"))))
    fields = ["offset", "order_id", "final_amount", "order_line_items", "ordered_date_time"]
    assert rows(again, *fields) == rows(orders, *fields)
    assert orders.filter("offset = 0").first()["order_line_items"][1] is None


def test_every_line_is_printed(capsys):
    print_rows(Row(line=f"[words]: {i}, x") for i in range(500))
    assert capsys.readouterr().out.count("\n") == 500


def test_compaction_leaves_a_batch_that_is_being_written(spark, scratch):
    table = tempfile.mkdtemp(prefix="table-", dir=scratch)
    for batch in range(3):
        publish_batch(spark.createDataFrame([("a", batch), (f"k{batch}", batch)], "key string, n int"), table, batch)
    os.rename(f"{table}/batch_id=2/_SUCCESS", f"{scratch}/unfinished-{os.path.basename(table)}")
    assert compact_table(spark, table, ["key"]) == 1
    spark.createDataFrame([("late", 2)], "key string, n int").write.mode("append").parquet(f"{table}/batch_id=2")
    expected = [("a", 2), ("k0", 0), ("k1", 1), ("k2", 2), ("late", 2)]
    assert rows(read_table(spark, table, ["key"]), "key", "n") == expected
    assert compact_table(spark, table, ["key"]) == 2
    assert rows(read_table(spark, table, ["key"]), "key", "n") == expected


def test_published_tables_are_compacted_while_a_job_runs(spark, scratch):
    table = tempfile.mkdtemp(prefix="table-", dir=scratch)
    for batch in [0, 1, 2, 3, 3, 4]:  # the fourth batch, which compacts, is tried again
        publish_batch(spark.createDataFrame([("a", batch), (f"k{batch}", batch)], "key string, n int"), table, batch, ["key"], compact_every=2)
    assert {r["upto"] for r in spark.read.parquet(f"{table}/_compacted/_manifest").collect()} == {1, 3}
    assert sorted(map(tuple, read_table(spark, table, ["key"]).collect())) == [("a", 4), *[(f"k{n}", n) for n in range(5)]]
