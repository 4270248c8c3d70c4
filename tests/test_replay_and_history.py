"""Recovering quarantined orders, the description history, and joins with a joiner of the user's."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyflow.plans import abbreviations, orders
from keyflow.sources.logs import read_log

from helpers import numbered
from tables import data_dir

ORDER = {"orderId": 1, "locationId": "s", "finalAmount": 2.5, "orderType": "GENERAL",
         "orderLineItems": [{"item": "a", "count": 1, "amount": 2.5}], "orderedDateTime": None}


def test_replay_recovers_orders_with_unknown_fields_once(spark, scratch):
    # Made-up payloads: one valid, three with only unknown fields, three with another fault.
    texts = [ORDER, {**ORDER, "coupon": 1}, {**ORDER, "OrderId": "x"},
             {**ORDER, "orderLineItems": [{"item": "b", "count": 2, "amount": 1, "size": "L"}]},
             {**ORDER, "coupon": 1, "orderType": "OTHER"}, {**ORDER, "orderLineItems": [{"size": 1, "count": True}]}]
    values = [json.dumps(t) for t in texts] + [json.dumps(texts[1]) + " junk"]
    folder = tempfile.mkdtemp(prefix="replay-", dir=scratch)
    numbered(spark, "orders", [("k", v) for v in values]).write.parquet(f"{folder}/log.parquet")
    staged = orders.ingest_orders(spark, f"{folder}/log.parquet", folder)
    before = {r["offset"]: r["reason"] for r in orders.open_rejects(orders.read_staged(spark, staged)).collect()}
    recovered = orders.replay_quarantine(spark, staged).orderBy("offset").collect()
    assert [r["order_id"] for r in recovered] == [1, 1, 1] and recovered[2]["order_line_items"][0]["item"] == "b"
    assert orders.replay_quarantine(spark, staged).count() == 0
    table = orders.read_staged(spark, staged)
    assert orders.valid_orders(table).count() == 4
    left = {r["offset"]: r["reason"] for r in orders.open_rejects(table).collect()}
    assert len(before) == 6 and len(left) == 3 and all(before[k] == reason for k, reason in left.items())


def _logs(spark):
    return [read_log(spark, os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
            for name in (abbreviations.ABBREVIATIONS_LOG, abbreviations.DESCRIPTIONS_LOG)]


@pytest.mark.parametrize("chunk_seconds", [1, 3600])
def test_history_answers_what_a_code_meant_at_a_time(spark, chunk_seconds):
    facts, versions = _logs(spark)
    periods = abbreviations.description_history(versions, chunk_seconds).withColumnRenamed("offset", "version")
    paired = abbreviations.abbreviation_facts(facts).join(periods, "key").filter(
        (F.col("timestamp") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to"))))
    got = sorted(map(tuple, paired.select("key", "offset", "description").collect()))
    want = abbreviations.asof_pairs(facts, versions).select("key", "offset", "description")
    assert got == sorted(map(tuple, want.collect())) and got


@pytest.mark.parametrize("join", abbreviations.JOINS)
def test_any_join_takes_a_joiner(spark, join):
    logs = _logs(spark)
    joined = abbreviations.joined_values(*logs, join, lambda a, d: F.struct(a.alias("a"), d.alias("d")))
    pairs = abbreviations.JOINS[join](*logs).select("key", "abbreviation", "description")
    got, want = (Counter(map(tuple, df.collect())) for df in (joined.select("key", "joined.*"), pairs))
    assert got == want and got
