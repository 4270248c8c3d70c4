"""Edge cases: strict decoding, tombstones, ordering, join bounds, Unicode and routing."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyflow.functions.json import accepted, decode_greetings, decode_orders, order_json
from keyflow.operators.joins import asof_join, table_join_changes, window_outer_join
from keyflow.operators.transforms import branch
from keyflow.plans import greetings, orders, word_table

from helpers import log, numbered, rows

GOOD_ORDER = ('{"orderId":7,"locationId":"store_1","finalAmount":10.50,"orderType":"GENERAL",'
              '"orderLineItems":[{"item":"Tea","count":1,"amount":10.50}],"orderedDateTime":"2026-10-05T10:00:00"}')

# Payloads made up for the test; most are deliberately malformed.  Each maps to True when it must be accepted.
ORDER_PAYLOADS = [
    (GOOD_ORDER, True),
    (GOOD_ORDER + "  \n", True),                                   # blanks after the object
    (GOOD_ORDER.replace('"orderId":7', '"orderId":"7"'), True),    # quoted integer
    (GOOD_ORDER.replace("10:00:00\"", "10:00\""), True),            # no seconds
    (GOOD_ORDER.replace('"locationId":"store_1"', '"locationId":null'), True),
    (GOOD_ORDER.replace(',"orderLineItems":[{"item":"Tea","count":1,"amount":10.50}]', ""), True),
    (GOOD_ORDER.replace("10:00:00\"", "10:00:00Z\""), False),       # zone suffix
    (GOOD_ORDER.replace('"GENERAL"', '"OTHER"'), False),
    (GOOD_ORDER.replace('"GENERAL"', '"general"'), False),
    (GOOD_ORDER.replace('"GENERAL"', "null"), False),
    (GOOD_ORDER.replace("10.50,\"orderType\"", "null,\"orderType\""), False),
    (GOOD_ORDER.replace('{"orderId"', '{"coupon":"X","orderId"'), False),
    (GOOD_ORDER.replace('"count":1', '"count":1,"size":2'), False),  # unknown field inside a line item
    (GOOD_ORDER[:40], False),                                       # truncated
    ("[" + GOOD_ORDER + "]", False),
    ("", False),
    ("null", False),
    (None, False),
    (GOOD_ORDER + " trailing", False),
]


@pytest.mark.parametrize("payload,ok", ORDER_PAYLOADS)
def test_order_decoding_is_strict(spark, payload, ok):
    decoded = decode_orders(numbered(spark, "orders", [(None, payload)])).first()
    assert (decoded["reject_reason"] is None) == ok, decoded["reject_reason"]


def test_order_amounts_round_half_up_and_keep_item_order(spark):
    payload = GOOD_ORDER.replace("10.50,\"orderType\"", "2.675,\"orderType\"").replace(
        '[{"item":"Tea","count":1,"amount":10.50}]',
        '[{"item":"Tea","count":1,"amount":1.005},{"item":"Cake","count":2,"amount":3}]')
    row = decode_orders(numbered(spark, "orders", [(None, payload)])).first()
    assert row["final_amount"] == Decimal("2.68")
    assert [(i["item"], i["amount"]) for i in row["order_line_items"]] == [("Tea", Decimal("1.01")),
                                                                          ("Cake", Decimal("3.00"))]


def test_order_export_round_trips(spark):
    raw = numbered(spark, "orders", [(None, GOOD_ORDER), (None, GOOD_ORDER.replace('"store_1"', "null"))])
    typed = accepted(decode_orders(raw))
    exported = typed.select("partition", "offset", order_json().alias("value"))
    back = accepted(decode_orders(exported.withColumn("key", F.lit(None))))
    cols = ["offset", "order_id", "location_id", "final_amount", "order_type", "order_line_items", "ordered_date_time"]
    assert rows(back, *cols) == rows(typed, *cols)
    value = json.loads(exported.orderBy("offset").collect()[1]["value"])
    assert value["locationId"] is None and value["orderedDateTime"] == "2026-10-05T10:00:00.000000"


@pytest.mark.parametrize("payload,ok", [
    ('{"message":"Hi","timeStamp":"2026-10-05T10:00:00.5"}', True),
    ('{"message":"Hi"}', True),
    ('{"message":"Hi","timeStamp":null}', True),
    ('{"message":null,"timeStamp":"2026-10-05T10:00:00"}', False),
    ('{"message":5}', False),
    ('{"message":"Hi","lang":"en"}', False),
    ('{"message":"Hi","timeStamp":"2026-10-05T10:00:00Z"}', False),
    ("Hello there", False),
    ('{"message":"Hi"', False),
])
def test_greeting_decoding_is_strict(spark, payload, ok):
    # Malformed payloads here are made up for the test.
    decoded = decode_greetings(numbered(spark, "greetings", [("k", payload)])).first()
    assert (decoded["reject_reason"] is None) == ok, decoded["reject_reason"]


def test_filter_applies_to_current_value_only(spark):
    raw = numbered(spark, "words", [("A", "Apple"), ("A", "Ax")])
    assert word_table.filtered(raw).count() == 0
    changes = word_table.changelog(raw).orderBy("offset").collect()
    assert [c["value"] for c in changes] == ["Apple", None]


def test_tombstone_then_revival(spark):
    raw = numbered(spark, "words", [("A", "Apple"), ("A", None), ("A", "Ant"), ("B", "Bee"), ("B", None)])
    assert rows(word_table.snapshot(raw), "key", "value") == [("A", "Ant")]


def test_latest_is_by_offset_not_time(spark):
    raw = log(spark, "words", [("A", "late", 0, 5, 1), ("A", "early", 0, 3, 9)])
    assert rows(word_table.snapshot(raw), "value") == [("late",)]


def test_asof_uses_version_current_at_fact_time(spark):
    versions = log(spark, "alphabets", [("K", "d1", 0, 0, 10), ("K", "d2", 0, 1, 20), ("K", None, 0, 2, 30)])
    facts = log(spark, "abbr", [("K", "f5", 0, 0, 5), ("K", "f10", 0, 1, 10), ("K", "f25", 0, 2, 25),
                                ("K", "f35", 0, 3, 35)])
    out = asof_join(facts, versions, chunk_seconds=7)
    assert rows(out, "value", "asof_value") == [("f10", "d1"), ("f25", "d2")]


def test_asof_ties_pick_highest_offset_at_same_time(spark):
    versions = log(spark, "alphabets", [("K", "old", 0, 0, 10), ("K", "new", 0, 1, 10)])
    facts = log(spark, "abbr", [("K", "f", 0, 0, 10)])
    assert rows(asof_join(facts, versions), "asof_value") == [("new",)]


def test_table_join_changes_end_with_deletion(spark):
    left = log(spark, "abbr", [("B", "Bus", 0, 0, 1)])
    right = log(spark, "alphabets", [("B", "B desc", 0, 0, 0), ("B", None, 0, 1, 2)])
    out = table_join_changes(left, right).orderBy("timestamp").collect()
    assert [(r["left_value"], r["right_value"]) for r in out] == [(None, None), ("Bus", "B desc"), (None, None)]


@pytest.mark.parametrize("gap,matched", [(4, True), (5, True), (5.000001, False), (6, False)])
def test_window_bounds_are_inclusive(spark, gap, matched):
    left = log(spark, "abbr", [("K", "l", 0, 0, 100)])
    right = log(spark, "alphabets", [("K", "r", 0, 0, 100 + gap)])
    out = window_outer_join(left, right, 5).collect()
    if matched:
        assert len(out) == 1 and out[0]["l_value"] == "l" and out[0]["r_value"] == "r"
    else:
        assert {(r["l_value"], r["r_value"]) for r in out} == {(None, "r"), ("l", None)} and len(out) == 2


def test_window_join_keeps_null_keys_unmatched(spark):
    left = log(spark, "abbr", [(None, "l", 0, 0, 100)])
    right = log(spark, "alphabets", [(None, "r", 0, 0, 100)])
    assert len(window_outer_join(left, right, 5).collect()) == 2


def test_full_unicode_upper_case(spark):
    raw = numbered(spark, "greetings", [("k", json.dumps({"message": "straße ﬁne"}, ensure_ascii=False))])
    out = greetings.uppercase(greetings.valid_greetings(greetings.stage_greetings(raw)))
    assert rows(out, "message") == [("STRASSE FINE",)]
    chars = greetings.characters(greetings.valid_greetings(greetings.stage_greetings(raw)))
    assert [r["character"] for r in chars.orderBy("position").collect()][:6] == ["S", "T", "R", "A", "SS", "E"]


def test_code_point_lengths(spark):
    ten, eleven = "😀" * 10, "😀" * 11
    raw = numbered(spark, "greetings", [("k", json.dumps({"message": ten}, ensure_ascii=False)),
                                        ("k2", json.dumps({"message": eleven}, ensure_ascii=False))])
    out = greetings.long_greetings(greetings.valid_greetings(greetings.stage_greetings(raw)))
    assert rows(out, "key") == [("k2",)]


def test_orders_without_location_or_type(spark):
    raw = numbered(spark, "orders", [
        (None, GOOD_ORDER.replace('"store_1"', "null")),
        (None, GOOD_ORDER.replace('"GENERAL"', "null"))])
    staged = orders.stage_orders(raw)
    assert orders.revenue_by_type_location(orders.valid_orders(staged)).count() == 0
    assert [r["status"] for r in staged.orderBy("offset").collect()] == ["valid", "rejected"]


def test_branch_takes_first_match_and_drops_unmatched(spark):
    df = spark.createDataFrame([(1,), (5,), (50,)], "n int")
    out = branch(df, [("small", F.col("n") < 10), ("odd", F.col("n") % 2 == 1)])
    assert rows(out, "n", "branch") == [(1, "small"), (5, "small")]


def test_keyless_greeting_dropped_and_near_miss_kept(spark):
    raw = numbered(spark, "greetings", [(None, json.dumps({"message": "Hello there"})),
                                        ("k", json.dumps({"message": "transient error"})),
                                        ("k2", json.dumps({"message": "Transient Error "}))])
    out = greetings.uppercase(greetings.valid_greetings(greetings.stage_greetings(raw)))
    assert rows(out, "key", "message") == [("k", "TRANSIENT ERROR"), ("k2", "TRANSIENT ERROR ")]
