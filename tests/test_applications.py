"""Golden scenarios: the five applications on the small inputs their demo producers send."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyflow.plans import abbreviations, greetings, orders, word_table

from helpers import log, numbered, rows


def order_json(order_id, location, amount, order_type, items, when="2026-10-05T10:00:00"):
    return json.dumps({
        "orderId": order_id, "locationId": location, "finalAmount": amount, "orderType": order_type,
        "orderLineItems": [{"item": i, "count": c, "amount": a} for i, c, a in items],
        "orderedDateTime": when,
    })


GENERAL_ITEMS = [("Bananas", 2, 2.00), ("Iphone Charger", 1, 25.00)]
DEMO_ORDERS = [
    order_json(12345, "store_1234", 27.00, "GENERAL", GENERAL_ITEMS),
    order_json(54321, "store_1234", 15.00, "RESTAURANT", [("Pizza", 2, 12.00), ("Coffee", 1, 3.00)]),
    order_json(12345, "store_4567", 27.00, "GENERAL", GENERAL_ITEMS),
    order_json(12345, "store_4567", 27.00, "RESTAURANT", GENERAL_ITEMS),
]


def test_orders_demo_counts_and_revenue(spark):
    raw = numbered(spark, "orders", [(None, v) for v in DEMO_ORDERS])
    out = orders.revenue_by_type_location(orders.valid_orders(orders.stage_orders(raw)))
    assert rows(out, "order_type", "location_id", "order_count", "revenue") == [
        ("GENERAL", "store_1234", 1, Decimal("27.00")),
        ("GENERAL", "store_4567", 1, Decimal("27.00")),
        ("RESTAURANT", "store_1234", 1, Decimal("15.00")),
        ("RESTAURANT", "store_4567", 1, Decimal("27.00")),
    ]


def test_orders_bulk_demo_repeats_every_order(spark):
    raw = numbered(spark, "orders", [(None, v) for _ in range(100) for v in DEMO_ORDERS])
    out = orders.revenue_by_type_location(orders.valid_orders(orders.stage_orders(raw)))
    assert rows(out, "order_type", "location_id", "order_count", "revenue") == [
        ("GENERAL", "store_1234", 100, Decimal("2700.00")),
        ("GENERAL", "store_4567", 100, Decimal("2700.00")),
        ("RESTAURANT", "store_1234", 100, Decimal("1500.00")),
        ("RESTAURANT", "store_4567", 100, Decimal("2700.00")),
    ]


def test_orders_application_publishes_branch_tables(spark, scratch):
    raw = numbered(spark, "orders", [(None, v) for v in DEMO_ORDERS])
    path = f"{scratch}/orders-demo-log"
    raw.write.parquet(path)
    published = orders.run_orders_application(spark, path, f"{scratch}/orders-demo-app")
    general = spark.read.parquet(published["general_orders_count"])
    assert rows(general, "location_id", "order_count") == [("store_1234", 1), ("store_4567", 1)]
    topics = spark.read.parquet(published["topics"])
    assert rows(topics.groupBy("topic").count(), "topic", "count") == [("general_orders", 2), ("restaurant_orders", 2)]
    value = json.loads(topics.filter(F.col("topic") == "restaurant_orders").orderBy("value").first()["value"])
    assert set(value) == {"locationId", "finalAmount"}


def greeting(message, when="2026-10-05T10:00:00.123456"):
    return json.dumps({"message": message, "timeStamp": when}, ensure_ascii=False)


def test_greetings_demo(spark):
    english = numbered(spark, "greetings", [
        ("k1", greeting("Hello, Good Morning!")), ("k2", greeting("Transient Error")),
        ("k3", greeting("Hello, Good Evening 3!")), ("k4", greeting("Hello, Good Night! 3"))])
    spanish = numbered(spark, "greetings_spanish", [
        ("s1", greeting("¡Hola buenos dias 3!")), ("s2", greeting("¡Hola buenas tardes 3!")),
        ("s3", greeting("¡Hola, buenas noches 3!"))])
    staged = greetings.stage_greetings(english.unionByName(spanish))
    out = greetings.uppercase(greetings.valid_greetings(staged))
    assert rows(out, "key", "message") == [
        ("k1", "HELLO, GOOD MORNING!"), ("k3", "HELLO, GOOD EVENING 3!"), ("k4", "HELLO, GOOD NIGHT! 3"),
        ("s1", "¡HOLA BUENOS DIAS 3!"), ("s2", "¡HOLA BUENAS TARDES 3!"), ("s3", "¡HOLA, BUENAS NOCHES 3!")]
    assert rows(greetings.failed_greetings(greetings.valid_greetings(staged)), "key") == [("k2",)]
    stamps = {r["time_stamp"].isoformat() for r in out.collect()}
    assert stamps == {"2026-10-05T10:00:00.123456"}


def test_words_table_demo(spark):
    raw = numbered(spark, "words", [("A", "Apple"), ("A", "Alligator"), ("A", "Ambulance5"),
                                    ("B", "Bus"), ("B", "Baby")])
    assert rows(word_table.snapshot(raw), "key", "value") == [("A", "Ambulance5"), ("B", "Baby")]
    assert rows(word_table.filtered(raw), "key", "value") == [("A", "Ambulance5"), ("B", "Baby")]


def test_joins_demo(spark):
    right = log(spark, "alphabets", [
        ("A", "A is the First letter in English Alphabets.", 0, 0, 0),
        ("B", "B is the Second letter in English Alphabets.", 0, 1, 0)])
    left = log(spark, "alphabets_abbreviation", [("A", "Apple", 0, 0, 1), ("B", "Bus", 0, 1, 1),
                                                 ("C", "Cat", 0, 2, 1)])
    pairs = [("A", "Apple", "A is the First letter in English Alphabets."),
             ("B", "Bus", "B is the Second letter in English Alphabets.")]
    assert rows(abbreviations.asof_pairs(left, right), "key", "abbreviation", "description") == pairs
    assert rows(abbreviations.global_lookup(left, right), "key", "abbreviation", "description") == pairs
    assert rows(abbreviations.current_pairs(left, right), "key", "abbreviation", "description") == pairs
    outer = rows(abbreviations.window_pairs(left, right), "key", "abbreviation", "description")
    assert outer == [("A", *pairs[0][1:]), ("B", *pairs[1][1:]), ("C", "Cat", None)]


def test_joins_demo_second_batch(spark):
    right = log(spark, "alphabets", [
        ("A", "A is the First letter in English Alphabets.", 0, 0, 0),
        ("B", "B is the Second letter in English Alphabets.", 0, 1, 0)])
    left = log(spark, "alphabets_abbreviation", [
        ("A", "Apple", 0, 0, 1), ("B", "Bus", 0, 1, 1), ("C", "Cat", 0, 2, 1),
        ("A", "Airplane", 0, 3, 2), ("B", "Baby.", 0, 4, 2)])
    assert len(abbreviations.asof_pairs(left, right).collect()) == 4
    assert rows(abbreviations.current_pairs(left, right), "key", "abbreviation") == [("A", "Airplane"),
                                                                                     ("B", "Baby.")]
    assert len(abbreviations.window_pairs(left, right).collect()) == 5


@pytest.mark.parametrize("budget,fails", [(2, False), (1, True)])
def test_greetings_error_budget(spark, budget, fails):
    # Deliberately broken payloads, made up for the test.
    raw = numbered(spark, "greetings", [("k1", greeting("Hi there")), ("k2", "{not json"), ("k3", "")])
    staged = greetings.stage_greetings(raw)
    outcome = greetings.error_budget(staged, budget).first()
    assert outcome["rejects"] == 2 and outcome["outcome"] == ("failed" if fails else "ok")
    if fails:
        with pytest.raises(greetings.ErrorBudgetExceeded):
            greetings.check_error_budget(staged, budget)
    else:
        assert greetings.check_error_budget(staged, budget) == 2
