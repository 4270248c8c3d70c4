"""Demand forecasts and the correction of published revenue; the other reports are compared with their SQL."""

from __future__ import annotations

import datetime
import json
import tempfile

from pyspark.sql import functions as F

from keyflow.functions.json import decode_orders
from keyflow.plans import lateness, order_reports, orders
from keyflow.schemas import ORDER_COLUMNS, RUNNING_MONEY
from keyflow.sources.logs import read_log, table_path

from helpers import log, numbered, rows
from tables import data_dir

MONDAY = datetime.datetime(2026, 10, 5)
# A made-up order.
ORDER = {"orderId": 1, "locationId": "s", "finalAmount": 2.5, "orderType": "GENERAL", "orderLineItems": [], "orderedDateTime": None}


def _placed(spark, counts: dict[tuple[str, int], int]):
    """Orders placed at noon: (store, days after the first Monday) -> how many."""
    placed = [(store, MONDAY + datetime.timedelta(day, hours=12), n) for (store, day), n in counts.items()]
    return (spark.createDataFrame(placed, "location_id string, timestamp timestamp, n int")
            .withColumn("_", F.explode(F.sequence(F.lit(1), "n"))).withColumn("final_amount", F.lit(1).cast("decimal(18,2)")))


def _forecast(spark, counts, **options):
    found = order_reports.demand_forecast(_placed(spark, counts), **options).collect()
    return {(r["location_id"], (r["forecast_date"] - MONDAY.date()).days): (r["expected_orders"], r["actual_orders"]) for r in found}


def test_forecast_learns_weekdays_from_the_history_alone(spark):
    weeks = {("a", day): 30 if day % 7 == 5 else 10 for day in range(70)} | {("b", 3): 7, ("new", 69): 5}
    found = _forecast(spark, weeks)
    assert set(found) == {(store, day) for store in "ab" for day in range(63, 70)}
    assert found["a", 68][0] > 1.7 * found["a", 67][0] and found["a", 68][1] == 30 and found["b", 68][1] == 0
    off = sum(abs(expected - actual) for (store, _), (expected, actual) in found.items() if store == "a")
    average = sum(abs(90 / 7 - actual) for (store, _), (_, actual) in found.items() if store == "a")
    assert off < average / 2
    changed = {key: n * 9 if key[1] in (64, 65) else n for key, n in weeks.items()}
    assert {k: v[0] for k, v in _forecast(spark, changed).items()} == {k: v[0] for k, v in found.items()}


def test_forecast_without_history_or_orders_is_empty(spark):
    assert _forecast(spark, {("a", 0): 3, ("a", 2): 1}) == {}
    assert order_reports.demand_forecast(_placed(spark, {("a", 0): 1}).limit(0)).collect() == []


def test_correction_adds_each_recovered_order_once(spark, scratch):
    texts = [ORDER, {**ORDER, "coupon": 1}, {**ORDER, "coupon": 1, "locationId": "new"}, {**ORDER, "coupon": 1, "locationId": None},
             {**ORDER, "orderType": "RESTAURANT"}, {**ORDER, "orderType": "OTHER"}]
    folder = tempfile.mkdtemp(prefix="correction-", dir=scratch)
    numbered(spark, "orders", [("k", json.dumps(t)) for t in texts]).write.parquet(f"{folder}/log.parquet")
    paths = orders.run_orders_application(spark, f"{folder}/log.parquet", f"{folder}/app")
    changed = rows(orders.correct_revenue(spark, f"{folder}/app").withColumns(
        {c: F.col(c).cast("double") for c in ("revenue_before", "revenue_after")}),
        "order_type", "location_id", "order_count_before", "revenue_before", "order_count_after", "revenue_after")
    assert changed == [("GENERAL", "new", 0, 0.0, 1, 2.5), ("GENERAL", "s", 1, 2.5, 2, 5.0)]
    assert orders.correct_revenue(spark, f"{folder}/app").count() == 0
    assert rows(spark.read.parquet(paths["general_orders_count"]), "location_id", "order_count") == [("new", 1), ("s", 2)]
    assert rows(spark.read.parquet(paths["restaurant_orders_count"]), "location_id", "order_count") == [("s", 1)]


def test_corrected_tables_equal_an_ingest_that_ignores_unknown_fields(spark, scratch):
    source = table_path(data_dir("sf0.01"), orders.ORDERS_LOG)
    folder = tempfile.mkdtemp(prefix="correction-", dir=scratch)
    paths = orders.run_orders_application(spark, source, folder)
    assert orders.correct_revenue(spark, folder).count() > 0
    lenient = decode_orders(read_log(spark, source), known_fields_only=False).filter("reject_reason is null")
    want = orders.revenue_by_type_location(lenient.select(*ORDER_COLUMNS).dropDuplicates(orders.ORDER_ID_COLS))
    columns = ["order_type", "location_id", "order_count", "revenue"]
    got = spark.read.parquet(paths["general_orders_revenue"], paths["restaurant_orders_revenue"])
    assert got.schema["revenue"].dataType == RUNNING_MONEY and rows(got, *columns) == rows(want, *columns)


def test_lateness_does_not_depend_on_how_offsets_are_cut(spark):
    times = [0, 5, 3, 9, 1, 9, 12, 2]
    records = log(spark, "t", [(None, None, 0, i, s) for i, s in enumerate(times)] + [("k", "v", 1, 0, 4), ("k", "v", 1, 0, 4)])
    for width in (1, 3, 1 << 16):
        delays = lateness.record_delays({"log": records}, width)
        assert sorted(r["delay"] // 1_000_000 for r in delays.collect()) == [0, 0, 0, 0, 0, 0, 2, 8, 10]
        for share, wait in (("0.6", 0), ("0.7", 2), ("0.99", 10)):
            row = lateness.lateness(delays, share).first()
            assert tuple(row) == ("log", "t", 9, 3, wait * 1_000_000, 10_000_000)
