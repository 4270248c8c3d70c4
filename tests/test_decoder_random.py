"""The strict order and greetings decoders agree with plain-Python validators on randomly damaged payloads.

Every payload here is made up for the test: a valid order is damaged in the
ways real logs are (missing or null fields, extra fields, quoted numbers,
wrong order types, zoned or shortened timestamps, extra decimals, odd line
items, truncation, wrapping in an array, trailing text), then decoded by
Spark and by ``expected`` below, which states the acceptance rules directly.
"""

from __future__ import annotations

import datetime
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from keyflow.functions.json import decode_greetings, decode_orders

from helpers import numbered

ALLOWED = {"orderId", "locationId", "finalAmount", "orderType", "orderLineItems", "orderedDateTime"}
ITEM_KEYS = {"item", "count", "amount"}
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$")
CENT = Decimal("0.01")


def money(v):
    if isinstance(v, bool) or v is None:
        raise ValueError
    return Decimal(str(v)).quantize(CENT, rounding=ROUND_HALF_UP)


def local_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        raise ValueError
    date, clock = text.split("T")
    parts = clock.split(":")
    seconds, fraction = (parts[2].split(".") + [""])[:2] if len(parts) == 3 else ("0", "")
    micros = int((fraction + "000000")[:6]) if fraction else 0
    y, m, d = (int(x) for x in date.split("-"))
    return datetime.datetime(y, m, d, int(parts[0]), int(parts[1]), int(seconds), micros)


def expected(text):
    """The typed order, or None when the payload must be rejected."""
    if text is None or not text.strip():
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not set(obj) <= ALLOWED:
        return None
    if obj.get("orderType") not in ("GENERAL", "RESTAURANT"):
        return None
    try:
        amount = money(obj.get("finalAmount"))
        when = None if obj.get("orderedDateTime") is None else local_time(obj["orderedDateTime"])
        oid = obj.get("orderId")
        order_id = None if oid is None else int(oid) if isinstance(oid, int) or re.fullmatch(r"-?\d+", str(oid)) \
            else int("x")
        items = obj.get("orderLineItems")
        typed_items = None
        if items is not None:
            if not isinstance(items, list):
                return None
            typed_items = []
            for it in items:
                if it is None:
                    typed_items.append(None)
                    continue
                if not isinstance(it, dict) or not set(it) <= ITEM_KEYS:
                    return None
                count = it.get("count")
                if count is not None and (isinstance(count, bool) or not isinstance(count, int)):
                    return None
                typed_items.append((it.get("item"), count, None if it.get("amount") is None else money(it["amount"])))
    except (ValueError, ArithmeticError):
        return None
    loc = obj.get("locationId")
    return (order_id, None if loc is None else str(loc), amount, obj["orderType"], typed_items, when)


def damaged_orders(seed: int, n: int) -> list[str | None]:
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        order = {"orderId": 10_000 + i, "locationId": f"store_{rnd.randint(1, 9):06d}",
                 "finalAmount": round(rnd.uniform(1, 500), 2), "orderType": rnd.choice(["GENERAL", "RESTAURANT"]),
                 "orderLineItems": [{"item": "Tea", "count": 2, "amount": 3.5}, {"item": "Cake", "count": 1, "amount": 4}],
                 "orderedDateTime": "2026-10-05T10:11:12.123456"}
        damage = rnd.randrange(22)
        if damage == 1:
            del order[rnd.choice(sorted(ALLOWED))]
        elif damage == 2:
            order[rnd.choice(sorted(ALLOWED))] = None
        elif damage == 3:
            order["coupon"] = "SAVE"
        elif damage == 4:
            order["orderId"] = str(order["orderId"])
        elif damage == 5:
            order["orderType"] = rnd.choice(["general", "Restaurant", "OTHER", "", 7])
        elif damage == 6:
            order["orderedDateTime"] = rnd.choice(["2026-10-05T10:11", "2026-10-05T10:11:12Z", "2026-10-05 10:11:12",
                                                   "2026-10-05", "2026-10-05T10:11:12.5", "2026-13-05T10:11:12", 5])
        elif damage == 7:
            order["finalAmount"] = rnd.choice([1.005, 2.675, 161.959, "27.00", "abc", 12])
        elif damage == 8:
            order["orderLineItems"] = rnd.choice([[], None, [None], [{"item": "X", "count": 1, "amount": 1, "size": 2}],
                                                  [{"item": "X", "count": "many", "amount": 1}], ["text"], {"item": "X"},
                                                  [{"item": "X", "count": 1, "amount": 1.005}]])
        elif damage == 9:
            order["locationId"] = rnd.choice([12345, "", " store_1 "])
        text = json.dumps(order)
        if damage == 10:
            text = text[: rnd.randrange(1, len(text) - 1)]
        elif damage == 11:
            text = "[" + text + "]"
        elif damage == 12:
            text = text + rnd.choice(["  ", "\n", " \t\r\n", " x", "}"])
        elif damage == 13:
            text = rnd.choice(["", "   ", "null", "Hello there", "42", '"text"', None])
        out.append(text)
    return out


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_decoder_agrees_with_plain_rules(spark, seed):
    payloads = damaged_orders(seed=seed, n=400)
    decoded = decode_orders(numbered(spark, "orders", [(None, p) for p in payloads])).orderBy("offset").collect()
    mismatches = []
    for payload, row in zip(payloads, decoded):
        want = expected(payload)
        if row["reject_reason"] is not None:
            got = None
        else:
            items = None if row["order_line_items"] is None else [
                None if it is None else (it["item"], it["count"], it["amount"]) for it in row["order_line_items"]]
            got = (row["order_id"], row["location_id"], row["final_amount"], row["order_type"], items,
                   row["ordered_date_time"])
        if got != want:
            mismatches.append((payload, want, got, row["reject_reason"]))
    assert not mismatches, mismatches[:5]


def expected_greeting(text):
    """(message, time_stamp) of an accepted Greetings payload, or None when it must be rejected."""
    if text is None or not text.strip():
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not set(obj) <= {"message", "timeStamp"}:
        return None
    if not isinstance(obj.get("message"), str):
        return None
    try:
        when = None if obj.get("timeStamp") is None else local_time(obj["timeStamp"])
    except ValueError:
        return None
    return obj["message"], when


def damaged_greetings(seed: int, n: int) -> list[str | None]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        greeting = {"message": rnd.choice(["Hello there", "¡Hola!", "straße", "😀 hi", "", "Transient Error"]),
                    "timeStamp": "2026-10-05T10:11:12.5"}
        damage = rnd.randrange(12)
        if damage == 1:
            del greeting[rnd.choice(["message", "timeStamp"])]
        elif damage == 2:
            greeting[rnd.choice(["message", "timeStamp"])] = None
        elif damage == 3:
            greeting["lang"] = "en"
        elif damage == 4:
            greeting["message"] = rnd.choice([5, ["a"], {"a": 1}, True])
        elif damage == 5:
            greeting["timeStamp"] = rnd.choice(["2026-10-05T10:11:12Z", "2026-10-05T10:11", "10:11", 7])
        text = json.dumps(greeting, ensure_ascii=rnd.random() < 0.5)
        if damage == 6:
            text = text[: rnd.randrange(1, len(text) - 1)]
        elif damage == 7:
            text = rnd.choice(["", "null", "Hello there", "[1]", None, text + "}", text + " \n"])
        out.append(text)
    return out


@pytest.mark.parametrize("seed", [21, 22])
def test_greeting_decoder_agrees_with_plain_rules(spark, seed):
    payloads = damaged_greetings(seed=seed, n=300)
    decoded = decode_greetings(numbered(spark, "greetings", [("k", p) for p in payloads])).orderBy("offset").collect()
    mismatches = []
    for payload, row in zip(payloads, decoded):
        got = None if row["reject_reason"] is not None else (row["message"], row["time_stamp"])
        if got != expected_greeting(payload):
            mismatches.append((payload, expected_greeting(payload), got, row["reject_reason"]))
    assert not mismatches, mismatches[:5]
