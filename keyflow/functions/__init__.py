"""Column-level helpers: strict JSON decoding and encoding, Unicode text."""

from keyflow.functions.json import (
    accepted, decode_greetings, decode_orders, greeting_json, order_json, rejected, revenue_json,
)
from keyflow.functions.text import code_points, longer_than

__all__ = [
    "accepted", "code_points", "decode_greetings", "decode_orders", "greeting_json", "longer_than",
    "order_json", "rejected", "revenue_json",
]
