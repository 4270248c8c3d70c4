"""Strict JSON decoding and encoding of log payloads, entirely in Spark SQL.

Decoding parses each payload once into a VARIANT and reads every field from
it, so the checks run inside whole-stage code generation with no Python in
the path; only line-item arrays whose merged schema is unusual are
inspected element by element, in a separate interpreted projection.  A record is accepted only when its payload is one JSON
object with known fields of the right kinds; every other record keeps its
raw text and gets a short reason (``reject_reason``), so decoders split a
log into typed rows and a quarantine without losing anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Zoneless ISO-8601 local date-time: date, 'T', hour and minute, optional
# seconds and fraction of up to nine digits.  A zone suffix does not match.
ISO_LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"

# How zoneless timestamps are written back out: microseconds, no zone.
ISO_LOCAL_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# JSON writer options for exported records: null fields are written as null.
EXPORT_OPTIONS = {"timestampNTZFormat": ISO_LOCAL_MICROS, "ignoreNullFields": "false"}

# Field names of the Greetings record.
GREETING_KEYS = ["message", "timeStamp"]

# Field names of the Order record and of its line items, and the order types.
ORDER_KEYS = ["orderId", "locationId", "finalAmount", "orderType", "orderLineItems", "orderedDateTime"]
LINE_ITEM_KEYS = ["item", "count", "amount"]
ORDER_TYPES = ["GENERAL", "RESTAURANT"]


def _field(v: Column, name: str) -> Column:
    """The field as a VARIANT; SQL null when the field is absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def _kind(v: Column, name: str) -> Column:
    """JSON kind of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (JSON null), OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(_field(v, name))


def _present(v: Column, name: str) -> Column:
    """True when the field exists and is not JSON null."""
    f = _field(v, name)
    return f.isNotNull() & ~F.is_variant_null(f)


def _is_scalar(kind: Column) -> Column:
    return ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))


def _is_number(kind: Column) -> Column:
    """A JSON number, or text that may hold one; not a boolean, which would be read as 1 or 0."""
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "STRING") | kind.startswith("DECIMAL")


def _unknown(keys: Column, allowed: list[str]) -> Column:
    """The keys not in ``allowed`` (``array_except`` keeps this inside generated code)."""
    return F.array_except(keys, F.array(*[F.lit(k) for k in allowed]))


# Follows each payload while it is parsed; made anew in each process, so that no payload can contain it.
_MARKER = uuid.uuid4().hex


def _parse_object(df: DataFrame, value: str) -> DataFrame:
    """Adds ``_v`` (the parsed payload), ``_whole``, ``_extra`` and ``_keys``.

    The payload is parsed inside a JSON array, before a closing marker.  Only
    if the marker is the second element was the payload one whole JSON value
    (``_whole``): text after the value makes the parse fail or hides the
    marker, and a second value moves it (``_extra``).  ``_keys`` are the
    top-level field names, null unless the payload is an object.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(f',"{_MARKER}"]')))
    parsed = df.withColumn("_w", wrapped)
    parsed = parsed.withColumns({"_v": F.variant_get("_w", "$[0]", "variant"),
                                 "_whole": F.try_variant_get("_w", "$[1]", "string").eqNullSafe(F.lit(_MARKER)),
                                 "_extra": F.variant_get("_w", "$[2]", "variant").isNotNull()})
    return parsed.withColumn("_keys", F.map_keys(F.try_variant_get("_v", "$", "map<string,variant>"))).drop("_w")


# Characters that count as blanks around a payload.
BLANKS = " \t\n\r\f\u000b"


def _envelope_reason(value: Column, v: Column, keys: Column, allowed: list[str] | None) -> Column:
    """Reasons shared by all payloads, in the order they are checked; ``allowed`` None allows every field."""
    reason = (F.when(value.isNull(), F.lit("null value"))
            .when(F.length(F.rtrim(value, F.lit(BLANKS))) == 0, F.lit("empty text"))
            .when(v.isNull() | ~(F.col("_whole") | F.col("_extra")), F.lit(
                "not valid JSON (unparseable, truncated, text after the value or repeated field)"))
            .when(F.col("_extra"), F.lit("more than one JSON value"))
            .when(F.is_variant_null(v), F.lit("JSON null instead of an object"))
            .when(keys.isNull(), F.lit("not a JSON object")))
    if allowed is None:
        return reason
    unknown = _unknown(keys, allowed)
    return reason.when(F.size(unknown) > 0, F.concat(F.lit("unknown field: "), F.array_join(unknown, ", ")))


def _local_date_time(v: Column, name: str) -> tuple[Column, Column]:
    """(parsed zoneless timestamp or null, True when the field is present but not zoneless ISO text)."""
    text = F.try_variant_get(v, f"$.{name}", "string")
    ok_text = (_kind(v, name) == "STRING") & text.rlike(ISO_LOCAL_DATE_TIME)
    parsed = F.when(ok_text, text.try_cast("timestamp_ntz"))
    bad = _present(v, name) & (~ok_text | parsed.isNull())
    return parsed, bad


def decode_greetings(log: DataFrame, value: str = "value") -> DataFrame:
    """Decode Greetings payloads ``{"message": text, "timeStamp": zoneless ISO text}``.

    Adds ``message``, ``time_stamp`` and ``reject_reason`` (null for accepted
    records) to the input columns.  ``message`` must be a JSON string;
    ``timeStamp`` may be absent or null, which gives a null ``time_stamp``.
    """
    df = _parse_object(log, value)
    v, keys = F.col("_v"), F.col("_keys")
    msg_kind = _kind(v, "message")
    time_stamp, bad_time = _local_date_time(v, "timeStamp")
    df = df.withColumns({
        "message": F.when(msg_kind == "STRING", F.try_variant_get(v, "$.message", "string")),
        "time_stamp": time_stamp,
        "_msg_kind": msg_kind,
        "_bad_time": bad_time,
    })
    reason = (_envelope_reason(F.col(value), v, keys, GREETING_KEYS)
              .when(F.col("_msg_kind").isNull() | (F.col("_msg_kind") == "VOID"), F.lit("message is missing or null"))
              .when(F.col("_msg_kind") != "STRING", F.lit("message is not a string"))
              .when(F.col("_bad_time"), F.lit("timeStamp is not zoneless ISO date-time text")))
    return df.withColumn("reject_reason", reason).drop("_v", "_whole", "_extra", "_keys", "_msg_kind", "_bad_time")


# Merged schema of a line-item array whose elements are all objects (or nulls) with only known
# fields of scalar kinds; anything else is checked element by element.
_SIMPLE_ITEMS = (r"^ARRAY<(VOID|OBJECT<((amount: (BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)"
                 r"|count: (BIGINT|VOID)|item: (STRING|VOID))(, |>))+)>$")

# Text that may hold a count or an amount too large for its type (or a field name in escapes): its items are checked
# one by one, so that what is wrong with one doesn't depend on the others.
_LARGE_NUMBER = r'"count"\s*:\s*-?[0-9]{10}|"amount"\s*:\s*-?([0-9]{15}|[0-9.]+[eE])|\\u'


def _item_problem(items: Column, money: str, known_fields_only: bool) -> Column:
    """Why a line-item array is invalid, element by element, or null when it is fine."""
    keys = F.transform(items, lambda e: F.map_keys(F.try_variant_get(e, "$", "map<string,variant>")))
    not_object = F.exists(F.arrays_zip(items.alias("e"), keys.alias("k")),
                          lambda z: ~F.is_variant_null(z["e"]) & z["k"].isNull())
    unknown = F.exists(keys, lambda k: F.size(_unknown(k, LINE_ITEM_KEYS)) > 0)
    bad_value = F.exists(items, lambda e: (
        (_present(e, "count") & (~_kind(e, "count").isin("BIGINT", "STRING")
                                   | F.try_variant_get(e, "$.count", "int").isNull()))
        | (_present(e, "amount") & (~_is_number(_kind(e, "amount")) | F.try_variant_get(e, "$.amount", money).isNull()))
        | (_present(e, "item") & ~_is_scalar(_kind(e, "item")))))
    return (F.when(not_object, F.lit("line item is not a JSON object"))
            .when(unknown & F.lit(known_fields_only), F.lit("unknown line item field"))
            .when(bad_value, F.lit("line item field of the wrong kind")))


def decode_orders(log: DataFrame, value: str = "value", scale: int = 2, known_fields_only: bool = True) -> DataFrame:
    """Decode Order payloads, strictly.

    Adds ``order_id``, ``location_id``, ``final_amount``, ``order_type``,
    ``order_line_items``, ``ordered_date_time`` and ``reject_reason`` to the
    input columns.  Accepted: one JSON object with only the Order fields (and
    only item, count, amount inside line items); ``orderType`` exactly
    GENERAL or RESTAURANT; a non-null ``finalAmount``; ``orderedDateTime``
    absent, null or zoneless ISO text (seconds optional).  A quoted integer
    ``orderId`` is read as that integer.  Amounts are rounded half-up to
    ``scale`` decimals; line items keep their order.  Without
    ``known_fields_only`` other fields are ignored, also in line items.

    Line items are checked through the merged schema of the array, one
    string test that stays in generated code; only arrays whose schema is
    not plainly valid are inspected element by element.
    """
    money = f"decimal(18,{scale})"
    item_type = f"array<struct<item:string,count:int,amount:{money}>>"
    df = _parse_object(log, value)
    v, keys = F.col("_v"), F.col("_keys")
    ordered, bad_time = _local_date_time(v, "orderedDateTime")
    items = _field(v, "orderLineItems")
    id_kind, id_text = _kind(v, "orderId"), F.try_variant_get(v, "$.orderId", "string")
    order_id = F.when((id_kind == "BIGINT") | ((id_kind == "STRING") & id_text.rlike(r"^\s*[+-]?[0-9]+\s*$")),
                      F.try_variant_get(v, "$.orderId", "int"))
    df = df.withColumns({
        "order_id": order_id,
        "location_id": F.try_variant_get(v, "$.locationId", "string"),
        "final_amount": F.when(_is_number(_kind(v, "finalAmount")), F.try_variant_get(v, "$.finalAmount", money)),
        "order_type": F.try_variant_get(v, "$.orderType", "string"),
        "order_line_items": F.try_variant_get(v, "$.orderLineItems", item_type),
        "ordered_date_time": ordered,
        "_items": F.try_variant_get(v, "$.orderLineItems", "array<variant>"),
        "_items_simple": F.schema_of_variant(items).rlike(_SIMPLE_ITEMS)
                         & ~F.col(value).rlike(_LARGE_NUMBER),
        "_type_kind": _kind(v, "orderType"),
        "_bad_id": _present(v, "orderId") & order_id.isNull(),
        "_bad_location": _present(v, "locationId") & ~_is_scalar(_kind(v, "locationId")),
        "_amount_present": _present(v, "finalAmount"),
        "_bad_items": _present(v, "orderLineItems")
                      & F.try_variant_get(v, "$.orderLineItems", "array<variant>").isNull(),
        "_bad_time": bad_time,
    })
    df = df.withColumn("_item_problem", F.when(F.col("_items").isNull() | F.col("_items_simple"), F.lit(None))
                       .otherwise(_item_problem(F.col("_items"), money, known_fields_only)))
    order_type = F.col("order_type")
    problem = F.col("_item_problem")
    reason = (_envelope_reason(F.col(value), v, keys, ORDER_KEYS if known_fields_only else None)
              .when(problem.isNotNull(), problem)
              .when((F.col("_type_kind") != "STRING") | order_type.isNull() | ~order_type.isin(*ORDER_TYPES),
                    F.lit("orderType is not GENERAL or RESTAURANT"))
              .when(F.col("final_amount").isNull() & ~F.col("_amount_present"), F.lit("finalAmount is missing or null"))
              .when(F.col("final_amount").isNull(), F.lit("finalAmount is not a decimal number"))
              .when(F.col("_bad_time"), F.lit("orderedDateTime is not zoneless ISO date-time text"))
              .when(F.col("_bad_id"), F.lit("orderId is not an integer"))
              .when(F.col("_bad_location"), F.lit("locationId is not a scalar"))
              .when(F.col("_bad_items"), F.lit("orderLineItems is not an array")))
    return (df.withColumn("reject_reason", reason)
            .drop("_v", "_whole", "_extra", "_keys", "_items", "_items_simple", "_type_kind", "_bad_id", "_bad_location",
                  "_amount_present", "_bad_items", "_bad_time", "_item_problem"))


def accepted(decoded: DataFrame) -> DataFrame:
    """Rows the decoder accepted, without the reason column."""
    return decoded.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Rows the decoder rejected, with their reason."""
    return decoded.filter(F.col("reject_reason").isNotNull())


def order_json(df: DataFrame | None = None) -> Column:
    """Order record as JSON text, from the decoded order columns.

    Null fields are written as JSON null, amounts keep their scale and
    ``orderedDateTime`` is zoneless ISO text with microseconds.
    """
    items = F.transform(F.col("order_line_items"), lambda x: F.when(x.isNotNull(), F.struct(
        x["item"].alias("item"), x["count"].alias("count"), x["amount"].alias("amount"))))
    return F.to_json(F.struct(
        F.col("order_id").alias("orderId"),
        F.col("location_id").alias("locationId"),
        F.col("final_amount").alias("finalAmount"),
        F.col("order_type").alias("orderType"),
        items.alias("orderLineItems"),
        F.col("ordered_date_time").alias("orderedDateTime"),
    ), EXPORT_OPTIONS)


def greeting_json(message: Column | str = "message", time_stamp: Column | str = "time_stamp") -> Column:
    """Greetings record as JSON text: exactly ``message`` and ``timeStamp``."""
    message = F.col(message) if isinstance(message, str) else message
    time_stamp = F.col(time_stamp) if isinstance(time_stamp, str) else time_stamp
    return F.to_json(F.struct(message.alias("message"), time_stamp.alias("timeStamp")), EXPORT_OPTIONS)


def revenue_json(location_id: Column | str = "location_id", final_amount: Column | str = "final_amount") -> Column:
    """Revenue record as JSON text: exactly ``locationId`` and ``finalAmount``."""
    location_id = F.col(location_id) if isinstance(location_id, str) else location_id
    final_amount = F.col(final_amount) if isinstance(final_amount, str) else final_amount
    return F.to_json(F.struct(location_id.alias("locationId"), final_amount.alias("finalAmount")), EXPORT_OPTIONS)
