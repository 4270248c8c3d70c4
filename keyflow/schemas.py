"""Record schemas: the log envelope and the typed payloads carried in it."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType, TimestampType,
)

# One row per log record, named after the columns of Spark's Kafka source.
ENVELOPE = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# Columns that identify a record; copies of a redelivered record agree on them.
RECORD_ID = ["topic", "partition", "offset"]

MONEY = DecimalType(18, 2)
RUNNING_MONEY = DecimalType(28, 2)

LINE_ITEM = StructType([
    StructField("item", StringType()),
    StructField("count", IntegerType()),
    StructField("amount", MONEY),
])

# Typed order rows as the decoder returns them (after the envelope columns).
ORDER_FIELDS = StructType([
    StructField("order_id", IntegerType()),
    StructField("location_id", StringType()),
    StructField("final_amount", MONEY),
    StructField("order_type", StringType()),
    StructField("order_line_items", ArrayType(LINE_ITEM)),
    StructField("ordered_date_time", TimestampNTZType()),
])

GREETING_FIELDS = StructType([
    StructField("message", StringType()),
    StructField("time_stamp", TimestampNTZType()),
])

# Column order of a decoded order row.
ORDER_COLUMNS = ["partition", "offset", "timestamp", "key", "order_id", "location_id",
                 "final_amount", "order_type", "order_line_items", "ordered_date_time"]

# Column order of a decoded greeting row.
GREETING_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "message", "time_stamp"]
