"""The orders application: decode the orders log, route by order type, count and total revenue per store.

Stages, each a plain function from DataFrames to DataFrames:

* ``stage_orders`` decodes every record once and keeps one row per record
  (copies share partition and offset) with a ``status`` of valid or
  rejected; ``run_orders_application`` writes it as a table partitioned by
  status, so later stages read typed columns only and the quarantine sits
  beside the typed rows.
* ``routed_orders`` sends each valid order to the GENERAL or RESTAURANT branch.
* ``revenue_by_type_location`` counts orders and sums ``final_amount`` (never
  recomputed from line items) per (order_type, location_id) in one grouping.
* ``running_revenue`` is the change stream of that table: after each order,
  its group's totals so far.

Shuffles: de-duplication is one hash shuffle on (partition, offset), which
spreads evenly however hot a store is; the per-store aggregates combine
map-side before their (small) shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json import decode_orders, order_json, revenue_json
from keyflow.operators.aggregates import count_and_sum
from keyflow.operators.scan import prefix_scan, time_chunk
from keyflow.operators.tables import coalesce_changes, latest_values
from keyflow.operators.transforms import branch
from keyflow.schemas import ORDER_COLUMNS, RUNNING_MONEY
from keyflow.session import materialize, run_folder
from keyflow.sources.logs import read_log, spread_for_decode, table_path
from keyflow.sources.sinks import append_to_log, to_envelope

ORDERS_LOG = "order_records"
APP_NAME = "orders-app"

# Branch names and the topics their Revenue records are published to.
BRANCH_TOPICS = {"GENERAL": "general_orders", "RESTAURANT": "restaurant_orders"}

# Record identity within the orders topic.
ORDER_ID_COLS = ["partition", "offset"]

# Width of the event-time chunks that split a hot store in running totals.
RUNNING_CHUNK_SECONDS = 3600


# ---------------------------------------------------------------------------
# DataFrame stages
# ---------------------------------------------------------------------------

def classify_orders(log: DataFrame) -> DataFrame:
    """Decode every record: typed order fields, ``status`` and, for rejects, raw ``value`` and ``reason``."""
    decoded = decode_orders(log)
    ok = F.col("reject_reason").isNull()
    return decoded.select(
        *ORDER_COLUMNS,
        F.when(~ok, F.col("value")).alias("value"),
        F.col("reject_reason").alias("reason"),
        F.when(ok, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )


def decoded_orders(log: DataFrame) -> DataFrame:
    """Every record classified, copies still present (for steps that drop copies themselves or ignore them).

    The decoded records are observed as ``orders-decoded`` (records and
    rejects seen by each action).  Observing also keeps a later filter on
    ``status`` above the decoding, so each payload is parsed once instead of
    once for the filter and again for the columns.
    """
    classified = classify_orders(spread_for_decode(log, ORDER_ID_COLS))
    return classified.observe("orders-decoded", F.count(F.lit(1)).alias("records"),
                              F.count_if(F.col("status") == "rejected").alias("rejects"))


def stage_orders(log: DataFrame) -> DataFrame:
    """One row per distinct record (copies share partition and offset), classified by ``classify_orders``."""
    return decoded_orders(log).dropDuplicates(ORDER_ID_COLS)


def valid_orders(staged: DataFrame) -> DataFrame:
    """Typed rows of the accepted orders."""
    return staged.filter(F.col("status") == "valid").select(*ORDER_COLUMNS)


def order_rejects(staged: DataFrame) -> DataFrame:
    """Quarantined records: partition, offset, raw value and reason."""
    return staged.filter(F.col("status") == "rejected").select("partition", "offset", "value", "reason")


def routed_orders(orders: DataFrame) -> DataFrame:
    """Label each valid order with its branch, GENERAL or RESTAURANT (first match wins)."""
    return branch(orders, [(name, F.col("order_type") == name) for name in BRANCH_TOPICS], name="branch")


def revenue_by_type_location(orders: DataFrame) -> DataFrame:
    """Orders and exact revenue per (order_type, location_id); orders without a location are skipped."""
    located = routed_orders(orders).filter(F.col("location_id").isNotNull())
    out = count_and_sum(located, ["branch", "location_id"], "final_amount", "order_count", "revenue")
    return out.withColumnRenamed("branch", "order_type")


def revenue_by_location(orders: DataFrame) -> DataFrame:
    """Orders and exact revenue per location_id across both order types."""
    located = orders.filter(F.col("location_id").isNotNull())
    return count_and_sum(located, ["location_id"], "final_amount", "order_count", "revenue")


def revenue_records(orders: DataFrame) -> DataFrame:
    """Each valid order as a Revenue record bound for its branch's topic (source key kept)."""
    routed = routed_orders(orders)
    topic = F.create_map(*[x for kv in BRANCH_TOPICS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])[F.col("branch")]
    return routed.select("partition", "offset", topic.alias("target_topic"), "key", "location_id", "final_amount")


def running_revenue(orders: DataFrame, chunk_seconds: int = RUNNING_CHUNK_SECONDS,
                    keep_chunk: bool = False) -> DataFrame:
    """After each valid order, its (order_type, location_id) group's order count and revenue so far.

    Orders are taken in (timestamp, partition, offset) order.  ``orders`` may
    still hold copies; they are dropped inside the scan's own shuffle.  With
    ``keep_chunk`` the rows keep the event-time chunk they were scanned in.
    """
    located = orders.filter(F.col("location_id").isNotNull()).select(
        "partition", "offset", "timestamp", "order_type", "location_id", "final_amount")
    scanned = prefix_scan(
        located, ["order_type", "location_id"], ["timestamp", "partition", "offset"],
        time_chunk("timestamp", chunk_seconds),
        sums={"running_order_count": F.lit(1).cast("long"), "running_order_revenue": F.col("final_amount")},
        dedup=ORDER_ID_COLS, keep_chunk=keep_chunk)
    return scanned.select("partition", "offset", "timestamp", "order_type", "location_id",
                          F.col("running_order_count").cast("long"),
                          F.col("running_order_revenue").cast(RUNNING_MONEY),
                          *(["_chunk"] if keep_chunk else []))


def coalesced_revenue(running: DataFrame, interval_seconds: int = 5,
                      chunk_seconds: int = RUNNING_CHUNK_SECONDS) -> DataFrame:
    """Running revenue emitted at most once per epoch-aligned interval: the group's last value in it.

    When ``running`` keeps its scan chunk and the chunk width is a multiple
    of the interval, every interval lies inside one chunk, so grouping by the
    chunk as well gives the same groups and reuses the scan's partitioning
    instead of shuffling the running rows again.
    """
    keys = ["order_type", "location_id"]
    if "_chunk" in running.columns and chunk_seconds % interval_seconds == 0:
        keys.append("_chunk")
    out = coalesce_changes(running, keys, "timestamp", ["timestamp", "partition", "offset"], interval_seconds,
                           ["running_order_count", "running_order_revenue"])
    return out.drop("_chunk")


def latest_by_order_id(orders: DataFrame) -> DataFrame:
    """Current version of each order id: its valid record with the greatest (timestamp, partition, offset)."""
    keep = ["partition", "offset", "timestamp", "location_id", "final_amount", "order_type",
            "order_line_items", "ordered_date_time"]
    with_id = orders.filter(F.col("order_id").isNotNull())
    latest = latest_values(with_id.withColumn("_one", F.lit(1)), keys=["order_id"],
                           order=["timestamp", "partition", "offset"], value="_one", keep=keep)
    return latest.select("order_id", *keep)


def item_sales(orders: DataFrame) -> DataFrame:
    """Lines, units and sales of each item per order type.

    An item's ``amount`` is already the total of its line.  Null line items
    and those without an item are skipped; a null count or amount adds 0.
    """
    lines = orders.select("order_type", F.inline("order_line_items")).filter(F.col("item").isNotNull())
    return lines.groupBy("order_type", "item").agg(
        F.count("*").alias("line_count"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(RUNNING_MONEY).alias("sales"))


def order_json_records(orders: DataFrame) -> DataFrame:
    """Each valid order written back as Order JSON: partition, offset, key and value."""
    return orders.select("partition", "offset", "key", order_json().alias("value"))


# ---------------------------------------------------------------------------
# The application: one entry point that publishes every table
# ---------------------------------------------------------------------------

def ingest_orders(spark: SparkSession, log_path: str, out_dir: str) -> str:
    """Decode the log once into ``out_dir/orders_decoded``, partitioned by status (valid / rejected)."""
    path = f"{out_dir}/orders_decoded"
    stage_orders(read_log(spark, log_path)).write.mode("overwrite").partitionBy("status").parquet(path)
    return path


def read_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    """The decoded-orders table written by ``ingest_orders``."""
    return spark.read.parquet(staged_path)


def replay_quarantine(spark: SparkSession, staged_path: str) -> DataFrame:
    """Accept the quarantined orders whose only fault is a field that the schema doesn't know; returns them.

    They are added to the typed orders of the table at ``staged_path``.
    Replaying again adds nothing, as ``open_rejects`` leaves out what has been
    recovered; the others stay in quarantine with their reason.
    """
    waiting = open_rejects(read_staged(spark, staged_path)).select("partition", "offset", "timestamp", "key", "value")
    decoded = decode_orders(waiting, known_fields_only=False)
    recovered = materialize(decoded.filter(F.col("reject_reason").isNull()).select(*ORDER_COLUMNS))
    (recovered.withColumns({"value": F.lit(None).cast("string"), "reason": F.lit(None).cast("string"),
                            "status": F.lit("valid")})
     .write.mode("append").partitionBy("status").parquet(staged_path))
    return recovered


def open_rejects(staged: DataFrame) -> DataFrame:
    """Quarantined records that no replay has recovered."""
    accepted = staged.filter(F.col("status") == "valid").select(*ORDER_ID_COLS)
    return staged.filter(F.col("status") == "rejected").join(accepted, ORDER_ID_COLS, "left_anti")


def publish_totals(totals: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the count and revenue tables of each branch, replacing earlier ones; returns their paths."""
    published = {}
    for branch_name, topic in BRANCH_TOPICS.items():
        mine = totals.filter(F.col("order_type") == branch_name)
        for kind, columns in (("count", ["order_count"]), ("revenue", ["order_count", "revenue"])):
            published[f"{topic}_{kind}"] = f"{out_dir}/{topic}_{kind}"
            mine.select("order_type", "location_id", *columns).write.mode("overwrite").parquet(published[f"{topic}_{kind}"])
    return published


def correct_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Replay the quarantine of an orders application and correct the tables it published in ``out_dir``.

    Returns the groups that gained orders, with their values before and after
    (before: 0 for a new group).  The tables are computed anew from the typed
    orders, which hold each recovered order once.  So a repeated correction
    changes nothing, and one that stopped half-way is made good by the next.
    """
    staged_path = f"{out_dir}/orders_decoded"
    replay_quarantine(spark, staged_path)
    keys = ["order_type", "location_id"]
    tables = [f"{out_dir}/{topic}_revenue" for topic in BRANCH_TOPICS.values()]
    before = materialize(_read_tables(spark, tables).select(
        *keys, F.col("order_count").alias("order_count_before"), F.col("revenue").alias("revenue_before")))
    after = materialize(revenue_by_type_location(valid_orders(read_staged(spark, staged_path))))
    publish_totals(after, out_dir)
    compared = after.join(before, keys, "left").select(
        *keys, F.coalesce("order_count_before", F.lit(0)).cast("long").alias("order_count_before"),
        F.coalesce("revenue_before", F.lit(0)).cast(RUNNING_MONEY).alias("revenue_before"),
        F.col("order_count").alias("order_count_after"), F.col("revenue").alias("revenue_after"))
    return compared.filter("order_count_after > order_count_before")


def run_orders_application(spark: SparkSession, log_path: str, out_dir: str) -> dict[str, str]:
    """Run the orders application and return the paths of what it published.

    Publishes the typed orders and the quarantine (``orders_decoded``), the
    per-branch count tables ``general_orders_count`` and
    ``restaurant_orders_count``, the revenue tables ``general_orders_revenue``
    and ``restaurant_orders_revenue``, and the Revenue records of every valid
    order to the ``general_orders`` and ``restaurant_orders`` topics of the
    ``topics`` log folder.
    """
    spark.sparkContext.setJobGroup(APP_NAME, "orders application", interruptOnCancel=True)
    staged_path = ingest_orders(spark, log_path, out_dir)
    orders = valid_orders(read_staged(spark, staged_path))
    published = {"orders_decoded": staged_path, **publish_totals(materialize(revenue_by_type_location(orders)), out_dir)}
    revenue = revenue_records(orders)
    published["topics"] = f"{out_dir}/topics"
    append_to_log(to_envelope(revenue, F.col("key"), revenue_json(), F.col("target_topic")), published["topics"])
    return published


def _read_tables(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.parquet(*paths)


# ---------------------------------------------------------------------------
# Queries over a folder of landed logs (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _orders_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, ORDERS_LOG))


def orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid orders, written to the decoded-orders table and read back."""
    out = run_folder(spark, "orders-ingest")
    staged = ingest_orders(spark, table_path(data_dir, ORDERS_LOG), out)
    return valid_orders(read_staged(spark, staged))


def orders_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record strict decoding rejects, with raw text and reason."""
    return order_rejects(stage_orders(_orders_log(spark, data_dir)))


def orders_count_by_type_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders application; return its published per-branch count tables."""
    out = run_folder(spark, APP_NAME)
    paths = run_orders_application(spark, table_path(data_dir, ORDERS_LOG), out)
    return _read_tables(spark, [paths["general_orders_count"], paths["restaurant_orders_count"]])


def orders_revenue_by_type_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders application; return its published per-branch revenue tables."""
    out = run_folder(spark, APP_NAME)
    paths = run_orders_application(spark, table_path(data_dir, ORDERS_LOG), out)
    return _read_tables(spark, [paths["general_orders_revenue"], paths["restaurant_orders_revenue"]])


def orders_revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per store location across both order types."""
    return revenue_by_location(valid_orders(stage_orders(_orders_log(spark, data_dir))))


def orders_revenue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid order as a Revenue record to its branch topic; return what was routed."""
    orders = valid_orders(stage_orders(_orders_log(spark, data_dir)))
    out = run_folder(spark, "orders-revenue-export")
    revenue = materialize(revenue_records(orders))
    append_to_log(to_envelope(revenue, F.col("key"), revenue_json(), F.col("target_topic")), f"{out}/topics")
    return revenue


def orders_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change stream of the revenue table, one row per valid located order (copies dropped inside the scan)."""
    orders = valid_orders(decoded_orders(_orders_log(spark, data_dir)))
    return running_revenue(orders).drop("timestamp")


def orders_coalesced_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue per group, last value per five-second interval."""
    orders = valid_orders(decoded_orders(_orders_log(spark, data_dir)))
    return coalesced_revenue(running_revenue(orders, keep_chunk=True))


def orders_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and sales of each item per order type."""
    return item_sales(valid_orders(stage_orders(_orders_log(spark, data_dir))))


def orders_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log, then recover the orders rejected only for unknown fields; return those."""
    staged = ingest_orders(spark, table_path(data_dir, ORDERS_LOG), run_folder(spark, "orders-replay"))
    return replay_quarantine(spark, staged)


def orders_revenue_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders application, then correct its tables by a replay of the quarantine; return what changed."""
    out = run_folder(spark, APP_NAME)
    run_orders_application(spark, table_path(data_dir, ORDERS_LOG), out)
    return correct_revenue(spark, out)


def orders_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid orders back out as Order JSON records in a log folder; return them."""
    orders = valid_orders(stage_orders(_orders_log(spark, data_dir)))
    records = materialize(order_json_records(orders))
    out = run_folder(spark, "orders-json-export")
    append_to_log(to_envelope(records, F.col("key"), F.col("value"), "orders_export", F.col("partition")), out)
    return records


def orders_upsert_by_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each order id after merging the whole log (a maximum, so copies change nothing)."""
    return latest_by_order_id(valid_orders(decoded_orders(_orders_log(spark, data_dir))))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, over the landed tables as views under their names),
# used by the tests to check the Spark plans above.
# ---------------------------------------------------------------------------

# The distinct orders records that strict decoding accepts, with typed fields.
VALID_ORDERS_SQL = r"""
WITH raw AS (
    SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM order_records
), parsed AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM raw WHERE value IS NOT NULL
), typed AS (
    SELECT "partition", "offset", "timestamp", key, j,
           json_keys(j) AS keys,
           TRY_CAST(j->>'$.orderId' AS INTEGER) AS order_id,
           json_type(j, '$.orderId') AS id_kind,
           j->>'$.locationId' AS location_id,
           TRY_CAST(j->>'$.finalAmount' AS DECIMAL(18,2)) AS final_amount,
           j->>'$.orderType' AS order_type,
           json_type(j, '$.orderType') AS type_kind,
           j->>'$.orderedDateTime' AS time_text,
           json_type(j, '$.orderedDateTime') AS time_kind,
           json_type(j, '$.orderLineItems') AS items_kind,
           CAST(json_extract(j, '$.orderLineItems[*]') AS JSON[]) AS items
    FROM parsed WHERE j IS NOT NULL
)
SELECT "partition", "offset", "timestamp", key, order_id, location_id, final_amount, order_type,
       CASE WHEN items_kind = 'ARRAY' THEN list_transform(items, lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN
            {'item': x->>'$.item', 'count': TRY_CAST(x->>'$.count' AS INTEGER),
             'amount': TRY_CAST(x->>'$.amount' AS DECIMAL(18,2))} END) END AS order_line_items,
       CASE WHEN time_kind = 'VARCHAR' THEN TRY_CAST(time_text AS TIMESTAMP) END AS ordered_date_time
FROM typed
WHERE list_has_all(['orderId', 'locationId', 'finalAmount', 'orderType', 'orderLineItems', 'orderedDateTime'], keys)
  AND type_kind = 'VARCHAR' AND order_type IN ('GENERAL', 'RESTAURANT')
  AND final_amount IS NOT NULL
  AND (time_kind IS NULL OR time_kind = 'NULL'
       OR (time_kind = 'VARCHAR'
           AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?')
           AND TRY_CAST(time_text AS TIMESTAMP) IS NOT NULL))
  AND (id_kind IS NULL OR id_kind = 'NULL' OR order_id IS NOT NULL)
  AND (items_kind IS NULL OR items_kind IN ('NULL', 'ARRAY'))
  AND coalesce(list_bool_and(list_transform(items, lambda x: json_type(x) = 'NULL' OR (json_type(x) = 'OBJECT'
      AND list_has_all(['item', 'count', 'amount'], json_keys(x))))), true)
"""

ORDERS_INGEST_SQL = VALID_ORDERS_SQL

ORDERS_BY_TYPE_SQL = f"""
SELECT CASE order_type WHEN 'GENERAL' THEN 'general_orders' ELSE 'restaurant_orders' END AS target_table, *
FROM ({VALID_ORDERS_SQL})
"""

# Orders and exact revenue per (order type, store); orders without a store are skipped.
REVENUE_BY_TYPE_LOCATION_SQL = f"""
SELECT order_type, location_id, count(*) AS order_count, CAST(sum(final_amount) AS DECIMAL(28,2)) AS revenue
FROM ({VALID_ORDERS_SQL}) v WHERE location_id IS NOT NULL GROUP BY order_type, location_id
"""

# Orders per (order type, store).
COUNT_BY_TYPE_LOCATION_SQL = f"""
SELECT order_type, location_id, count(*) AS order_count
FROM ({VALID_ORDERS_SQL}) v WHERE location_id IS NOT NULL GROUP BY order_type, location_id
"""

# Orders and exact revenue per store across both order types.
REVENUE_BY_LOCATION_SQL = f"""
SELECT location_id, count(*) AS order_count, CAST(sum(final_amount) AS DECIMAL(28,2)) AS revenue
FROM ({VALID_ORDERS_SQL}) v WHERE location_id IS NOT NULL GROUP BY location_id
"""

# Each valid order routed to its branch topic as a Revenue record.
REVENUE_EXPORT_SQL = f"""
SELECT "partition", "offset",
       CASE order_type WHEN 'GENERAL' THEN 'general_orders' ELSE 'restaurant_orders' END AS target_topic,
       key, location_id, final_amount
FROM ({VALID_ORDERS_SQL}) v
"""

# Lines, units and sales of each item per order type.
ITEM_SALES_SQL = f"""
SELECT order_type, line.item AS item, count(*) AS line_count, CAST(coalesce(sum(line.count), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(line.amount), 0) AS DECIMAL(28,2)) AS sales
FROM (SELECT order_type, unnest(order_line_items) AS line FROM ({VALID_ORDERS_SQL}) v) l
WHERE line.item IS NOT NULL GROUP BY order_type, line.item
"""

# Running count and revenue per (order type, store) after each order.
RUNNING_REVENUE_SQL = f"""
SELECT "partition", "offset", order_type, location_id,
       count(*) OVER w AS running_order_count,
       CAST(sum(final_amount) OVER w AS DECIMAL(28,2)) AS running_order_revenue
FROM ({VALID_ORDERS_SQL}) v WHERE location_id IS NOT NULL
WINDOW w AS (PARTITION BY order_type, location_id ORDER BY "timestamp", "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# The running values of each group's last order in every five-second interval.
COALESCED_REVENUE_SQL = f"""
WITH r AS (
    SELECT "timestamp", "partition", "offset", order_type, location_id,
           count(*) OVER w AS running_order_count,
           CAST(sum(final_amount) OVER w AS DECIMAL(28,2)) AS running_order_revenue
    FROM ({VALID_ORDERS_SQL}) v WHERE location_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_type, location_id ORDER BY "timestamp", "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), b AS (
    SELECT *, make_timestamp(CAST(floor(epoch_us("timestamp") / 5000000) * 5000000 AS BIGINT)) AS interval_start
    FROM r
)
SELECT order_type, location_id, interval_start,
       arg_max(running_order_count, ("timestamp", "partition", "offset")) AS running_order_count,
       arg_max(running_order_revenue, ("timestamp", "partition", "offset")) AS running_order_revenue
FROM b GROUP BY order_type, location_id, interval_start
"""

# The latest valid version of each order id.
UPSERT_BY_ORDER_ID_SQL = f"""
SELECT order_id, "partition", "offset", "timestamp", location_id, final_amount, order_type,
       order_line_items, ordered_date_time
FROM ({VALID_ORDERS_SQL}) v WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""
