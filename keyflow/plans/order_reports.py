"""Reports over the valid orders: daily sales by store, demand to come, and items ordered together.

Each takes the typed orders that ``keyflow.plans.orders.valid_orders`` gives.
Orders are first reduced to small tables (by store and day, by set of items),
which combines a busy store before the shuffle; everything after works on those.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.aggregates import count_and_sum
from keyflow.plans.orders import ORDERS_LOG, VALID_ORDERS_SQL, stage_orders, valid_orders
from keyflow.schemas import RUNNING_MONEY
from keyflow.session import materialize
from keyflow.sources.logs import read_log, table_path

DAY_MICROS = 86_400_000_000


def utc_date(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Orders and revenue of each store on each date that has any; orders without a store are skipped."""
    dated = orders.filter(F.col("location_id").isNotNull()).withColumn("order_date", utc_date("timestamp"))
    return count_and_sum(dated, ["location_id", "order_date"], "final_amount", "order_count", "revenue")


def store_trend(orders: DataFrame, days: int = 7) -> DataFrame:
    """``daily_sales`` with the store's revenue of the last ``days`` calendar dates and of as many before those.

    Dates without orders add 0.  The columns are named for the number of days.
    """
    by_date = Window.partitionBy("location_id").orderBy(F.unix_date("order_date"))

    def revenue(first: int, last: int) -> Column:
        return F.coalesce(F.sum("revenue").over(by_date.rangeBetween(first, last)), F.lit(0)).cast(RUNNING_MONEY)

    return daily_sales(orders).select(
        "*", revenue(1 - days, 0).alias(f"revenue_{days}_days"),
        revenue(1 - 2 * days, -days).alias(f"revenue_{days}_days_before"))


def demand_forecast(orders: DataFrame, days: int = 7, half_life_days: float = 28, weeks_of_doubt: float = 4) -> DataFrame:
    """Expected orders of each store for the last ``days`` dates, from the dates before them alone, beside the actual ones.

    A store's level is its daily average, in which a date counts half as much
    as one ``half_life_days`` later.  It is multiplied by how busy the weekday
    is over all stores.  That factor is drawn towards 1 as if ``weeks_of_doubt``
    further weeks had shown no difference between weekdays, so a short history
    forecasts little more than the level.

    Stores without an order before the forecast are left out.
    """
    daily = materialize(daily_sales(orders).drop("revenue"))
    start, latest = daily.agg(F.min("order_date"), F.max("order_date")).first()
    if latest is None:  # no orders: any dates will do, as there are no stores
        start = latest = datetime.date(1970, 1, 1)
    end = latest - datetime.timedelta(days)
    history = [start + datetime.timedelta(n) for n in range((end - start).days + 1)]
    past = daily.filter(F.col("order_date") <= F.lit(end))

    by_weekday = {row["weekday"]: row["n"] for row in
                  past.groupBy(F.weekday("order_date").alias("weekday")).agg(F.sum("order_count").alias("n")).collect()}
    average = sum(by_weekday.values()) / max(len(history), 1)
    busy = []
    for weekday in range(7):
        seen = sum(date.weekday() == weekday for date in history)
        orders_seen = by_weekday.get(weekday, 0) / average if average else seen
        busy.append((orders_seen + weeks_of_doubt) / (seen + weeks_of_doubt))

    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(end), "order_date") / F.lit(float(half_life_days)))
    weights = sum(0.5 ** ((end - date).days / half_life_days) for date in history)
    levels = past.groupBy("location_id").agg((F.sum(F.col("order_count") * weight) / F.lit(weights or 1.0)).alias("level"))
    ahead = F.explode(F.array(*[F.lit(end + datetime.timedelta(n + 1)) for n in range(days)]))
    factor = F.array(*[F.lit(float(b)) for b in busy])[F.weekday("forecast_date")]
    actual = daily.select("location_id", F.col("order_date").alias("forecast_date"), "order_count")
    return (levels.withColumn("forecast_date", ahead).join(actual, ["location_id", "forecast_date"], "left")
            .select("location_id", "forecast_date", (F.col("level") * factor).alias("expected_orders"),
                    F.coalesce("order_count", F.lit(0)).cast("long").alias("actual_orders")))


def item_affinity(orders: DataFrame) -> DataFrame:
    """Pairs of items ordered together, by order type, with their ``lift``: above 1 is more often than by chance.

    An item counts once in an order, and orders without items are left out.
    Orders with the same items are counted first, so the pairs of a common
    choice are formed once.  ``item_a`` comes before ``item_b`` by code point.
    """
    items = F.array_sort(F.array_distinct(F.filter(F.col("order_line_items.item"), lambda item: item.isNotNull())))
    baskets = materialize(orders.select("order_type", items.alias("items")).filter(F.size("items") > 0)
                          .groupBy("order_type", "items").agg(F.count("*").alias("n")))
    first = baskets.select("order_type", "items", "n", F.posexplode("items").alias("place", "item_a"))
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = (first.select("order_type", "n", "item_a", F.explode(later).alias("item_b"))
             .groupBy("order_type", "item_a", "item_b").agg(F.sum("n").alias("orders_together")))
    alone = first.groupBy("order_type", F.col("item_a").alias("item")).agg(F.sum("n").alias("orders"))
    totals = baskets.groupBy("order_type").agg(F.sum("n").alias("orders_with_items"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select("order_type", F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")),
                           ["order_type", f"item_{side}"])
    lift = (F.col("orders_together").cast("double") * F.col("orders_with_items")
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.join(totals, "order_type").select(
        "order_type", "item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# ---------------------------------------------------------------------------
# Queries over a folder of landed logs (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_orders(stage_orders(read_log(spark, table_path(data_dir, ORDERS_LOG))))


def orders_store_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's orders and revenue by date, with the last seven days against the seven before."""
    return store_trend(_orders(spark, data_dir))


def orders_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's expected orders for the last seven dates of the log, beside the actual ones."""
    return demand_forecast(_orders(spark, data_dir))


def orders_item_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ordered together, with how much more often than by chance."""
    return item_affinity(_orders(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, over the landed tables as views under their names),
# used by the tests to check the Spark plans above.
# ---------------------------------------------------------------------------

# Orders and revenue by store and date, with the revenue of two spans of seven calendar dates.
STORE_TREND_SQL = f"""
WITH daily AS (
    SELECT location_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS order_date, count(*) AS order_count,
           sum(final_amount) AS revenue
    FROM ({VALID_ORDERS_SQL}) v WHERE location_id IS NOT NULL GROUP BY ALL
)
SELECT d.location_id, d.order_date, d.order_count, d.revenue,
       coalesce(sum(e.revenue) FILTER (WHERE e.order_date > d.order_date - 7), 0) AS revenue_7_days,
       coalesce(sum(e.revenue) FILTER (WHERE e.order_date <= d.order_date - 7), 0) AS revenue_7_days_before
FROM daily d JOIN daily e ON d.location_id = e.location_id AND e.order_date BETWEEN d.order_date - 13 AND d.order_date
GROUP BY ALL
"""

# Pairs of items found in one order, from every order's distinct items.
ITEM_AFFINITY_SQL = f"""
WITH lines AS (
    SELECT DISTINCT order_type, "partition", "offset", line.item AS item
    FROM (SELECT order_type, "partition", "offset", unnest(order_line_items) AS line FROM ({VALID_ORDERS_SQL}) v) l
    WHERE line.item IS NOT NULL
), alone AS (SELECT order_type, item, count(*) AS n FROM lines GROUP BY ALL),
totals AS (SELECT order_type, count(DISTINCT ("partition", "offset")) AS n FROM lines GROUP BY ALL),
pairs AS (
    SELECT a.order_type, a.item AS item_a, b.item AS item_b, count(*) AS n
    FROM lines a JOIN lines b ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.item < b.item
    GROUP BY ALL
)
SELECT p.order_type, p.item_a, p.item_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(p.n AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN alone a ON a.order_type = p.order_type AND a.item = p.item_a
JOIN alone b ON b.order_type = p.order_type AND b.item = p.item_b JOIN totals t ON t.order_type = p.order_type
"""
