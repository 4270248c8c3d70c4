"""How late records arrive in a log, to choose how long continuous jobs wait for them.

Offsets give the order of arrival.  A record's delay is how far its time lies
before the newest time that had arrived in its partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.scan import offset_chunk, prefix_scan
from keyflow.plans.abbreviations import ABBREVIATIONS_LOG, DESCRIPTIONS_LOG
from keyflow.plans.orders import ORDERS_LOG
from keyflow.sources.logs import merge_logs, read_log, table_path

# Delays this close (in microseconds) are ranked by one task.
DELAY_CHUNK = 1_000_000

LOGS = [ORDERS_LOG, "greeting_records", "spanish_greeting_records", "word_updates", "word_events",
        DESCRIPTIONS_LOG, ABBREVIATIONS_LOG, "alphabet_arrivals"]


def record_delays(logs: dict[str, DataFrame], chunk_offsets: int = 1 << 16) -> DataFrame:
    """``log``, ``topic`` and ``delay`` in microseconds of every record; copies count once.

    The newest time so far is scanned in ranges of offsets, so a large
    partition is not left to one task.
    """
    records = merge_logs(*[log.select(F.lit(name).alias("log"), "topic", "partition", "offset",
                                      F.unix_micros("timestamp").alias("micros")) for name, log in logs.items()])
    scanned = prefix_scan(records, ["log", "topic", "partition"], ["offset"], offset_chunk("offset", chunk_offsets),
                          maxes={"newest": F.col("micros")}, dedup=["offset"])
    return scanned.select("log", "topic", (F.col("newest") - F.col("micros")).alias("delay"))


def lateness(delays: DataFrame, share: str | float = "0.99") -> DataFrame:
    """For each log and topic the number of records, of late ones, and the greatest delay.

    ``share_delay`` is the smallest delay that at least ``share`` of the
    records don't exceed.  It is exact: delays are counted, and the counts
    added up in order of delay.
    """
    keys = ["log", "topic"]
    counted = delays.groupBy(*keys, "delay").agg(F.count("*").alias("n"))
    ranked = prefix_scan(counted, keys, ["delay"], F.floor(F.col("delay") / DELAY_CHUNK), sums={"covered": F.col("n")})
    totals = ranked.groupBy(*keys).agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("delay") > 0, F.col("n"))), F.lit(0)).alias("late_records"),
        F.max("delay").alias("max_delay"))
    enough = F.col("covered") >= F.col("records") * F.lit(Decimal(str(share)))
    return ranked.select(*keys, "delay", "covered").join(totals, keys).groupBy(*keys, "records", "late_records", "max_delay").agg(
        F.min(F.when(enough, F.col("delay"))).alias("share_delay")).select(
        *keys, "records", "late_records", "share_delay", "max_delay")


def log_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lateness of every landed log, by topic."""
    return lateness(record_delays({name: read_log(spark, table_path(data_dir, name)) for name in LOGS}))


# The same report in SQL (DuckDB, over the landed tables as views under their names), used by the tests.
LATENESS_SQL = f"""
WITH records AS ({" UNION ALL ".join(
    f'''SELECT DISTINCT '{name}' AS log, topic, "partition", "offset", epoch_us("timestamp") AS micros FROM {name}'''
    for name in LOGS)}
), delays AS (
    SELECT log, topic, max(micros) OVER (PARTITION BY log, topic, "partition" ORDER BY "offset") - micros AS delay FROM records
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY log, topic ORDER BY delay) AS place, count(*) OVER (PARTITION BY log, topic) AS n
    FROM delays
)
SELECT log, topic, count(*) AS records, count(*) FILTER (WHERE delay > 0) AS late_records,
       min(delay) FILTER (WHERE place * 100 >= n * 99) AS share_delay, max(delay) AS max_delay
FROM ranked GROUP BY log, topic
"""
