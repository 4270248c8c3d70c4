"""The joins application: abbreviation facts paired with code descriptions.

Abbreviation records are facts (a code and the word it stands for);
alphabet records are versions of a description table keyed by the same
codes.  Four joins pair them:

* as-of (stream to table): the description the code had at the fact's time;
* global lookup: the final description table copied to every task;
* table to table: current abbreviation table with current description table,
  plus its change stream;
* time-bounded full outer join: records of either side at most five seconds
  apart, unmatched records padded with nulls.

Keys compare exactly (case and blanks matter).  Copies of records (same
partition and offset) count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.joins import asof_join, lookup_join, table_join, table_join_changes, window_outer_join
from keyflow.operators.scan import time_chunk
from keyflow.operators.tables import table_snapshot
from keyflow.sources.logs import keyed, read_log, table_path

ABBREVIATIONS_LOG = "abbreviation_records"
DESCRIPTIONS_LOG = "alphabet_records"
APP_NAME = "joins-app"
RECORD_ID = ["partition", "offset"]
TABLE_ORDER = ["offset", "partition"]
# Largest time distance between two joined records, inclusive.
JOIN_WINDOW_SECONDS = 5


def abbreviation_facts(abbreviations: DataFrame) -> DataFrame:
    """Distinct abbreviation records with a key and a value."""
    return keyed(abbreviations).dropDuplicates(RECORD_ID)


def asof_pairs(abbreviations: DataFrame, descriptions: DataFrame) -> DataFrame:
    """key, offset, timestamp, abbreviation, description: each fact with its code's description at that time."""
    facts = keyed(abbreviations)
    versions = descriptions.filter(F.col("key").isNotNull())
    out = asof_join(facts, versions)
    return out.select("key", "offset", "timestamp", F.col("value").alias("abbreviation"),
                      F.col("asof_value").alias("description"))


def global_lookup(abbreviations: DataFrame, descriptions: DataFrame) -> DataFrame:
    """key, offset, abbreviation, description: each fact enriched from the final description table."""
    table = table_snapshot(descriptions, order=TABLE_ORDER)
    table = table.select(F.col("key").alias("code"), F.col("value").alias("description"))
    facts = abbreviation_facts(abbreviations)
    out = lookup_join(facts, table, facts["key"], table_key="code")
    return out.select("key", "offset", F.col("value").alias("abbreviation"), "description")


def current_pairs(abbreviations: DataFrame, descriptions: DataFrame) -> DataFrame:
    """key, abbreviation, description for keys present in both current tables."""
    left = table_snapshot(abbreviations, order=TABLE_ORDER).withColumnRenamed("value", "abbreviation")
    right = table_snapshot(descriptions, order=TABLE_ORDER).withColumnRenamed("value", "description")
    return table_join(left, right, "key").select("key", "abbreviation", "description")


def pair_changes(abbreviations: DataFrame, descriptions: DataFrame) -> DataFrame:
    """side, offset, key, abbreviation, description: the joined row (or its deletion) after each record."""
    left = abbreviations.filter(F.col("key").isNotNull())
    right = descriptions.filter(F.col("key").isNotNull())
    out = table_join_changes(left, right, left_name="abbreviation", right_name="description")
    return out.select("side", "offset", "key", F.col("left_value").alias("abbreviation"),
                      F.col("right_value").alias("description"))


def window_pairs(abbreviations: DataFrame, descriptions: DataFrame,
                 window_seconds: float = JOIN_WINDOW_SECONDS) -> DataFrame:
    """Full outer join within ``window_seconds`` (inclusive); key is the left key, else the right key."""
    left = abbreviations.filter(F.col("value").isNotNull()).dropDuplicates(RECORD_ID)
    right = descriptions.filter(F.col("value").isNotNull()).dropDuplicates(RECORD_ID)
    cols = ["key", "value", "partition", "offset", "timestamp"]
    out = window_outer_join(left.select(*cols), right.select(*cols), window_seconds)
    return out.select(F.coalesce("l_key", "r_key").alias("key"),
                      F.col("l_offset").alias("left_offset"), F.col("r_offset").alias("right_offset"),
                      F.col("l_value").alias("abbreviation"), F.col("r_value").alias("description"),
                      F.col("l_timestamp").alias("left_timestamp"), F.col("r_timestamp").alias("right_timestamp"))


# The joins of the application by name.
JOINS = {"asof": asof_pairs, "lookup": global_lookup, "table": current_pairs, "window": window_pairs}


def joined_values(abbreviations: DataFrame, descriptions: DataFrame, join: str,
                  joiner: Callable[[Column, Column], Column]) -> DataFrame:
    """``key`` and ``joined``, what ``joiner`` makes of each pair of values, for one of ``JOINS``.

    In the window join either value can be null.
    """
    pairs = JOINS[join](abbreviations, descriptions)
    return pairs.select("key", joiner(F.col("abbreviation"), F.col("description")).alias("joined"))


def description_history(descriptions: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """key, offset, description, valid_from, valid_to: every description a code has had, and when it held.

    A code's next record ends a period, also if it is a tombstone; the
    current description has no ``valid_to``.  Records replaced at the same
    instant never held and are left out.

    A code's records are ordered in chunks of event time.  The last of a
    chunk finds its successor in a small table of each chunk's first time, so
    a code with very many records isn't ordered by one task.
    """
    records = descriptions.filter(F.col("key").isNotNull()).withColumn("_chunk", time_chunk("timestamp", chunk_seconds))
    starts = records.groupBy("key", "_chunk").agg(F.min("timestamp").alias("_start"))
    starts = starts.select("key", "_chunk", F.lead("_start").over(Window.partitionBy("key").orderBy("_chunk")).alias("_next"))
    following = F.lead("timestamp").over(Window.partitionBy("key", "_chunk").orderBy("timestamp", "offset", "partition"))
    periods = (records.repartition("key", "_chunk").dropDuplicates(["key", "_chunk", *RECORD_ID])
               .withColumn("_following", following).join(starts, ["key", "_chunk"])
               .withColumn("valid_to", F.coalesce("_following", "_next")))
    held = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("timestamp"))
    return periods.filter(F.col("value").isNotNull() & held).select(
        "key", "offset", F.col("value").alias("description"), F.col("timestamp").alias("valid_from"), "valid_to")


# ---------------------------------------------------------------------------
# Queries over a folder of landed logs (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_log(spark, table_path(data_dir, ABBREVIATIONS_LOG)),
            read_log(spark, table_path(data_dir, DESCRIPTIONS_LOG)))


def abbreviation_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each abbreviation fact with the description its code had at the fact's time (stream-to-table join)."""
    return asof_pairs(*_logs(spark, data_dir))


def abbreviation_global_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each abbreviation fact enriched from the final description table, replicated to every task when small."""
    return global_lookup(*_logs(spark, data_dir))


def abbreviation_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current abbreviation table joined with the current description table on the code."""
    return current_pairs(*_logs(spark, data_dir))


def abbreviation_table_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each record of either log, the code's joined pair or its deletion."""
    return pair_changes(*_logs(spark, data_dir))


def abbreviation_window_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joins application: the five-second full outer join of both logs."""
    spark.sparkContext.setJobGroup(APP_NAME, "joins application", interruptOnCancel=True)
    return window_pairs(*_logs(spark, data_dir))


def abbreviation_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every description a code has had, with the period in which it held."""
    return description_history(read_log(spark, table_path(data_dir, DESCRIPTIONS_LOG)))


def custom_value_joiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the four joins with a joiner that writes "abbreviation stands for description"."""
    def sentence(abbreviation: Column, description: Column) -> Column:
        return F.concat_ws(" stands for ", F.coalesce(abbreviation, F.lit("?")), F.coalesce(description, F.lit("?")))

    logs = _logs(spark, data_dir)
    joined = [joined_values(*logs, name, sentence).select(F.lit(name).alias("join"), "key", "joined") for name in JOINS]
    return joined[0].unionByName(joined[1]).unionByName(joined[2]).unionByName(joined[3])


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, over the landed tables as views under their names),
# used by the tests to check the Spark plans above.
# ---------------------------------------------------------------------------

_FACTS_SQL = """
SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM abbreviation_records
WHERE key IS NOT NULL AND value IS NOT NULL
"""
_VERSIONS_SQL = """
SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM alphabet_records WHERE key IS NOT NULL
"""

# Each fact with the description its code had at the fact's time.
ASOF_JOIN_SQL = f"""
WITH merged AS (
    SELECT key, value, "partition", "offset", "timestamp", 0 AS side FROM ({_VERSIONS_SQL}) v
    UNION ALL
    SELECT key, value, "partition", "offset", "timestamp", 1 AS side FROM ({_FACTS_SQL}) f
), scanned AS (
    SELECT *, max(CASE WHEN side = 0 THEN {{'t': "timestamp", 'o': "offset", 'p': "partition", 'v': value}} END)
              OVER (PARTITION BY key ORDER BY "timestamp", side, "offset", "partition"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
    FROM merged
)
SELECT key, "offset", "timestamp", value AS abbreviation, cur.v AS description
FROM scanned WHERE side = 1 AND cur.v IS NOT NULL
"""

_TABLE_SQL = """
SELECT key, value FROM (SELECT DISTINCT key, value, "partition", "offset" FROM {log} WHERE key IS NOT NULL) r
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1 AND value IS NOT NULL
"""

# Every description with the period in which it held.
DESCRIPTION_HISTORY_SQL = f"""
SELECT key, "offset", value AS description, "timestamp" AS valid_from, valid_to
FROM (SELECT *, lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", "offset", "partition") AS valid_to
      FROM ({_VERSIONS_SQL}) v) p
WHERE value IS NOT NULL AND (valid_to IS NULL OR valid_to > "timestamp")
"""

# Each fact enriched from the final description table.
GLOBAL_LOOKUP_SQL = f"""
SELECT f.key, f."offset", f.value AS abbreviation, d.value AS description
FROM ({_FACTS_SQL}) f JOIN ({_TABLE_SQL.format(log="alphabet_records")}) d ON f.key = d.key
"""

# Current abbreviation table joined with the current description table.
TABLE_JOIN_SQL = f"""
SELECT a.key, a.value AS abbreviation, d.value AS description
FROM ({_TABLE_SQL.format(log="abbreviation_records")}) a JOIN ({_TABLE_SQL.format(log="alphabet_records")}) d
ON a.key = d.key
"""

# The joined row (or its deletion) after each merged record of either table.
TABLE_JOIN_CHANGELOG_SQL = f"""
WITH merged AS (
    SELECT DISTINCT key, value, "partition", "offset", "timestamp", 0 AS rnk, 'description' AS side
    FROM alphabet_records WHERE key IS NOT NULL
    UNION ALL
    SELECT DISTINCT key, value, "partition", "offset", "timestamp", 1 AS rnk, 'abbreviation' AS side
    FROM abbreviation_records WHERE key IS NOT NULL
), scanned AS (
    SELECT *,
           max(CASE WHEN rnk = 1 THEN {{'o': "offset", 'p': "partition", 'v': value}} END) OVER w AS l,
           max(CASE WHEN rnk = 0 THEN {{'o': "offset", 'p': "partition", 'v': value}} END) OVER w AS r
    FROM merged
    WINDOW w AS (PARTITION BY key ORDER BY "timestamp", rnk, "offset", "partition"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT side, "offset", key,
       CASE WHEN l.v IS NOT NULL AND r.v IS NOT NULL THEN l.v END AS abbreviation,
       CASE WHEN l.v IS NOT NULL AND r.v IS NOT NULL THEN r.v END AS description
FROM scanned
"""

# Full outer join of both logs within five seconds, bounds inclusive.
WINDOW_OUTER_JOIN_SQL = """
WITH l AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM abbreviation_records
           WHERE value IS NOT NULL),
     r AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM alphabet_records
           WHERE value IS NOT NULL)
SELECT coalesce(l.key, r.key) AS key, l."offset" AS left_offset, r."offset" AS right_offset,
       l.value AS abbreviation, r.value AS description, l."timestamp" AS left_timestamp,
       r."timestamp" AS right_timestamp
FROM l FULL OUTER JOIN r
ON l.key = r.key AND abs(epoch_us(l."timestamp") - epoch_us(r."timestamp")) <= 5000000
"""
