"""The words table application: the current word per key, kept while it is longer than two characters.

The words log is an update log of a keyed table: a key's current value is
the value of its last record in (offset, partition) order, and a null value
deletes the key.  The filter applies to the current value only, and its
change stream turns a failing update into a deletion.  Snapshots are a
maximum per key, so copies of records change nothing and a hot key is
combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import longer_than
from keyflow.operators.tables import coalesce_changes, filtered_changes, table_filter, table_snapshot
from keyflow.session import run_folder
from keyflow.sources.logs import read_log, table_path
from keyflow.sources.sinks import print_lines, print_to_console

WORD_UPDATES_LOG = "word_updates"
APP_NAME = "words-table-app"
STORE_NAME = "words-store"
# Label printed in front of each change line of the words table.
PRINT_LABEL = "words-ktable"
WORD_ORDER = ["offset", "partition"]
WORD_ID = ["partition", "offset"]
MIN_LENGTH = 2


def snapshot(log: DataFrame) -> DataFrame:
    """key, value: the current word of every key that has one."""
    return table_snapshot(log, order=WORD_ORDER)


def filtered(log: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """key, value: keys whose current word has more than ``min_length`` code points."""
    return table_filter(snapshot(log), longer_than("value", min_length))


def changes_with_copies(log: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The filtered change of every keyed record, copies of records still present."""
    records = log.filter(F.col("key").isNotNull()).select("key", "partition", "offset", "value", "timestamp")
    return filtered_changes(records, longer_than("value", min_length))


def changelog(log: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """key, partition, offset, value (null: the key left the filtered table), one row per distinct keyed record."""
    return changes_with_copies(log, min_length).dropDuplicates(WORD_ID)


def print_changelog(changes: DataFrame, label: str = PRINT_LABEL) -> DataFrame:
    """partition, offset, line: ``[label]: key, value`` with null written as ``null``."""
    return changes.select("partition", "offset", print_lines(changes, label).alias("line"))


def coalesced(changes: DataFrame, interval_seconds: int = 5) -> DataFrame:
    """key, interval_start, value: each key's last change per epoch-aligned interval."""
    return coalesce_changes(changes, ["key"], "timestamp", WORD_ORDER, interval_seconds, ["value"])


def run_word_table_application(spark: SparkSession, log_path: str, out_dir: str,
                               min_length: int = MIN_LENGTH) -> dict[str, str]:
    """Publish the ``words-store`` table (current words) and the filtered table's change stream."""
    spark.sparkContext.setJobGroup(APP_NAME, "words table application", interruptOnCancel=True)
    log = read_log(spark, log_path)
    paths = {STORE_NAME: f"{out_dir}/{STORE_NAME}", "changes": f"{out_dir}/{STORE_NAME}-changes"}
    snapshot(log).write.mode("overwrite").parquet(paths[STORE_NAME])
    changelog(log, min_length).write.mode("overwrite").parquet(paths["changes"])
    return paths


# ---------------------------------------------------------------------------
# Queries over a folder of landed logs (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, WORD_UPDATES_LOG))


def word_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words log read as a table: the current word per key."""
    return snapshot(_log(spark, data_dir))


def word_table_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the words table application; the filtered table is read from its published store."""
    paths = run_word_table_application(spark, table_path(data_dir, WORD_UPDATES_LOG), run_folder(spark, APP_NAME))
    return table_filter(spark.read.parquet(paths[STORE_NAME]), longer_than("value", MIN_LENGTH))


def word_table_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each keyed update: the key's new filtered value, or null when it left the table."""
    return changelog(_log(spark, data_dir)).drop("timestamp")


def word_changelog_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filtered words change stream rendered as labelled console lines.

    Every line is printed on the console of the task that has it, and is in
    the returned DataFrame.
    """
    lines = print_changelog(changelog(_log(spark, data_dir)))
    print_to_console(lines.select("line"))
    return lines


def word_table_coalesced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered words changes reduced to each key's last change per five-second interval.

    The last change is a maximum, which copies of a record cannot change, so
    no de-duplication shuffle is needed.
    """
    return coalesced(changes_with_copies(_log(spark, data_dir)))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, over the landed tables as views under their names),
# used by the tests to check the Spark plans above.
# ---------------------------------------------------------------------------

# Distinct keyed word updates.
WORD_UPDATES_SQL = """
SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM word_updates WHERE key IS NOT NULL
"""

SNAPSHOT_SQL = f"""
SELECT key, value FROM ({WORD_UPDATES_SQL}) u
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1 AND value IS NOT NULL
"""

FILTERED_SQL = f"SELECT key, value FROM ({SNAPSHOT_SQL}) s WHERE length(value) > 2"

CHANGELOG_SQL = f"""
SELECT key, "partition", "offset", CASE WHEN length(value) > 2 THEN value END AS value FROM ({WORD_UPDATES_SQL}) u
"""

# The last change of each key.
LAST_CHANGES_SQL = f"""
SELECT key, "partition", "offset", value FROM ({CHANGELOG_SQL}) c
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
"""

CHANGELOG_PRINT_SQL = f"""
SELECT "partition", "offset", '[words-ktable]: ' || key || ', ' || coalesce(value, 'null') AS line
FROM ({CHANGELOG_SQL}) c
"""

COALESCED_SQL = f"""
SELECT key, make_timestamp(CAST(floor(epoch_us("timestamp") / 5000000) * 5000000 AS BIGINT)) AS interval_start,
       max({{'o': "offset", 'p': "partition", 'v': value}}).v AS value
FROM (SELECT key, "partition", "offset", "timestamp", CASE WHEN length(value) > 2 THEN value END AS value
      FROM ({WORD_UPDATES_SQL}) u) c
GROUP BY ALL
"""
