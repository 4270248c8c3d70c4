"""The greetings application: merge two greeting logs, drop failures and keyless records, upper-case, publish.

Records of both logs (English and Spanish) are merged into one stream (UNION
ALL), decoded strictly and de-duplicated on (topic, partition, offset).
Undecodable records count against an error budget: past the budget the job
fails before it publishes anything.  A message of exactly ``Transient
Error`` marks a failing record, which the application drops; so are records
without a key.  Kept messages are upper-cased with the full Unicode mapping
and published as Greetings JSON with the same key.

Everything here is narrow except the de-duplication shuffle (on record
identity, evenly spread) and the character count (combined map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json import decode_greetings, greeting_json
from keyflow.functions.text import code_points, full_upper_sql, longer_than
from keyflow.operators.transforms import (
    failures, flat_map_records, flat_map_values, guarded_map, map_records, peek,
)
from keyflow.schemas import GREETING_COLUMNS, RECORD_ID
from keyflow.session import materialize, run_folder
from keyflow.sources.logs import merge_logs, read_log, spread_for_decode, table_path
from keyflow.sources.sinks import append_to_log, bulk_publish, to_envelope

GREETING_LOGS = ["greeting_records", "spanish_greeting_records"]
APP_NAME = "greetings-app"
OUTPUT_TOPIC = "greetings_uppercase"

# The message that marks a failing record; compared exactly (case and blanks matter).
FAILURE_MESSAGE = "Transient Error"

# Undecodable records tolerated before the job fails.
DEFAULT_MAX_REJECTS = 2


class ErrorBudgetExceeded(RuntimeError):
    """Raised when more records are undecodable than the error budget allows."""


# ---------------------------------------------------------------------------
# DataFrame stages
# ---------------------------------------------------------------------------

def is_failure(message: Column | None = None) -> Column:
    """True for the failure marker message."""
    message = F.col("message") if message is None else message
    return message == F.lit(FAILURE_MESSAGE)


def classify_greetings(log: DataFrame) -> DataFrame:
    """Decode every record: Greetings columns, ``status`` and, for rejects, raw value and reason."""
    decoded = decode_greetings(log)
    ok = F.col("reject_reason").isNull()
    return decoded.select(
        *GREETING_COLUMNS,
        F.when(~ok, F.col("value")).alias("value"),
        F.col("reject_reason").alias("reason"),
        F.when(ok, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )


def stage_greetings(log: DataFrame) -> DataFrame:
    """One row per distinct record (copies share topic, partition and offset), classified."""
    return classify_greetings(spread_for_decode(log, RECORD_ID)).dropDuplicates(RECORD_ID)


def valid_greetings(staged: DataFrame) -> DataFrame:
    """Decoded greetings that strict decoding accepted."""
    return staged.filter(F.col("status") == "valid").select(*GREETING_COLUMNS)


def greeting_rejects(staged: DataFrame) -> DataFrame:
    """Greeting records strict decoding rejected, with raw value and reason."""
    return staged.filter(F.col("status") == "rejected").select(*RECORD_ID, "key", "value", "reason")


def error_budget(staged: DataFrame, max_rejects: int = DEFAULT_MAX_REJECTS) -> DataFrame:
    """One row: ``rejects`` (distinct undecodable records), ``max_rejects`` and ``outcome`` (ok / failed)."""
    counted = staged.agg(F.count_if(F.col("status") == "rejected").alias("rejects"))
    return counted.select(
        F.col("rejects").cast("long"),
        F.lit(max_rejects).cast("int").alias("max_rejects"),
        F.when(F.col("rejects") > max_rejects, F.lit("failed")).otherwise(F.lit("ok")).alias("outcome"))


def check_error_budget(staged: DataFrame, max_rejects: int | None) -> int:
    """Count rejects; raise ``ErrorBudgetExceeded`` when they exceed ``max_rejects`` (None: no limit)."""
    rejects = staged.filter(F.col("status") == "rejected").count()
    if max_rejects is not None and rejects > max_rejects:
        raise ErrorBudgetExceeded(f"{rejects} undecodable records exceed the budget of {max_rejects}")
    return rejects


def transformed(greetings: DataFrame) -> DataFrame:
    """Drop failing and keyless greetings and upper-case the rest (empty keys are kept); all columns kept."""
    keyed = greetings.filter(F.col("key").isNotNull())
    return guarded_map(keyed, is_failure(), F.upper(F.col("message")), name="message")


def uppercase(greetings: DataFrame) -> DataFrame:
    """The published greetings: topic, partition, offset, key, upper-cased message, time_stamp."""
    return transformed(greetings).select("topic", "partition", "offset", "key", "message", "time_stamp")


def failed_greetings(greetings: DataFrame) -> DataFrame:
    """Greetings whose transformation fails (the marker message), whatever their key."""
    return failures(greetings, is_failure()).select("topic", "partition", "offset", "key")


def long_greetings(greetings: DataFrame, min_length: int = 10) -> DataFrame:
    """Keyed greetings whose message has more than ``min_length`` code points."""
    kept = greetings.filter(F.col("key").isNotNull() & longer_than("message", min_length))
    return kept.select("topic", "partition", "offset", "key", "message")


def upper_key_and_message(greetings: DataFrame) -> DataFrame:
    """Key and message upper-cased together; both derive from the original record."""
    out = map_records(greetings, {"key": F.upper("key"), "message": F.upper("message")})
    return out.select("topic", "partition", "offset", "key", "message", "time_stamp")


def characters(greetings: DataFrame) -> DataFrame:
    """One record per code point of the message, upper-cased, under the same key."""
    src = greetings.select("topic", "partition", "offset", "key", "message")
    out = flat_map_values(src, code_points("message"), name="_c", position="position", drop=[])
    return out.select("topic", "partition", "offset", "position", "key", F.upper("_c").alias("character"))


def character_pairs(greetings: DataFrame) -> DataFrame:
    """One new record per code point c: key upper(c), value c (the original key is dropped)."""
    src = greetings.select("topic", "partition", "offset", "message")
    pairs = F.transform(code_points("message"), lambda c: F.struct(F.upper(c).alias("new_key"), c.alias("new_value")))
    out = flat_map_records(src, pairs, position="position")
    return out.select("topic", "partition", "offset", "position", "new_key", "new_value")


def character_counts(published: DataFrame) -> DataFrame:
    """How often each code point occurs across the (already upper-cased) messages."""
    chars = published.select(F.explode(code_points("message")).alias("character"))
    return chars.groupBy("character").agg(F.count(F.lit(1)).alias("occurrences"))


def topic_metrics(greetings: DataFrame) -> DataFrame:
    """Per source topic: decoded records, those with a null key and failures."""
    return greetings.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(is_failure()).alias("failures"))


def published_records(kept: DataFrame, topic: str = OUTPUT_TOPIC) -> DataFrame:
    """Kept greetings as log records: same key, Greetings JSON value."""
    return to_envelope(kept, F.col("key"), greeting_json(), topic)


# ---------------------------------------------------------------------------
# The application
# ---------------------------------------------------------------------------

def read_greeting_logs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Both greeting logs merged into one (UNION ALL)."""
    return merge_logs(*[read_log(spark, p) for p in paths])


def run_greetings_application(spark: SparkSession, log_paths: list[str], out_dir: str,
                              max_rejects: int | None = DEFAULT_MAX_REJECTS) -> DataFrame:
    """Run the greetings application: decode, check the error budget, transform and publish.

    The decoded records are checkpointed once, so the quarantine
    (``rejects``: raw value and reason), the budget check, the published log
    and the returned rows all read the same materialised data.  When rejects
    exceed ``max_rejects`` no greeting is published.
    Returns the published greetings with their source identity.
    """
    spark.sparkContext.setJobGroup(APP_NAME, "greetings application", interruptOnCancel=True)
    staged = materialize(stage_greetings(read_greeting_logs(spark, log_paths)))
    greeting_rejects(staged).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    check_error_budget(staged, max_rejects)
    kept = uppercase(valid_greetings(staged))
    append_to_log(published_records(kept), f"{out_dir}/topics")
    return kept


# ---------------------------------------------------------------------------
# Queries over a folder of landed logs (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in GREETING_LOGS]


def _greetings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_greetings(stage_greetings(read_greeting_logs(spark, _paths(data_dir))))


def ingest_greetings(spark: SparkSession, log_paths: list[str], out_dir: str) -> str:
    """Decode both logs once into ``out_dir/greetings_decoded``, partitioned by status (valid / rejected).

    ``status=rejected`` is the quarantine: raw value and reason of every
    distinct record that strict decoding rejects.
    """
    path = f"{out_dir}/greetings_decoded"
    stage_greetings(read_greeting_logs(spark, log_paths)).write.mode("overwrite").partitionBy("status").parquet(path)
    return path


def greetings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both logs into the decoded-greetings table (with its quarantine); return the valid greetings."""
    path = ingest_greetings(spark, _paths(data_dir), run_folder(spark, "greetings-ingest"))
    return valid_greetings(spark.read.parquet(path))


def greetings_uppercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the greetings application (rejects counted, no limit) and return what it published."""
    return run_greetings_application(spark, _paths(data_dir), run_folder(spark, APP_NAME), max_rejects=None)


def greetings_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded greetings carrying the failure marker, which the application drops."""
    return failed_greetings(_greetings(spark, data_dir))


def greetings_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct undecodable greeting records against the budget of two, with the outcome."""
    return error_budget(stage_greetings(read_greeting_logs(spark, _paths(data_dir))), DEFAULT_MAX_REJECTS)


def greetings_long_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed greetings whose message is longer than ten code points."""
    return long_greetings(_greetings(spark, data_dir))


def greetings_map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greetings with key and message upper-cased together."""
    return upper_key_and_message(_greetings(spark, data_dir))


def greetings_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One upper-cased character record per code point of each greeting, same key."""
    return characters(_greetings(spark, data_dir))


def greetings_character_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per code point of each greeting, keyed by its upper-cased form."""
    return character_pairs(_greetings(spark, data_dir))


def greetings_character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each character occurs across the published greetings."""
    return character_counts(uppercase(_greetings(spark, data_dir)))


def greetings_peek_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic metrics of the merged stream; the stream itself passes through ``peek`` unchanged."""
    observed, _ = peek(_greetings(spark, data_dir), "greetings",
                       F.count(F.lit(1)).alias("records"), F.count_if(F.col("key").isNull()).alias("null_keys"))
    return topic_metrics(observed)


def greetings_bulk_publish(spark: SparkSession, data_dir: str, topic: str = OUTPUT_TOPIC, partition: int = 0,
                           delay_seconds: float = 0) -> DataFrame:
    """Backfill the published greetings into a log folder; return the records as written."""
    kept = transformed(_greetings(spark, data_dir))
    records = bulk_publish(kept, topic=topic, partition=partition, delay_seconds=delay_seconds,
                           value=greeting_json())
    out = run_folder(spark, "greetings-bulk-publish")
    append_to_log(records, out)
    return spark.read.parquet(out).select("key", "value", "topic", "partition", "timestamp")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, over the landed tables as views under their names),
# used by the tests to check the Spark plans above.
# ---------------------------------------------------------------------------

# Distinct records of both greeting logs, before decoding.
GREETING_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM greeting_records
UNION
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM spanish_greeting_records
"""

# The distinct greeting records that strict decoding accepts.
VALID_GREETINGS_SQL = rf"""
WITH raw AS ({GREETING_RECORDS_SQL}
), parsed AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM raw WHERE value IS NOT NULL
), typed AS (
    SELECT topic, "partition", "offset", "timestamp", key, json_keys(j) AS keys,
           json_type(j, '$.message') AS msg_kind, j->>'$.message' AS message,
           json_type(j, '$.timeStamp') AS time_kind, j->>'$.timeStamp' AS time_text
    FROM parsed WHERE j IS NOT NULL
)
SELECT topic, "partition", "offset", "timestamp", key, message,
       CASE WHEN time_kind = 'VARCHAR' THEN TRY_CAST(time_text AS TIMESTAMP) END AS time_stamp
FROM typed
WHERE list_has_all(['message', 'timeStamp'], keys) AND msg_kind = 'VARCHAR'
  AND (time_kind IS NULL OR time_kind = 'NULL'
       OR (time_kind = 'VARCHAR'
           AND regexp_full_match(time_text,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,9}})?)?')
           AND TRY_CAST(time_text AS TIMESTAMP) IS NOT NULL))
"""

GREETINGS_INGEST_SQL = VALID_GREETINGS_SQL

# Keyed, non-failing greetings with upper-cased messages.
UPPERCASE_SQL = f"""
SELECT topic, "partition", "offset", key, {full_upper_sql("message")} AS message, time_stamp
FROM ({VALID_GREETINGS_SQL}) g WHERE key IS NOT NULL AND message <> 'Transient Error'
"""

# Greetings carrying the failure marker, whatever their key.
FAILURES_SQL = f"""
SELECT topic, "partition", "offset", key FROM ({VALID_GREETINGS_SQL}) g WHERE message = 'Transient Error'
"""

# Distinct undecodable records against a budget of two.
ERROR_BUDGET_SQL = f"""
WITH r AS (SELECT (SELECT count(*) FROM ({GREETING_RECORDS_SQL}) a) - (SELECT count(*) FROM ({VALID_GREETINGS_SQL}) b)
           AS rejects)
SELECT CAST(rejects AS BIGINT) AS rejects, CAST(2 AS INTEGER) AS max_rejects,
       CASE WHEN rejects > 2 THEN 'failed' ELSE 'ok' END AS outcome FROM r
"""

# Keyed greetings longer than ten code points.
LONG_FILTER_SQL = f"""
SELECT topic, "partition", "offset", key, message FROM ({VALID_GREETINGS_SQL}) g
WHERE key IS NOT NULL AND length(message) > 10
"""

# Key and message upper-cased together.
MAP_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", {full_upper_sql("key")} AS key, {full_upper_sql("message")} AS message,
       time_stamp
FROM ({VALID_GREETINGS_SQL}) g
"""

_CHARS_SQL = f"""
SELECT topic, "partition", "offset", key, unnest(chars) AS c, unnest(generate_series(1, len(chars))) AS position
FROM (SELECT *, regexp_extract_all(message, '(?s).') AS chars FROM ({VALID_GREETINGS_SQL}) g) x
"""

# One upper-cased character record per code point, same key.
CHARACTERS_SQL = f"""
SELECT topic, "partition", "offset", CAST(position AS INTEGER) AS position, key,
       {full_upper_sql("c")} AS character FROM ({_CHARS_SQL}) s
"""

# One record per code point keyed by its upper-cased form.
CHARACTER_PAIRS_SQL = f"""
SELECT topic, "partition", "offset", CAST(position AS INTEGER) AS position, {full_upper_sql("c")} AS new_key,
       c AS new_value FROM ({_CHARS_SQL}) s
"""

# Code point frequencies across the published (upper-cased) messages.
CHARACTER_COUNTS_SQL = f"""
SELECT character, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(message, '(?s).')) AS character FROM ({UPPERCASE_SQL}) u) c
GROUP BY character
"""

# Per-topic metrics of the decoded greetings.
PEEK_METRICS_SQL = f"""
SELECT topic, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE message = 'Transient Error') AS failures
FROM ({VALID_GREETINGS_SQL}) g GROUP BY topic
"""
