"""Log sources and sinks."""

from keyflow.sources.logs import (
    epoch_bucket, keyed, merge_logs, read_kafka, read_log, read_log_stream, table_path,
)
from keyflow.sources.sinks import append_to_log, bulk_publish, print_lines, to_envelope, write_to_kafka

__all__ = [
    "append_to_log", "bulk_publish", "epoch_bucket", "keyed", "merge_logs",
    "print_lines", "read_kafka", "read_log", "read_log_stream", "table_path",
    "to_envelope", "write_to_kafka",
]
