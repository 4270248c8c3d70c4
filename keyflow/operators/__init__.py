"""Operators: transforms and routing, tables, aggregates, ordered scans and joins."""
from keyflow.operators.joins import (
    asof_join, lookup_join, table_join, table_join_changes, window_outer_join,
)
from keyflow.operators.scan import offset_chunk, prefix_scan, time_chunk
from keyflow.operators.tables import (
    coalesce_changes, filtered_changes, latest_values, table_filter, table_snapshot,
)
from keyflow.operators.transforms import (
    branch, failures, flat_map_records, flat_map_values, guarded_map, map_records, peek,
)

__all__ = [
    "asof_join", "branch", "coalesce_changes", "failures", "filtered_changes",
    "flat_map_records", "flat_map_values", "guarded_map", "latest_values", "lookup_join", "map_records",
    "offset_chunk", "peek", "prefix_scan", "table_filter", "table_join",
    "table_join_changes", "table_snapshot", "time_chunk", "window_outer_join",
]
