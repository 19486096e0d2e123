"""Sources: topic tables (batch and stream), start positions, dimension tables."""

from clickwell.sources.dimensions import read_jdbc_dimension
from clickwell.sources.topics import (
    apply_start_position,
    bounded_scan,
    read_stream,
    read_table,
    read_topic_stream,
    replay_from,
    table_path,
)

__all__ = [
    "apply_start_position",
    "bounded_scan",
    "read_jdbc_dimension",
    "read_stream",
    "read_table",
    "read_topic_stream",
    "replay_from",
    "table_path",
]
