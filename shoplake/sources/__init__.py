"""Sources and sinks: input tables, the versioned table store, topics and messages."""

from shoplake.sources.store import TableStore
from shoplake.sources.tables import (
    export_table,
    read_bronze,
    read_table,
    read_topic,
    table_path,
    table_scan,
)

__all__ = [
    "TableStore",
    "export_table",
    "read_bronze",
    "read_table",
    "read_topic",
    "table_path",
    "table_scan",
]
