"""Typed table readers, ingestion with quarantine, and writers."""

from cadence.sources.ingest import ingest_activity_logs, quarantined_activity_logs, read_outcome_tables
from cadence.sources.storage import scratch_path, shared_dir, stage, write_table
from cadence.sources.tables import (
    REQUIRED,
    SCHEMAS,
    MissingColumnsError,
    read_event_log,
    read_path,
    read_table,
    require_columns,
    table_path,
)

__all__ = [
    "REQUIRED",
    "ingest_activity_logs",
    "quarantined_activity_logs",
    "read_outcome_tables",
    "SCHEMAS",
    "MissingColumnsError",
    "read_event_log",
    "read_path",
    "read_table",
    "require_columns",
    "scratch_path",
    "shared_dir",
    "stage",
    "table_path",
    "write_table",
]
