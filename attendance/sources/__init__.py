"""Readers, writers and storage locations."""

from attendance.sources.cutoff import load_cutoff, require_cutoff
from attendance.sources.sinks import read_dated, write_dated
from attendance.sources.storage import checkpoint, fresh_path, shared_dir, shared_path
from attendance.sources.tables import SCHEMAS, Tables, distinct_rows, read_table

__all__ = [
    "SCHEMAS",
    "Tables",
    "checkpoint",
    "distinct_rows",
    "fresh_path",
    "load_cutoff",
    "read_dated",
    "read_table",
    "require_cutoff",
    "shared_dir",
    "shared_path",
    "write_dated",
]
