"""Declared schemas, table readers and writers."""

from growthlens.sources.schemas import SCHEMAS, TABLE_NAMES
from growthlens.sources.tables import (
    read_table,
    read_stream,
    storage_root,
    write_table,
    job_output_dir,
)

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "read_table",
    "read_stream",
    "storage_root",
    "write_table",
    "job_output_dir",
]
