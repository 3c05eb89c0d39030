"""Raw CRM tables: schemas, readers for Parquet tables and CSV exports, and writers."""

from crmlake.sources.raw import (
    EXPORTS,
    RAW_COLUMNS,
    append_raw,
    read_csv_export,
    read_raw_table,
    reset_raw,
    write_raw,
)

__all__ = [
    "EXPORTS",
    "RAW_COLUMNS",
    "append_raw",
    "read_csv_export",
    "read_raw_table",
    "reset_raw",
    "write_raw",
]
