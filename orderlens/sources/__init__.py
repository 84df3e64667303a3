"""Reading raw exports and writing published tables."""

from orderlens.sources.raw import (
    RAW_SCHEMAS,
    SchemaMismatch,
    read_raw,
    read_raw_table,
    stream_raw_table,
    table_path,
)
from orderlens.sources.sql import run_sql
from orderlens.sources.tables import (
    TableStore, export_manifest, read_csv_folder, replace_folders, write_csv_folder,
)

__all__ = [
    "RAW_SCHEMAS", "SchemaMismatch", "read_raw", "read_raw_table",
    "stream_raw_table", "table_path", "TableStore", "read_csv_folder",
    "write_csv_folder", "replace_folders", "run_sql", "export_manifest",
]
