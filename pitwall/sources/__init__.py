"""Raw schemas, readers, catalog layers and sinks."""

from pitwall.sources.catalog import Layer, create_table_as, write_overwrite, write_partitioned
from pitwall.sources.quoted_csv import read_quoted_csv, write_quoted_csv
from pitwall.sources.raw import QUOTED_CSV, raw_path, read_csv_typed, read_raw, read_raw_tables
from pitwall.sources.schemas import FACT_TABLES, RAW_SCHEMAS
from pitwall.sources.storage import ensure_checkpoint_dir, fresh_folder, fresh_name, shared_root

__all__ = [
    "FACT_TABLES",
    "QUOTED_CSV",
    "RAW_SCHEMAS",
    "Layer",
    "create_table_as",
    "ensure_checkpoint_dir",
    "fresh_folder",
    "fresh_name",
    "raw_path",
    "read_csv_typed",
    "read_quoted_csv",
    "read_raw",
    "read_raw_tables",
    "shared_root",
    "write_overwrite",
    "write_partitioned",
    "write_quoted_csv",
]
