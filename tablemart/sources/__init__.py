"""Readers and writers: typed file scans, landed CSV lines, catalog tables."""

from tablemart.sources.files import from_rows, land_csv, read_csv, read_json, read_parquet, read_table_files, write_files
from tablemart.sources.landed import (
    classify_landed_lines,
    clean_landed_records,
    ingest_landed_lines,
    parse_landed_lines,
    quarantine_landed_lines,
)

__all__ = [
    "classify_landed_lines",
    "clean_landed_records",
    "from_rows",
    "ingest_landed_lines",
    "land_csv",
    "parse_landed_lines",
    "quarantine_landed_lines",
    "read_csv",
    "read_json",
    "read_parquet",
    "read_table_files",
    "write_files",
]
