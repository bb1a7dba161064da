"""Readers and writers for the line, CSV, JSON-lines and Parquet inputs."""

from emberline.sources.csv import (
    FIRE_CALLS_SCHEMA,
    read_csv_inferred,
    read_csv_with_schema,
    write_csv,
)
from emberline.sources.json import (
    PURCHASE_SCHEMA,
    parse_purchase_lines,
    read_json_lines,
    split_json_lines,
)
from emberline.sources.tables import load_table
from emberline.sources.text import read_text_lines, write_text_files

__all__ = [
    "FIRE_CALLS_SCHEMA",
    "PURCHASE_SCHEMA",
    "load_table",
    "parse_purchase_lines",
    "read_csv_inferred",
    "read_csv_with_schema",
    "read_json_lines",
    "read_text_lines",
    "split_json_lines",
    "write_csv",
    "write_text_files",
]
