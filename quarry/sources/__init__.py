"""Batch readers and writers."""

from quarry.sources.files import (
    from_rows,
    random_number_lines,
    random_table,
    scan_csv,
    scan_csv_positional,
    scan_json,
    scan_json_typed,
    scan_ratings,
    scan_text,
    sql_over,
    write_text,
)
from quarry.sources.tables import read_table, table_path

__all__ = [
    "from_rows", "random_number_lines", "random_table", "read_table", "scan_csv",
    "scan_csv_positional", "scan_json", "scan_json_typed", "scan_ratings", "scan_text",
    "sql_over", "table_path", "write_text",
]
