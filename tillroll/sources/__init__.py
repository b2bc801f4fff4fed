"""Readers of the raw inputs and the layered warehouse the jobs write."""

from tillroll.sources.raw import RawTables, read_jdbc_table, read_receipt_lines_csv, read_store_file
from tillroll.sources.layers import Warehouse, error_types, write_jdbc_table

__all__ = [
    "RawTables",
    "read_jdbc_table",
    "read_receipt_lines_csv",
    "read_store_file",
    "Warehouse",
    "error_types",
    "write_jdbc_table",
]
