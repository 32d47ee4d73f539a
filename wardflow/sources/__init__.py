"""Readers and writers: declared source schemas, stage tables and report exports."""

from .tables import SCHEMAS, read_table, load_tables
from .stages import StageStore, export_csv, export_json

__all__ = ["SCHEMAS", "read_table", "load_tables", "StageStore", "export_csv", "export_json"]
