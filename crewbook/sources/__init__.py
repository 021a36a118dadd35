"""Declared schemas, table readers and writers."""

from crewbook.sources.schemas import SCHEMAS, schema_of
from crewbook.sources.tables import load_table, read_tables, table_path

__all__ = ["SCHEMAS", "schema_of", "load_table", "read_tables", "table_path",
           ]
