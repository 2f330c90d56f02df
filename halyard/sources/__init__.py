"""Sources and sinks: declared-schema table readers and model storage."""

from halyard.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
