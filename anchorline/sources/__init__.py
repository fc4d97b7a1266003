"""Source tables: explicit schemas, validation and loading."""

from anchorline.sources.loader import SchemaMismatch, Sources, check_schema, read_table, table_path
from anchorline.sources.schemas import KEYED_TABLES, SCHEMAS

__all__ = ["KEYED_TABLES", "SCHEMAS", "SchemaMismatch", "Sources", "check_schema", "read_table", "table_path"]
