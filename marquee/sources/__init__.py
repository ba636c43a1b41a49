"""Reading the raw rental tables with their declared schemas."""

from marquee.sources.schemas import SCHEMAS, TABLE_NAMES
from marquee.sources.tables import RentalTables, SchemaMismatch, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "RentalTables", "SchemaMismatch", "read_table"]
