"""Readers and writers for the donor database tables."""

from donorlens.sources.tables import (
    SCHEMAS, DonorTables, load_tables, read_table, register_views, run_sql,
)

__all__ = ["SCHEMAS", "DonorTables", "load_tables", "read_table", "register_views", "run_sql"]
