"""Readers for the stored tables."""

from dinerank.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
