"""Scans of the input tables and writers for outputs."""

from dutyframe.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
