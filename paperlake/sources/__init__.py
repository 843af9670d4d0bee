"""Readers and writers: harvested metadata, id lists, the page cache and named tables."""

from paperlake.sources.tables import read_table
from paperlake.sources.feed import read_metadata, read_id_list, ids_from_lines, export_metadata

__all__ = ["read_table", "read_metadata", "read_id_list", "ids_from_lines", "export_metadata"]
