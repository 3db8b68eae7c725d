"""Readers and writers: log folders, files, JDBC databases, the catalog, topics."""

from logmetrics.sources.files import read_lines, read_table, read_text_folder

__all__ = ["read_lines", "read_table", "read_text_folder"]
