"""Readers: stored tables, folders of text files and delimited files."""

from tally.sources.tables import read_table

__all__ = ["read_table"]
