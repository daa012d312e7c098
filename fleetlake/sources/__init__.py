"""Readers and writers: stored tables, CSV reports, landed API replies, the HTTP source."""

from fleetlake.sources.tables import read_table, table_path
from fleetlake.sources.reports import read_report, write_report

__all__ = ["read_table", "table_path", "read_report", "write_report"]
