"""Readers: landed report tables, report bodies, CSV exchange files."""

from scanfold.sources.tables import read_table
from scanfold.sources.reports import (
    host_documents, parse_host_reports, parse_web_reports, report_scan_time,
    web_documents,
)

__all__ = ["read_table", "host_documents", "parse_host_reports",
           "parse_web_reports", "report_scan_time", "web_documents"]
