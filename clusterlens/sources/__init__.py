"""Readers for the trace tables: raw headerless CSV (gzip or plain) and Parquet."""

from clusterlens.sources.csv import TableWidthError, read_trace_csv, scan_csv
from clusterlens.sources.intake import import_trace, read_quarantine
from clusterlens.sources.parquet import load_trace, read_trace_parquet

__all__ = [
    "TableWidthError",
    "import_trace",
    "load_trace",
    "read_quarantine",
    "read_trace_csv",
    "read_trace_parquet",
    "scan_csv",
]
