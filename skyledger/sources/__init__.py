"""Readers of the landed raw tables and writers of warehouse outputs."""

from skyledger.sources.csv_records import scan_csv
from skyledger.sources.raw import raw_path, read_raw, read_report_export, scan_jsonl, scan_parquet, write_parquet

__all__ = ["read_raw", "raw_path", "read_report_export", "scan_parquet", "scan_csv", "scan_jsonl", "write_parquet"]
