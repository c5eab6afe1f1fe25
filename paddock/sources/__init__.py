"""Readers and writers at the edges of the jobs: raw tables, CSV, Parquet, JDBC, manifests."""

from paddock.sources.raw import RAW_TABLES, RawTables, read_raw

__all__ = ["RAW_TABLES", "RawTables", "read_raw"]
