"""Readers and writers: parquet inputs, delimited text by header, bulk-import CSV."""

from sharedcare.sources.tables import RawInputs

__all__ = ["RawInputs"]
