"""Readers and writers for Parquet tables, CSV uploads and shared storage."""
