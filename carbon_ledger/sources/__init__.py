"""Readers and writers for Parquet tables, workbooks, CSV exports, published outputs and incremental tables."""
