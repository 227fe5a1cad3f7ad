"""Readers and writers: parquet tables, raw text lines and their parsers, text sinks."""
