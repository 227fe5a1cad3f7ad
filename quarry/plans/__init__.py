"""Whole jobs and the queries over a folder of parquet tables."""
