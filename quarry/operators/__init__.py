"""Table-level operators that take and return DataFrames."""
