"""Column-expression helpers: vector arithmetic and distances, text parsing and formatting."""
