"""quarry: batch and streaming analytics jobs on the Spark DataFrame API.

The package rebuilds a small family of classic data jobs as Spark plans:

* relational algebra over delimited relations (selection, projection, join,
  union, intersection, difference),
* ranking reports over a shopping behaviour log (top items, categories and
  brands, per province or overall), exact and approximate,
* sparse integer matrix products,
* vector operators and k-means clustering,
* training, scoring and comparing binary classifiers,
* readers for the raw text formats these jobs consume and writers for the
  text formats they produce,
* incremental (streaming and merge-based) versions of the log reports.

Sub-packages:

``sources``    readers and writers (parquet tables, raw text lines, text sinks)
``functions``  column-expression helpers (vector math, text formatting, parsing)
``operators``  table-level operators that take and return DataFrames
``plans``      whole jobs: read inputs, run operators, write outputs
``streaming``  Structured Streaming and incremental-merge jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
