"""order_lake: a Spark-native daily ELT and analytics engine for retail order lines.

The package turns a master CSV extract into daily drops, validates landed drop
files in batch or as a stream, curates them into typed Parquet, loads an
order-line fact table with replace or append semantics, and reports sales
trends, rankings, customer behaviour and data quality.

Layout:

- ``functions``: column expressions (date, amount, CSV text and path rules).
- ``sources``: readers and writers at the edges (tables, landed objects, sinks).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (validation,
  curation, loading, analytics, quality, events).
- ``plans``: multi-stage flows (slicing, backfills, the daily run).
- ``streaming``: Structured Streaming versions of validation, curation and
  event handling.
- ``jobs``: one function per report or flow, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
