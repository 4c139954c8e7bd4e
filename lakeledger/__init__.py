"""lakeledger: a Spark-native payments lakehouse.

Turns dirty landing feeds (transaction CSV lines, merchant JSON objects and
pipe-delimited user lines) into trustworthy tables: an append-only raw layer
with audit columns, change records, typed and validated changes, a
dead-letter quarantine, keyed current state, an enriched gold table, a star
schema, masked reads and data-quality reports.  Every step is a DataFrame
transformation, so the same code serves batch jobs and Structured Streaming
micro-batches.
"""

__version__ = "0.1.0"
