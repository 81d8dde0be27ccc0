"""Incremental (Structured Streaming) versions of ingestion and monitoring.

Every stream reads an append-only landing folder, keeps its progress in a
checkpoint folder, and writes with an exactly-once sink: the file sink for
appended tables, or `foreachBatch` writes keyed by the batch id (rewriting
the same batch id replaces its output) for maintained tables.  Stopping and
restarting from the checkpoint therefore neither loses nor doubles rows.
"""
