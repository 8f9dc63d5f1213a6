"""Structured Streaming jobs: facts or labels arrive as a stream and tables stay current.

Sinks are written from ``foreachBatch`` in a replay-safe way: a micro-batch
writes only to places named by its batch id (with overwrite), and upserted
tables are versioned by batch id, so a restart that replays the last batch
reproduces the same files instead of adding rows twice.
"""
