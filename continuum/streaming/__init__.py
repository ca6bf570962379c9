"""Structured Streaming variants of the ingest and dashboard jobs.

Streams read landing folders of Parquet files, keep exactly-once state with Spark's
checkpoints plus batch-keyed logs (``batchlog``), and expose the current tables through
readers that merge the committed state.
"""
