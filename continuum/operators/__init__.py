"""DataFrame -> DataFrame operators: ingest steps, quality checks and dashboard analytics."""
