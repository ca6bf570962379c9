"""Composed jobs taking ``(spark, tables_dir)`` and the DuckDB SQL statements of their results."""
