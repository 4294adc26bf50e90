"""Column functions built from Spark's native expressions (no Python UDFs)."""
