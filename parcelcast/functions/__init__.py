"""Column expressions built from native Spark functions. Invalid data yields null, not an error."""
