"""Column expressions built only from built-in Spark functions."""
