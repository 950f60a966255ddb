"""Column expressions built from Spark built-ins (parsing, text, masking)."""
