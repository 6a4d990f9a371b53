"""Column expressions for timestamps, strict casts, JSON fields and Avro payloads."""
