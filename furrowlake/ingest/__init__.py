"""Config-driven file and topic ingestion: the JSON spec, flows, schemas and message payloads."""
