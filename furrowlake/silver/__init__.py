"""Silver layer: typed and validated tables, quarantine tables, history tables and repair jobs."""
