"""Data completeness and data quality audits."""
