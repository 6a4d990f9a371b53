"""The gold layer: materialized business views."""
