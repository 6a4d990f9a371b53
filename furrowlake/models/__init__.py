"""Models fitted on the curated data."""
