"""Business tables that are updated incrementally and corrected for late-arriving data."""
