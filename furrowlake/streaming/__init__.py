"""Checkpointed streaming flows and the tables they maintain incrementally."""
